"""Sessions of benchmark clients: stretches in which a host served a client without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_SECOND
from tierscope.operators.ordered import with_largest_before

CLIENT = ["client_id", "host"]
#: One window holds this much time of a client and host.
PIECE = 3600 * MICROS_PER_SECOND


def client_sessions(requests: DataFrame, gap_seconds: float = 2.0) -> DataFrame:
    """Sessions per client and host, and how long each was idle before.

    A request begins a session if it starts more than the gap after all
    earlier ones have ended; a long request thus bridges later pauses.
    """
    asked = requests.dropDuplicates(["request_id"]).select(
        *CLIENT, F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"), F.col("error").isNotNull().cast("int").alias("error"), "bytes"
    )
    # Requests that start together are in one session: summed up, a busy client has fewer rows.
    moments = asked.groupBy(*CLIENT, "start").agg(F.max("end").alias("end"), F.count("*").alias("requests"), F.sum("error").alias("errors"), F.sum("bytes").alias("bytes"))
    idle = F.col("start") - F.col("busy_until")
    told = with_largest_before(moments, CLIENT, "start", {"busy_until": F.col("end")}, PIECE, itself=False).withColumn("idle", idle)
    begins = F.col("idle").isNull() | (F.col("idle") > int(gap_seconds * MICROS_PER_SECOND))
    told = with_largest_before(told, CLIENT, "start", {"session": F.when(begins, F.col("start"))}, PIECE)
    return told.groupBy(*CLIENT, "session").agg(
        F.max("end").alias("end"), F.max(F.when(F.col("start") == F.col("session"), F.col("idle"))).alias("idle"),
        *[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")],
    ).select(
        *CLIENT, F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        (F.col("idle") / F.lit(float(MICROS_PER_SECOND))).alias("idle_s"), "requests", "errors", "bytes",
    )
