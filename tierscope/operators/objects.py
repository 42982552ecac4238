"""Object use and replication, from the event stream of object-store buckets.

``bucket_events`` has ``seq, ts, bucket, key, kind, size``.  A delivery can
repeat a row; equal ``seq`` marks copies.  ``seq``, not ``ts``, orders events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div
from tierscope.operators.quantiles import exact_quantiles

CREATED, REMOVED, READ = "s3:ObjectCreated:", "s3:ObjectRemoved:", "s3:ObjectAccessed:"
REPLICATED = "s3:Replication:OperationCompletedReplication"
OBJECT = ["bucket", "key"]


def object_coldness(events: DataFrame, idle_days: int = 30) -> DataFrame:
    """Stored, idle and never-read objects and bytes per bucket.

    Everything about an object is a maximum over its events, so copies of a
    row change nothing and a busy object is reduced before any shuffle.
    """
    as_of = F.unix_micros(events.agg(F.max("ts")).scalar())
    created, read = F.col("kind").startswith(CREATED), F.col("kind").startswith(READ)
    state = F.struct("seq", created.alias("stored"), F.coalesce("size", F.lit(0)).alias("size"))
    objects = events.groupBy(*OBJECT).agg(
        F.max(F.when(created | F.col("kind").startswith(REMOVED), state)).alias("last"),
        F.max(F.when(created | read, F.unix_micros("ts"))).alias("used"),
        F.max(F.when(read, F.col("seq"))).alias("read"),
    ).where("last.stored")
    cold = floor_div(as_of - F.col("used"), MICROS_PER_DAY) > idle_days
    unread = F.col("read").isNull() | (F.col("read") < F.col("last.seq"))
    size = F.col("last.size")
    return objects.select("bucket", size.alias("size"), cold.alias("cold"), unread.alias("unread")).groupBy("bucket").agg(
        F.count("*").alias("objects"), F.sum("size").alias("bytes"),
        F.count_if("cold").alias("cold_objects"), F.sum(F.when(F.col("cold"), F.col("size")).otherwise(0)).alias("cold_bytes"),
        F.count_if("unread").alias("unread_objects"), F.sum(F.when(F.col("unread"), F.col("size")).otherwise(0)).alias("unread_bytes"),
    )


def replication_delay(events: DataFrame, piece: int = 1 << 20) -> DataFrame:
    """Writes, replicated writes and the delay until their first completion, per bucket.

    A completion belongs to the nearest earlier write of its object.  One
    object can have most of the events, so they are ordered inside pieces of
    ``piece`` sequence numbers, and each piece is told the last write before it.
    """
    e = events.where(F.col("kind").startswith(CREATED) | (F.col("kind") == REPLICATED)).dropDuplicates(["seq"]).select(
        *OBJECT, "seq", F.unix_micros("ts").alias("t"), F.col("kind").startswith(CREATED).alias("write"), floor_div(F.col("seq"), piece).alias("piece")
    )
    write = F.when(F.col("write"), F.struct("seq", "t"))
    inside = Window.partitionBy(*OBJECT, "piece").orderBy("seq")
    pieces = e.groupBy(*OBJECT, "piece").agg(F.max(write).alias("last"))
    earlier = Window.partitionBy(*OBJECT).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(*OBJECT, "piece", F.max("last").over(earlier).alias("carried"))
    done = e.withColumn("own", F.max(write).over(inside)).where(~F.col("write")).join(carried, [*OBJECT, "piece"])
    done = done.withColumn("own", F.coalesce("own", "carried")).where(F.col("own").isNotNull())
    first = done.groupBy("bucket", "own").agg(F.min(F.struct("seq", "t")).alias("done"))
    delays = first.select("bucket", ((F.col("done.t") - F.col("own.t")) / F.lit(float(MICROS_PER_SECOND))).alias("delay"))
    writes = e.where("write").groupBy("bucket").agg(F.count("*").alias("writes"))
    totals = delays.groupBy("bucket").agg(F.count("*").alias("replicated"), F.max("delay").alias("delay_max_s"))
    ranks = exact_quantiles(delays, ["bucket"], "delay", {"delay_p50_s": 0.5, "delay_p99_s": 0.99}, "nearest")
    return writes.join(totals, "bucket", "left").join(ranks, "bucket", "left").select(
        "bucket", "writes", F.coalesce("replicated", F.lit(0)).cast("bigint").alias("replicated"), "delay_p50_s", "delay_p99_s", "delay_max_s"
    )
