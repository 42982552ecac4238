"""Stream jobs over bucket events that carry a small table of their own from batch to batch.

Each micro-batch writes what it found, and what later batches need, under its
batch id.  A batch that is repeated after a failure overwrites its own folders,
so nothing is lost or reported twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_instant
from tierscope.operators.objects import CREATED, OBJECT, REPLICATED
from tierscope.operators.ordered import with_largest_before
from tierscope.session import materialize
from tierscope.sources.tables import stream_table
from tierscope.streaming.runner import run_available_now, work_dirs

#: A write should reach the replica within this time.
LIMIT = 24 * 3600 * MICROS_PER_SECOND
#: Events land at most this much later than newer ones; what is older is settled.
DELAY = 3600 * MICROS_PER_SECOND
#: Events that may still match: `write` tells writes from completions, `told` those already judged.  A row without seq holds the latest time seen.
OPEN = "seq bigint, bucket string, key string, t bigint, write boolean, told boolean"
PROBLEM = "seq bigint, bucket string, key string, ts timestamp, problem string"


def with_problem(events: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Name the problem of each write or completion without a partner: ``overdue`` or ``late``; NULL with one.

    A write needs a completion of the same object at most `limit` later, so
    only the next completion and the last write of each event are looked up,
    never pairs of them.
    """
    last_write = with_largest_before(events, OBJECT, "t", {"written": F.when(F.col("write"), F.col("t"))}, limit)
    back = last_write.withColumn("back", -F.col("t"))
    nearest = with_largest_before(back, OBJECT, "back", {"completed": F.when(~F.col("write"), F.col("back"))}, limit)
    alone = F.when(F.col("write"), F.coalesce(-F.col("completed") - F.col("t") > limit, F.lit(True))).otherwise(F.coalesce(F.col("t") - F.col("written") > limit, F.lit(True)))
    return nearest.select(*events.columns, F.when(alone, F.when(F.col("write"), F.lit("overdue")).otherwise(F.lit("late"))).alias("problem"))


def _report(events: DataFrame, overdue_before: Column, late_before: Column | None = None) -> DataFrame:
    """Problems not told before, of writes and completions before the given times."""
    due = F.when(F.col("write"), F.col("t") < overdue_before).otherwise(F.lit(True) if late_before is None else F.col("t") < late_before)
    return events.where(~F.col("told") & F.col("problem").isNotNull() & due).select("seq", *OBJECT, F.timestamp_micros("t").alias("ts"), "problem")


def overdue_replication(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Writes that did not reach the replica in time, and completions without a write in the time before them.

    Events of the last hour may still find a partner that lands later: their
    problems are part of the result, but are judged again by the next call.
    """
    out, ckpt = work_dirs(spark, "overdue-replication", work)
    events = stream_table(spark, folder, "bucket_events").dropDuplicates(["seq"])
    kept = events.select("seq", *OBJECT, F.unix_micros("ts").alias("t"), F.col("kind").startswith(CREATED).alias("write"), (F.col("kind") == REPLICATED).alias("done"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        carried = spark.read.schema(OPEN).parquet(f"{out}/open/_batch={batch_id - 1}") if batch_id else spark.createDataFrame([], OPEN)
        latest = batch.agg(F.max("t")).union(carried.where("seq is null").select("t")).agg(F.max("max(t)")).first()[0]
        if latest is None:
            latest = 0
        new = batch.where("write or done").select("seq", *OBJECT, "t", "write", F.lit(False).alias("told"))
        judged = with_problem(carried.where("seq is not null").union(new))
        settled = F.lit(latest - DELAY)
        _report(judged, settled - LIMIT, settled).write.mode("overwrite").parquet(f"{out}/problems/_batch={batch_id}")
        told = F.col("told") | F.when(F.col("write"), F.col("t") < settled - LIMIT).otherwise(F.col("t") < settled)
        clock = spark.createDataFrame([(None, None, None, latest, None, None)], OPEN)
        judged.where(F.col("t") >= settled - LIMIT).select("seq", *OBJECT, "t", "write", told.alias("told")).union(clock).write.mode("overwrite").parquet(f"{out}/open/_batch={batch_id}")

    run_available_now(kept.writeStream.foreachBatch(judge).option("checkpointLocation", ckpt))
    newest = spark.read.schema(f"{OPEN}, _batch bigint").parquet(f"{out}/open")
    newest = newest.where(F.col("_batch") == newest.agg(F.max("_batch")).first()[0]).drop("_batch")
    latest = newest.where("seq is null").first()["t"]
    return spark.read.schema(PROBLEM).parquet(f"{out}/problems").drop("_batch").union(_report(with_problem(newest.where("seq is not null")), F.lit(latest - LIMIT)))


#: Size of a sketch as a power of two; its error is about 0.8 %.
SKETCH_BITS = 14


def distinct_objects(summaries: DataFrame, days: dict[str, int]) -> DataFrame:
    """Events and estimated distinct keys of the last `days` days, for every bucket and day with events.

    `summaries` holds `bucket, day, events, keys` (a sketch), several rows for a
    day if it was counted in parts.  For each name in `days`, the result has
    `events_<name>` and `keys_<name>`.
    """
    daily = summaries.groupBy("bucket", "day").agg(F.sum("events").alias("events"), F.hll_union_agg("keys").alias("keys"))
    # Each day counts for itself and the days after it.
    spread = daily.select("bucket", F.col("day").alias("of"), "events", "keys", F.explode(F.sequence(F.lit(0), F.lit(max(days.values()) - 1))).alias("later"))
    spread = spread.withColumn("day", F.timestamp_micros(F.unix_micros("of") + F.col("later") * F.lit(MICROS_PER_DAY)))
    found = spread.join(daily.select("bucket", "day"), ["bucket", "day"], "left_semi")
    within = {name: F.col("later") < n for name, n in days.items()}
    return found.groupBy("bucket", "day").agg(
        *[F.sum(F.when(c, F.col("events"))).alias(f"events_{name}") for name, c in within.items()],
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(c, F.col("keys")))).alias(f"keys_{name}") for name, c in within.items()],
    )


def active_objects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """How many different objects of each bucket were in use in the 7 and 30 days up to each day.

    A call reads only new events and adds their counts and sketches per day;
    the answer is put together from these summaries.
    """
    out, ckpt = work_dirs(spark, "active-objects", work)
    events = stream_table(spark, folder, "bucket_events").dropDuplicates(["seq"])

    def summarise(batch: DataFrame, batch_id: int) -> None:
        day = floor_instant(F.col("ts"), 86_400).alias("day")
        batch.groupBy("bucket", day).agg(F.count("*").alias("events"), F.hll_sketch_agg("key", SKETCH_BITS).alias("keys")).write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    run_available_now(events.writeStream.foreachBatch(summarise).option("checkpointLocation", ckpt))
    summaries = spark.read.schema("bucket string, day timestamp, events bigint, keys binary").parquet(out)
    return distinct_objects(summaries, {"7d": 7, "30d": 30}).select("bucket", "day", "events_30d", "keys_7d", "keys_30d")
