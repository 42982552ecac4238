"""Running Structured Streaming queries to completion and reading their sinks.

Streams here read a table folder with the file source, so new files are
picked up as they land.  ``run_available_now`` processes everything present
and stops, which is how a scheduled job drains its input; rerunning it with
the same checkpoint resumes where the last run stopped, without reprocessing.

Two sinks:

* append sinks use Spark's file sink, whose metadata log makes output exactly
  once across restarts;
* keyed result sinks (update or complete mode) use ``foreachBatch`` and write
  each micro-batch's changed rows under ``_batch=<id>``.  A replayed batch
  overwrites its own folder, so replays never duplicate; readers keep the
  newest version of each key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierscope.session import fresh_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query on everything available now and wait until it has drained.

    Its state (one entry per key or record ever seen) is kept by RocksDB, on
    disk and in the checkpoint, instead of in executor memory.
    """
    spark = SparkSession.active()
    usual = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = writer.trigger(availableNow=True).start()
    finally:
        if usual is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, usual)
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return q


def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return run_available_now(writer)


def keyed_batches(stream: DataFrame, path: str, checkpoint: str, mode: str = "update") -> StreamingQuery:
    """Write every micro-batch's updated rows to ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available_now(writer)


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The newest written version of every key of a keyed batch sink."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    # An aggregate, not a window: partial max_by per task, one row per key.
    cols = [c for c in df.columns if c != "_batch"]
    rest = [c for c in cols if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("_batch")).alias("_l"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_l.{c}").alias(c) for c in cols])


def work_dirs(spark: SparkSession, name: str, work: str | None = None) -> tuple[str, str]:
    """The sink and the checkpoint of a job below its working folder.

    A job that is given the folder of an earlier run goes on from there;
    without one it starts in a new folder below the shared checkpoint folder.
    """
    base = work.rstrip("/") if work else fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


CLOCK = "_clock"


def advance_clock(spark: SparkSession, path: str, time: dt.datetime) -> DataFrame:
    """Set the clock kept in the folder `path` to `time` and return it as a stream, for ``with_clock``."""
    told = spark.createDataFrame([(time,)], f"{CLOCK} timestamp")
    told.write.mode("append").parquet(path)
    return spark.readStream.schema(told.schema).parquet(path)


def with_clock(stream: DataFrame, clock: DataFrame) -> DataFrame:
    """Let the event time of a stream follow a clock instead of its newest record.

    State timers of the result fire once everything that has landed was read and
    the clock has reached them, also for keys without new records.  No record
    counts as late.  The clock's own rows have NULL in all other columns.
    """
    rows = stream.withColumn(CLOCK, F.lit(None).cast("timestamp"))
    ticks = clock.select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema], CLOCK)
    return rows.union(ticks).withWatermark(CLOCK, "0 seconds")
