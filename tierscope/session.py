"""Session-level helpers: where jobs may write intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables, stream checkpoints and lineage cuts below
    it, so every executor sees them and they survive the loss of an executor.
    A session that names no such folder uses one in its warehouse, which
    executors share as well; ``spark.checkpoint.dir`` itself cannot change once
    the context runs, so that folder is registered with the context instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{_local(shared_dir(spark))}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffle_files_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables defined in this block remove their shuffle files when their first action ends, not when the driver happens to collect garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block rows go to Python a few megabytes at a time; 10,000 long texts at once take several times their size of memory."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def stored(table: DataFrame) -> DataFrame:
    """The table, written once as Parquet below the shared checkpoint folder; the shuffle files behind it go at once."""
    spark, folder = table.sparkSession, fresh_dir(table.sparkSession, "table")
    with shuffle_files_freed(spark):
        table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Multi-pass operators (exact quantiles walk a frequency table three times)
    call this on their small intermediate table, so the large input below it
    is scanned, deduplicated and shuffled once instead of once per branch, and
    a lost executor costs a re-read of the copy rather than the whole lineage.
    The shuffle files behind the copy are of no use afterwards and go at once.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    with shuffle_files_freed(spark):
        return df.select("*").checkpoint(eager=True)
