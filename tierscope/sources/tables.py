"""Reading the storage-analytics tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy: projections
and filters applied later reach the Parquet scan as pruned columns and pushed
filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "file_listing",
    "crawl_errors",
    "request_log",
    "audit_landing",
    "object_versions",
    "bucket_events",
    "log_records",
    "metric_samples",
    "alerts",
    "topic_records",
    "capacity_readings",
    "file_contents",
    "directory_teams",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one table, split by file and row group."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming file source (new files are picked up as they land).

    A table stored as a folder of part files is watched as that folder; a
    table stored as a single file is watched in its parent folder, filtered to
    its own name.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
