"""Crawling a mounted file tree into an inventory, on the executors.

The tree is listed level by level: a frontier table of directories is
repartitioned across tasks, each task lists its directories with
``os.scandir`` (symbolic links to directories are neither listed nor followed), and the
level's entries are written out before the next level starts.  Writing each
level keeps lineage short and gives the file list and the error list one
consistent snapshot.  File metadata is then read in a second pass over the
repartitioned file list, so one huge directory does not pin a single task.

Every executor must see the mount at the same path.
"""

from __future__ import annotations

import datetime as dt
import errno
import os
import time
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.session import fresh_dir
from tierscope.sources.inventory_csv import INVENTORY_FIELDS, read_inventory_csv, write_inventory_csv

ENTRY_SCHEMA = "path string, is_dir boolean, error string"
STAT_SCHEMA = (
    "path string, access_time timestamp_ntz, modify_time timestamp_ntz, change_time timestamp_ntz, "
    "size bigint, file_type string, error string"
)
# Errors worth another try before a file is reported as failed.
TRANSIENT_ERRNOS = {errno.EAGAIN, errno.EINTR, errno.EIO, errno.ETIMEDOUT, errno.ESTALE, errno.EBUSY}
RETRY_WAITS = (2.0, 4.0)
# Entries that leave a task together, so that a directory of any size passes through.
CHUNK = 10_000


def _error_text(e: OSError) -> str:
    if e.errno == errno.EACCES:
        return "Permission Denied"
    return str(e)


def _is_dir(entry: os.DirEntry, follow_symlinks: bool) -> bool:
    try:
        return entry.is_dir(follow_symlinks=follow_symlinks)
    except OSError:
        return False


def _entries(directory: str) -> Iterator[tuple[str, bool, str | None]]:
    """Path, whether it is a directory, and error of everything in a directory but links to directories."""
    try:
        with os.scandir(directory) as listing:
            for entry in listing:
                if not (entry.is_symlink() and _is_dir(entry, follow_symlinks=True)):
                    yield entry.path, _is_dir(entry, follow_symlinks=False), None
    except OSError as e:
        yield directory, True, _error_text(e)


def _list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = (entry for batch in batches for directory in batch["path"] for entry in _entries(directory))
    while chunk := list(islice(found, CHUNK)):
        yield pd.DataFrame(chunk, columns=["path", "is_dir", "error"])


def _wall_clock(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(int(seconds))


def stat_with_retry(path: str, waits=RETRY_WAITS):
    """``os.lstat`` retried on transient errors (three tries in all)."""
    for attempt in range(len(waits) + 1):
        try:
            return os.lstat(path)
        except OSError as e:
            if e.errno not in TRANSIENT_ERRNOS or attempt == len(waits):
                raise
            time.sleep(waits[attempt])
    raise AssertionError("unreachable")


def _stat_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for p in batch["path"]:
            try:
                st = stat_with_retry(p)
                out.append((p, _wall_clock(st.st_atime), _wall_clock(st.st_mtime), _wall_clock(st.st_ctime), st.st_size, "file", None))
            except OSError as e:
                out.append((p, None, None, None, None, None, str(e)))
        yield pd.DataFrame(out, columns=["path", "access_time", "modify_time", "change_time", "size", "file_type", "error"])


def crawl(
    spark: SparkSession, roots: list[str] | DataFrame, work: str | None = None, tasks: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """List every file below ``roots``; returns (inventory, unreadable directories).

    ``roots`` is a list of directories or, for many of them, a DataFrame with
    a ``path`` column, which stays on the executors.  A root that cannot be
    listed (missing, unreadable, not a directory) is an error row.
    """
    work = work or fresh_dir(spark, "crawl")
    tasks = tasks or max(1, spark.sparkContext.defaultParallelism)
    if isinstance(roots, DataFrame):
        frontier = roots.select(F.col("path").cast("string").alias("path"))
    else:
        frontier = spark.createDataFrame([(r,) for r in roots], "path string")
    level = 0
    while True:
        listed = frontier.repartition(tasks).mapInPandas(_list_dirs, ENTRY_SCHEMA)
        listed.write.mode("errorifexists").parquet(f"{work}/level={level}")
        entries = spark.read.parquet(f"{work}/level={level}")
        frontier = entries.where(F.col("is_dir") & F.col("error").isNull()).select("path")
        if frontier.isEmpty():
            break
        level += 1
    entries = spark.read.parquet(work).drop("level")
    errors = entries.where(F.col("error").isNotNull()).select("path", "error")
    files = entries.where(~F.col("is_dir")).select("path")
    inventory = files.repartition(tasks * 4).mapInPandas(_stat_files, STAT_SCHEMA)
    return inventory, errors


def collect_inventory(
    spark: SparkSession, roots: list[str], out_csv: str, errors_csv: str, fields=INVENTORY_FIELDS
) -> DataFrame:
    """Crawl, write the inventory and error CSVs (never overwriting), and
    return the inventory read back from its CSV."""
    inventory, errors = crawl(spark, roots)
    write_inventory_csv(inventory, out_csv, fields)
    errors.write.mode("errorifexists").option("header", "true").option("escape", '"').csv(errors_csv)
    return read_inventory_csv(spark, out_csv, list(fields))
