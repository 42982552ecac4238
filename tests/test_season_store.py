"""The inventory kept by season: what a refresh writes, and what a reader of one season reads."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tierscope.sources import season_store as store

SCHEMA = "path string, size bigint, access_time timestamp_ntz"
CRAWL = [
    ("/mnt/S 1/ev/a", 5), ("/mnt/S 1/ev/a", 5), ("/mnt/2024/x", None), ("\\mnt\\2024\\ev\\b", 7), ("/mnt/top", 1), ("bare", 2), ("//mnt//s 1//c", 3),
]


def crawl(spark, rows):
    return spark.createDataFrame([(path, size, None) for path, size in rows], SCHEMA)


def written(root):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(f"{root}/data") for name in names if name.endswith(".parquet")}


def test_refresh_writes_changed_seasons_only(spark, tmp_path):
    root = str(tmp_path / "store")
    store.create_store(crawl(spark, CRAWL), root)
    first = written(root)
    assert {os.path.basename(os.path.dirname(f)) for f in first} == {"season=S 1", "season=2024", "season=s 1", "season=__HIVE_DEFAULT_PARTITION__"}
    # A repeated row more, nothing else.
    newer = crawl(spark, [*CRAWL, ("/mnt/S 1/ev/a", 5)])
    told = dict(map(tuple, store.refresh_store(newer, root).collect()))
    assert told == {"S 1": True, "2024": False, "s 1": False, None: False}
    second = written(root)
    assert {os.path.basename(os.path.dirname(f)) for f in second.keys() - first.keys()} == {"season=S 1"}
    assert all(second[f] == first[f] for f in first)
    expected = newer.withColumn("season", store.season())
    assert rows_of_spark(store.read_store(spark, root, SCHEMA)) == rows_of_spark(expected)
    assert not any(dict(map(tuple, store.refresh_store(newer, root).collect())).values()) and written(root) == second


def test_seasons_can_vanish_and_columns_can_swap_nulls(spark, tmp_path):
    root = str(tmp_path / "store")
    store.create_store(spark.createDataFrame([("/mnt/a/x", 1, None), ("/mnt/b/x", None, None)], SCHEMA), root)
    told = store.refresh_store(crawl(spark, [("/mnt/a/x", 1)]), root).collect()
    assert dict(map(tuple, told)) == {"a": False, "b": True}
    assert [r["path"] for r in store.read_store(spark, root, SCHEMA).collect()] == ["/mnt/a/x"]


def test_a_store_is_not_created_twice(spark, tmp_path):
    root = str(tmp_path / "store")
    store.create_store(crawl(spark, CRAWL), root)
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        store.create_store(crawl(spark, CRAWL[:1]), root)
    assert store.read_store(spark, root, SCHEMA).count() == len(CRAWL)


def test_filter_reads_the_folders_of_one_season(spark, tmp_path):
    root = str(tmp_path / "store")
    store.create_store(crawl(spark, CRAWL), root)
    one = store.read_store(spark, root, SCHEMA).where(F.col("season") == "2024")
    plan = one._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*season#\d+ = 2024", plan) and one.count() == 2
