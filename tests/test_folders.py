"""Reports on directory trees over small, odd listings."""

from __future__ import annotations

import datetime as dt

import pytest

from tierscope.operators import folders

LISTING = "path string, access_time timestamp_ntz, modify_time timestamp_ntz, change_time timestamp_ntz, size bigint, file_type string, error string"
AS_OF = dt.datetime(2024, 11, 7)


def days_ago(days):
    return AS_OF - dt.timedelta(days=days)


@pytest.fixture(scope="module")
def listing(spark):
    rows = [
        ("/mnt/a/old/x/1", 400, 10), ("/mnt/a/old/x/1", 400, 10), ("/mnt/a/old/x/1", 400, 11),  # a row that comes twice, and one that only looks like it
        ("/mnt/a/old//y\\2", 300, None), ("/mnt/a/new/3", 2, 5), ("/mnt/a/new/kept/4", 500, 7), ("/mnt/a/never/5", None, 1),
        ("/mnt/b/shut/6", 900, 1), ("/mnt/b/open/7", 900, 2), ("alone", 900, 3), ("share/8", 900, 4), ("share/deep/9", 800, 4), (None, 900, 3),
    ]
    return spark.createDataFrame([(p, None if d is None else days_ago(d), AS_OF, AS_OF, size, "file", None) for p, d, size in rows], LISTING)


@pytest.fixture(scope="module")
def errors(spark):
    return spark.createDataFrame([("/mnt/b/shut/in", "denied"), ("/mnt/b/shut/in", "denied"), (None, "denied")], "path string, error string")


def test_topmost_cold_directories(listing, errors):
    found = {tuple(r) for r in folders.archive_plan(listing, errors).collect()}
    assert found == {
        ("/mnt/a/old", 3, 21, days_ago(300)), ("/mnt/a/new/kept", 1, 7, days_ago(500)), ("/mnt/b/open", 1, 2, days_ago(900)), ("share", 2, 8, days_ago(800)),
    }
    assert folders.archive_plan(listing.limit(0), errors).collect() == []


def test_trees_are_summed_up_once(listing, errors):
    plan = folders.archive_plan(listing, errors)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Aggregate" not in plan


def test_paths_are_parsed_after_copies_are_dropped(listing, errors):
    plan = folders.cold_directories(listing, errors)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies_dropped = next(i for i, line in enumerate(plan) if "Aggregate" in line and "modify_time" in line)
    below = plan[copies_dropped + 1 : next(i for i, line in enumerate(plan) if i > copies_dropped and "Aggregate" in line)]
    assert below and not any("regexp_replace" in line for line in below)


def test_null_folders_have_no_levels_without_ansi_mode_either(spark, listing, errors):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert len(folders.archive_plan(listing, errors).collect()) == 4
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
