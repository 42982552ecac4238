"""Durations in any session time zone, metric names from bean names, and quoted request logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierscope.functions import time as T
from tierscope.operators.observability import counter_rates, normalize_metrics
from tierscope.operators.reports import top_dirs_by_depth
from tierscope.sources import request_csv
from tierscope.sources.tables import read_table


@pytest.fixture
def new_york(spark):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", usual)


def test_clock_changes_do_not_change_durations(new_york):
    # The first two instants lie two seconds apart around the end of summer time.
    row = new_york.sql(
        "SELECT timestamp'2024-11-03 05:59:59Z' AS a, timestamp'2024-11-03 06:00:01Z' AS b, timestamp_ntz'2024-03-10 02:30:00' AS c, timestamp_ntz'2024-11-08 12:00:00' AS d"
    )
    got = row.select(
        T.seconds_between(F.col("a"), F.col("b")), T.days_since(F.col("c"), "2024-03-11 03:15:00"), T.days_since(F.col("d"), "2024-11-07 00:00:00"), T.micros_between(F.col("d"), F.col("c"))
    ).first()
    apart = dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(2024, 11, 8, 12)
    assert tuple(got) == (2.0, 1, -2, apart // dt.timedelta(microseconds=1))


def test_bean_names_become_metric_names(spark):
    beans = [
        ("app.server<type=Request-Metrics, client-id=c 1, topic=t>" + "<>bytes-total", 5.0),
        ("app<type=info><>version: 3.7", 0.0),
        ("no bean at all", 1.0),
    ]
    raw = spark.createDataFrame([(dt.datetime(2024, 1, 1), bean, value) for bean, value in beans], "ts timestamp, bean string, value double")
    got = {r["name"]: (r["labels"], r["type"], r["value"]) for r in normalize_metrics(raw, {"^app_server_": "server_"}).collect()}
    assert got == {
        "server_request_metrics_bytes_total": ({"client_id": "c 1", "topic": "t"}, "COUNTER", 5.0),
        "app_info_version_info": ({"version": "3.7"}, "GAUGE", 1.0),
    }


def test_equal_times_have_stable_rates(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(t, "x_total", {"a": "b"}, 3.0), (t, "x_total", {"a": "b"}, 1.0), (t + dt.timedelta(seconds=2), "x_total", {"a": "b"}, 7.0)]
    samples = spark.createDataFrame(rows, "ts timestamp, name string, labels map<string,string>, value double")
    assert sorted((r["delta"], r["rate"]) for r in counter_rates(samples.repartition(3)).where("rate is not null").collect()) == [(4.0, 2.0)]


def test_request_log_keeps_quotes_and_line_breaks(spark, tmp_path):
    key = 'a "b", \\c\nd'
    quoted = '"' + key.replace('"', '""') + '"'
    times = ",".join(["2024-10-01T00:00:00.000001Z"] * 3)
    header = ",".join(x.split()[0] for x in request_csv.REQUEST_SCHEMA.split(", "))
    (tmp_path / "log.csv").write_text(f"{header}\n1,r,c,0,GET,h,{quoted},1,2,{times},\n", encoding="utf-8")
    assert [r["object_key"] for r in request_csv.read_request_log(spark, str(tmp_path / "log.csv"), op="GET").collect()] == [key]


def test_one_largest_directory_is_the_first_of_many(spark, sf0001):
    listing = read_table(spark, sf0001, "file_listing")
    many = {tuple(r) for r in top_dirs_by_depth(listing).where("rank = 1").collect()}
    assert many and {tuple(r) for r in top_dirs_by_depth(listing, k=1).collect()} == many
