"""Replication problems and active objects when the events land in parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tierscope.operators.ordered import running_sums, with_largest_before
from tierscope.operators.sessions import client_sessions
from tierscope.sources.tables import read_table
from tierscope.streaming import objects

START = dt.datetime(2024, 10, 1)
EVENTS = "seq bigint, ts timestamp, bucket string, key string, kind string, size bigint"
PUT, DONE, OTHER = "s3:ObjectCreated:Put", "s3:Replication:OperationCompletedReplication", "s3:ObjectAccessed:Get"


def land(spark, folder, rows):
    told = [(seq, START + dt.timedelta(hours=hours), "b", key, kind, 1) for seq, hours, key, kind in rows]
    spark.createDataFrame(told, EVENTS).write.mode("append").parquet(f"{folder}/bucket_events.parquet")


def problems(spark, folder, work=None):
    found = objects.overdue_replication(spark, folder, work).collect()
    assert len({r["seq"] for r in found}) == len(found)
    return {r["seq"]: r["problem"] for r in found}


def test_each_problem_is_told_once_also_after_a_restart(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    first = [(1, 0, "in time", PUT), (2, 24, "in time", DONE), (3, 0, "late", PUT), (4, 0, "open", PUT), (5, 0, "never", PUT), (5, 0, "never", PUT), (6, 3, "alone", DONE), (7, 24, "x", OTHER), (11, 23.9, "early", DONE)]
    land(spark, folder, first)
    assert problems(spark, folder, work) == {6: "late", 11: "late"}
    # The write of 11 lands after its completion, but within the hour.
    later = [(8, 24.001, "late", DONE), (9, 23, "open", DONE), (12, 23.5, "early", PUT), (10, 200, "x", OTHER), (13, 170, "x", PUT), (14, 180, "x", PUT)]
    land(spark, folder, later)
    wanted = {3: "overdue", 5: "overdue", 6: "late", 8: "late", 13: "overdue"}
    assert problems(spark, folder, work) == wanted
    assert problems(spark, folder, work) == wanted
    assert problems(spark, folder) == wanted


def test_active_objects_within_five_percent_in_two_landings(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "bucket_events")
    half = F.pmod(F.xxhash64("seq"), F.lit(2))
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    for part in range(2):
        rows.where(half == part).write.mode("append").parquet(f"{folder}/bucket_events.parquet")
        found = objects.active_objects(spark, folder, work)
    used = {(r["seq"], r["bucket"], r["key"], r["day"]) for r in rows.selectExpr("seq", "bucket", "key", "cast(floor(unix_micros(ts) / 86400000000) as bigint) day").collect()}
    found = found.withColumn("day", F.floor(F.unix_micros("day") / 86_400_000_000)).collect()
    assert {(r["bucket"], r["day"]) for r in found} == {(b, d) for _, b, _, d in used} and found
    for r in found:
        keys = {n: [k for _, b, k, d in used if b == r["bucket"] and r["day"] - n < d <= r["day"]] for n in (7, 30)}
        assert r["events_30d"] == len(keys[30])
        assert all(abs(r[f"keys_{n}d"] - len(set(k))) <= 0.05 * len(set(k)) for n, k in keys.items())


def test_pieces_do_not_change_what_came_before(spark):
    rows = [(k % 3 or None, (7 * k) % 50, k % 11 if k % 4 else None) for k in range(200)]
    table = spark.createDataFrame(rows, "k int, t bigint, v int")
    for itself in (True, False):
        whole, cut = (with_largest_before(table, ["k"], "t", {"most": F.col("v")}, piece, itself) for piece in (1000, 3))
        assert rows_of_spark(whole) == rows_of_spark(cut)
        wanted = [(k, t, v, max((w for j, u, w in rows if j == k and w is not None and (u <= t if itself else u < t)), default=None)) for k, t, v in rows]
        assert sorted(map(str, rows_of_spark(cut))) == sorted(map(str, wanted))
    sums = running_sums(spark.range(40).selectExpr("id * 3 AS t", "id % 5 AS v"), "t", ["v"], 10)
    assert rows_of_spark(sums) == [(3 * k, sum(j % 5 for j in range(k + 1))) for k in range(40)]


def test_session_gap_is_exact(spark):
    asked = [(1, 0, 5), (2, 1, 2), (3, 7, 8), (4, 10.000001, 11), (5, 10.000001, 10.5), (5, 10.000001, 10.5)]
    rows = [(k, "c", "h", START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b), "timeout" if k == 3 else None, 10) for k, a, b in asked]
    table = spark.createDataFrame(rows, "request_id bigint, client_id string, host string, start_time timestamp, end_time timestamp, error string, bytes bigint")
    found = sorted((r["session_start"], r["idle_s"], r["requests"], r["errors"], r["bytes"]) for r in client_sessions(table).collect())
    assert found == [(START, None, 3, 1, 30), (START + dt.timedelta(seconds=10.000001), 2.000001, 2, 0, 20)]
