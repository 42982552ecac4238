"""Edge rows worked out by hand: day boundaries, tiers, buckets, statuses and
path parsing in the three listing conventions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierscope.functions import paths as P
from tierscope.functions.humanize import human_size
from tierscope.operators import inventory as I
from tierscope.operators import reports as R

AS_OF = dt.datetime(2024, 11, 7)

# seconds before the report date -> (age, v1 tier, v2 bucket, v3 status)
AGES = [
    (-1, -1, None, "Future", "Hot"),
    (0, 0, "hot", "0-1 months", "Hot"),
    (43200, 0, "hot", "0-1 months", "Hot"),
    (86400, 1, "hot", "0-1 months", "Hot"),
    (2592000, 30, "hot", "1-2 months", "Hot"),
    (2678399, 30, "hot", "1-2 months", "Hot"),
    (2678400, 31, "neither", "1-2 months", "Warm"),
    (15552000, 180, "neither", "6-7 months", "Cold"),
    (15638400, 181, "cold", "6-7 months", "Cold"),
    (62121600, 719, "cold", "23-24 months", "Cold"),
    (62208000, 720, "cold", "24+ months", "Cold"),
    (63158400, 731, "cold", ">2y", "Cold"),
]


def _inventory(spark, rows):
    return spark.createDataFrame(rows, "path string, access_time timestamp_ntz, modify_time timestamp_ntz, change_time timestamp_ntz, size bigint, file_type string, error string")


@pytest.fixture(scope="module")
def aged(spark):
    rows = [(f"/mnt/S/e/d/f{i}.bin", AS_OF - dt.timedelta(seconds=s), AS_OF - dt.timedelta(seconds=s), None, 10, "file", None)
            for i, (s, *_rest) in enumerate(AGES)]
    rows.append(("/mnt/S/e/d/none.bin", None, None, None, 10, None, "boom"))
    return _inventory(spark, rows)


def test_floored_days_and_v1_tiers(spark, aged):
    got = {r["path"]: r for r in I.cleaned(aged, AS_OF).collect()}
    hot = {r["path"] for r in I.tier_files(aged, "hot", AS_OF).collect()}
    cold = {r["path"] for r in I.tier_files(aged, "cold", AS_OF).collect()}
    for i, (_, age, tier, _, _) in enumerate(AGES):
        path = f"/mnt/S/e/d/f{i}.bin"
        if tier is None:
            assert path not in got  # a future access is dropped by cleaning
            continue
        assert got[path]["age_days"] == age
        assert (path in hot) == (tier == "hot")
        assert (path in cold) == (tier == "cold")
    assert "/mnt/S/e/d/none.bin" not in got


PATHS = [
    # path, v1 ext, v2 ext, v3 ext, v1 depth-3 prefix, v1 leaf pair, v2 department, v3 department
    ("/mnt/S1/e1/video/a.MP4", "mp4", "mp4", ".mp4", "/mnt/S1", "e1/video", "video", "video"),
    ("/mnt/S1/e1/2024-03/r/b.tar.gz", "gz", "gz", ".gz", "/mnt/S1", "2024-03/r", "chassis", "chassis"),
    ("/mnt/S1/e1/notes", None, "unknown", None, "/mnt/S1", "S1/e1", "notes", "notes"),
    ("/mnt/.profile", "profile", "profile", ".profile", "/mnt/.profile", "/mnt", "Unknown", None),
    ("/other/S1/e1/d.x/c", None, "unknown", None, "/other/S1", "e1/d.x", "Unknown", "d.x"),
    ("/mnt//S1/e1/d/c.a:b", "a:b", "unknown", ".a:b", "/mnt/", "e1/d", "d", "d"),
    ("Z:\\S1\\e1\\d\\c.TXT", "txt", "txt", ".txt", "Z:/S1/e1", "e1/d", "Unknown", "d"),
    ("bare.csv", "csv", "csv", ".csv", "bare.csv", "", "Unknown", None),
]


def test_path_parsing(spark):
    df = spark.createDataFrame([(p[0],) for p in PATHS], "path string")
    slashed = P.slash_path("path")
    h = P.under_mount("path")
    got = df.select(
        "path", P.extension_v1(slashed), P.extension_v2("path"), P.extension_v3("path"),
        P.prefix_at(slashed, 3), P.leaf_pair(slashed), h["department"], P.department_v3("path"),
    ).collect()
    for row, expected in zip(got, PATHS):
        assert tuple(row) == expected, f"{row} != {expected}"


def test_file_names_keep_dotfile_stems_empty(spark):
    df = spark.createDataFrame([("/a/b/.profile",), ("c:\\x\\y.tar.gz",), ("/a/noext",), ("/a/trail.",)], "path string")
    got = df.select(P.file_name("path"), P.file_stem("path")).collect()
    assert [tuple(r) for r in got] == [(".profile", ""), ("y.tar.gz", "y.tar"), ("noext", "noext"), ("trail.", "trail.")]


def test_human_sizes_round_half_even(spark):
    df = spark.createDataFrame([(0,), (1023,), (1024,), (1280,), (1536,), (10,), (2**60,)], "size bigint")
    got = df.select(human_size("size", "v1"), human_size("size", "v2"), human_size("size", "v3")).collect()
    assert [tuple(r) for r in got] == [
        ("0.0 B", "0.00 bytes", "0.0B"),
        ("1023.0 B", "1023.00 bytes", "1023.0B"),
        ("1.0 KB", "1.00 KB", "1.0KB"),
        ("1.2 KB", "1.25 KB", "1.2KB"),
        ("1.5 KB", "1.50 KB", "1.5KB"),
        ("10.0 B", "10.00 bytes", "10.0B"),
        ("1.0 EB", "1024.00 PB", "1.0EB"),
    ]


def test_especially_cold_keeps_negative_gaps_and_drops_null_gaps(spark):
    old = AS_OF - dt.timedelta(days=400)
    rows = [
        ("/mnt/a/neg", old, old + dt.timedelta(days=2), None, 1, "file", None),
        ("/mnt/a/seven", old, old - dt.timedelta(days=7), None, 1, "file", None),
        ("/mnt/a/eight", old, old - dt.timedelta(days=8), None, 1, "file", None),
        ("/mnt/a/nogap", old, None, None, 1, "file", None),
    ]
    got = {r["path"] for r in I.tier_files(_inventory(spark, rows), "especially_cold", AS_OF).collect()}
    assert got == {"/mnt/a/neg", "/mnt/a/seven"}


def test_correlation_of_constant_column_is_null(spark):
    rows = [(f"/mnt/a/{i}", AS_OF - dt.timedelta(days=i), None, None, 5, "file", None) for i in range(1, 5)]
    out = {(r["var1"], r["var2"]): r for r in R.size_age_correlation(_inventory(spark, rows), AS_OF).collect()}
    assert out[("size", "days_since_access")]["corr"] is None
    assert out[("size", "days_since_access")]["explanation"] == "(Weak or no correlation)"
    assert out[("days_since_access", "days_since_access")]["corr"] == 1.0


def test_tied_mode_takes_smallest(spark):
    rows = [(f"/mnt/a/{i}", AS_OF, None, None, s, "file", None) for i, s in enumerate([7, 3, 7, 3, 9])]
    row = R.size_statistics(_inventory(spark, rows), AS_OF).collect()[0]
    assert row["mode"] == 3
    assert row["p50"] == 7.0 and row["p25"] == 3.0 and row["p75"] == 7.0


def test_empty_tier_totals_are_zero(spark):
    rows = [("/mnt/a/x", AS_OF - dt.timedelta(days=100), None, None, 5, "file", None)]
    out = {r["tier"]: (r["files"], r["bytes"]) for r in R.tier_totals(_inventory(spark, rows), AS_OF).collect()}
    assert out == {"all": (1, 5), "hot": (0, 0), "cold": (0, 0), "especially_hot": (0, 0), "especially_cold": (0, 0)}


def test_segments_prorate_the_hand_case(spark):
    from tierscope.operators import requests as Q

    t0 = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "r", "c", 0, "PUT", "h", "k", 1, 400, t0 + dt.timedelta(seconds=0.5), None, t0 + dt.timedelta(seconds=2.5), None)]
    req = spark.createDataFrame(rows, "request_id bigint, run_id string, client_id string, thread int, op string, host string, object_key string, objects int, bytes bigint, start_time timestamp, first_byte_time timestamp, end_time timestamp, error string")
    windows = spark.createDataFrame([("r", "PUT", t0, 1_000_000, 3)], "run_id string, op string, window_start timestamp, seg_us bigint, segments bigint")
    got = [r["bytes"] for r in Q.prorated_segments(req, windows).orderBy("index").collect()]
    assert got == [100.0, 200.0, 100.0]
