"""Operators that split hot groups: results equal a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierscope.operators.lifecycle import expire_versions
from tierscope.operators.observability import counter_rates, inhibit_alerts
from tierscope.operators.reports import sample_rows


def test_sample_of_heavily_repeated_rows_does_not_depend_on_partitioning(spark):
    # One row repeated 50 times (the hot copy group), a few repeated a little, many unique.
    rows = [("/mnt/a/hot.bin", 10)] * 50 + [("/mnt/a/twice.txt", 2)] * 2 + [(f"/mnt/b/f{i}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "path string, size bigint").repartition(5)
    whole = Counter(tuple(r) for r in sample_rows(df, n=30, seed=7).collect())
    dealt = Counter(tuple(r) for r in sample_rows(df.repartition(13), n=30, seed=7).collect())
    single = Counter(tuple(r) for r in sample_rows(df.coalesce(1), n=30, seed=7).collect())
    assert whole == dealt == single
    assert sum(whole.values()) == 30
    available = Counter(rows)
    assert all(whole[r] <= available[r] for r in whole)
    assert sum(Counter(tuple(r) for r in sample_rows(df, n=500, seed=7).collect()).values()) == len(rows)


def _brute_rates(samples):
    series = {}
    for name, labels, ts, value in sorted(set((n, tuple(sorted(l.items())), t, v) for n, l, t, v in samples), key=lambda x: x[2]):
        if name.endswith("_total"):
            series.setdefault((name, labels), []).append((ts, value))
    out = []
    for (name, labels), pts in series.items():
        for (pt, pv), (t, v) in zip(pts, pts[1:]):
            delta = v - pv
            secs = (t - pt).total_seconds()
            bad = delta < 0 or math.isnan(v) or math.isnan(pv) or secs == 0
            out.append((name, labels, t, pt, delta, None if bad else delta / secs))
    return out


def test_counter_rates_across_pieces_match_brute_force(spark):
    t0 = dt.datetime(2024, 10, 1, 0, 0, 0)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    a = {"instance": "n1", "job": "x"}
    b = {"job": "x", "instance": "n2"}
    samples = [
        # Series a: several minutes, an empty minute (120-179 s), a reset and a NaN.
        ("req_total", a, at(0), 1.0), ("req_total", a, at(30), 4.0), ("req_total", a, at(65), 10.0),
        ("req_total", a, at(190), 2.0), ("req_total", a, at(200), float("nan")), ("req_total", a, at(250), 9.0),
        ("req_total", a, at(250), 9.0),  # an exact repeat, kept once
        # Series b: labels in another order, one sample per minute.
        ("req_total", b, at(10), 5.0), ("req_total", b, at(70), 6.0), ("req_total", b, at(130), 8.0),
        # Not a counter.
        ("temp", a, at(5), 3.0), ("temp", a, at(95), 1.0),
    ]
    df = spark.createDataFrame(samples, "name string, labels map<string,string>, ts timestamp_ntz, value double")
    df = df.withColumn("ts", df["ts"].cast("timestamp"))
    got = counter_rates(df, chunk="minute").collect()
    want = _brute_rates(samples)

    def norm(r):
        name, labels, t, pt, delta, rate = r
        labels = tuple(sorted(labels.items())) if isinstance(labels, dict) else labels
        t = t.replace(tzinfo=None)
        pt = pt.replace(tzinfo=None)
        f = lambda x: None if x is None else ("nan" if math.isnan(x) else round(x, 9))
        return (name, labels, t, pt, f(delta), f(rate))

    assert len(got) == len(want)
    assert sorted(map(norm, got), key=str) == sorted(map(norm, want), key=str)
    assert len({norm(r)[3] for r in got}) == len(got)  # every sample past the first has its own predecessor


@pytest.mark.parametrize("chunk", ["minute", "hour", "day"])
def test_counter_rates_do_not_depend_on_piece_size(spark, sf001, chunk):
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")

    def flat(df):
        return df.withColumn("labels", F.array_sort(F.map_entries("labels")))

    one_piece = flat(counter_rates(samples, chunk="year"))
    pieces = flat(counter_rates(samples, chunk=chunk))
    assert one_piece.count() == pieces.count()
    assert one_piece.exceptAll(pieces).count() == 0


@pytest.mark.parametrize("piece_days", [1, 7, 100000])
def test_inhibition_does_not_depend_on_piece_size(spark, sf001, piece_days):
    alerts = spark.read.parquet(f"{sf001}/alerts.parquet")
    one_piece = inhibit_alerts(alerts, piece_days=10**6)
    pieces = inhibit_alerts(alerts, piece_days=piece_days)
    flat = lambda df: df.withColumn("labels", F.array_sort(F.map_entries("labels"))) if "labels" in df.columns else df
    assert one_piece.count() == pieces.count()
    assert flat(one_piece).exceptAll(flat(pieces)).count() == 0


def test_inhibition_carries_a_source_across_pieces(spark):
    day = 86_400
    t0 = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    rows = [
        # A critical alert firing for three days mutes a warning that starts two days later.
        (1, at(0), at(3 * day), {"alertname": "DiskFull", "severity": "critical", "namespace": "ns"}),
        (2, at(2 * day), at(2 * day + 60), {"alertname": "DiskFull", "severity": "warning", "namespace": "ns"}),
        # After the critical one ended: not muted.
        (3, at(4 * day), None, {"alertname": "DiskFull", "severity": "warning", "namespace": "ns"}),
    ]
    df = spark.createDataFrame(rows, "alert_id bigint, starts_at timestamp, ends_at timestamp, labels map<string,string>")
    got = {r["alert_id"]: r["muted"] for r in inhibit_alerts(df, piece_days=1).collect()}
    assert got == {1: False, 2: True, 3: False}


def _brute_expiry(rows, days, keep):
    """Expiring versions by sorting each object's versions in Python."""
    by_key = {}
    for r in rows:
        if r[0] == "primary":
            by_key.setdefault((r[1], r[2]), []).append(r)
    as_of = max(r[4] for r in rows if r[0] == "primary")
    out = set()
    for versions in by_key.values():
        versions.sort(key=lambda r: (r[4], r[3]), reverse=True)
        flags = []
        for pos, r in enumerate(versions, start=1):
            if pos == 1:
                continue
            since = versions[pos - 2][4]
            exp = (as_of - since).total_seconds() > days * 86400 or (keep is not None and pos > keep + 1)
            flags.append(exp)
            if exp:
                out.add((r[1], r[2], r[3], since, r[5], r[6]))
        cur = versions[0]
        if cur[5] and all(flags):
            out.add((cur[1], cur[2], cur[3], None, cur[5], cur[6]))
    return out


@pytest.mark.parametrize("keep", [None, 2])
def test_version_expiry_across_pieces_matches_brute_force(spark, keep):
    t0 = dt.datetime(2024, 10, 1)
    rows = []
    # One hot object with 40 versions over ten days, two sharing a time, ending in a delete marker.
    for i in range(40):
        at = t0 + dt.timedelta(hours=6 * i)
        rows.append(("primary", "shared", "hot key", f"v{i:03d}", at, i == 39, 0 if i == 39 else 100 + i))
    rows.append(("primary", "shared", "hot key", "v038b", t0 + dt.timedelta(hours=6 * 38), False, 7))
    # A single-version object, a marker-only object and the other site.
    rows.append(("primary", "b", "lonely", "x1", t0, False, 5))
    rows.append(("primary", "b", "gone", "m1", t0 + dt.timedelta(days=3), True, 0))
    rows.append(("replica", "shared", "hot key", "r1", t0, False, 1))
    df = spark.createDataFrame(
        rows, "site string, bucket string, key string, version_id string, modified timestamp_ntz, is_delete_marker boolean, size bigint"
    ).withColumn("modified", F.col("modified").cast("timestamp"))
    want = _brute_expiry(rows, 1, keep)
    for piece in ("hour", "day", "year"):
        got = {
            (r["bucket"], r["key"], r["version_id"], r["noncurrent_since"] and r["noncurrent_since"].replace(tzinfo=None),
             r["is_delete_marker"], r["size"])
            for r in expire_versions(df, keep=keep, piece=piece).collect()
        }
        assert got == want, piece
