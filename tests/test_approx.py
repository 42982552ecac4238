"""Approximate percentiles stay within their stated rank error of the exact ones."""

from __future__ import annotations

import bisect
import math

import pytest

from tests.compare import duck
from tierscope.plans import inventory_jobs, request_jobs

# Department sizes: the fourth non-empty component of the path, YYYY-MM as chassis.
SIZES_SQL = r"""
SELECT CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}$') THEN 'chassis' ELSE d END AS g, size AS v
FROM (SELECT list_filter(regexp_split_to_array(path, '[/\\]+'), lambda x: x <> '')[4] AS d, size
      FROM file_listing WHERE size IS NOT NULL)
WHERE d IS NOT NULL"""

# Successful request durations per run, operation and host, one row per request.
DURATIONS_SQL = r"""
SELECT run_id || '|' || op || '|' || host AS g, epoch_us(end_time) - epoch_us(start_time) AS v
FROM (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1)
WHERE error IS NULL"""


def _groups(con, sql):
    out = {}
    for g, v in con.execute(sql).fetchall():
        out.setdefault(g, []).append(v)
    return {g: sorted(vs) for g, vs in out.items()}


def _within(values, got, p, tol=0.01):
    """``got`` is a value of the group and one of its ranks is near ceil(p * n)."""
    n = len(values)
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    if lo > hi:
        return False
    target = max(math.ceil(p * n), 1)
    slack = tol * n
    return lo - slack <= target <= hi + slack


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_size_percentiles_within_one_percent_of_rank(spark, sf001, con):
    exact = _groups(con, SIZES_SQL)
    rows = inventory_jobs.approx_size_percentiles(spark, sf001).collect()
    assert {r["department"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["department"]]
        assert r["files"] == len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within(values, r[name], p), (r["department"], name, r[name])


def test_latency_percentiles_within_one_percent_of_rank(spark, sf001, con):
    exact = _groups(con, DURATIONS_SQL)
    rows = request_jobs.approx_latency_percentiles(spark, sf001).collect()
    assert {f"{r['run_id']}|{r['op']}|{r['host']}" for r in rows} == set(exact)
    for r in rows:
        values = exact[f"{r['run_id']}|{r['op']}|{r['host']}"]
        assert r["requests"] == len(values)
        for name, p in (("p50_us", 0.5), ("p99_us", 0.99)):
            assert _within(values, r[name], p), (r["run_id"], r["op"], r["host"], name, r[name])


# Distinct events and keys per bucket and UTC day, repeated seq counted once.
DISTINCT_KEYS_SQL = r"""
SELECT bucket, date_trunc('day', ts) AS day, count(DISTINCT seq) AS events, count(DISTINCT key) AS keys
FROM bucket_events GROUP BY ALL"""
