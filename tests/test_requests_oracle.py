"""Request-log jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tierscope.plans import request_jobs as J
from tierscope.plans import request_sql as S

CASES = [
    ("active_requests", J.active_requests, S.ACTIVE_REQUESTS_SQL),
    ("client_sessions", J.client_sessions, S.CLIENT_SESSIONS_SQL),
    ("operation_mix", J.operation_mix, S.OPERATION_MIX_SQL),
    ("run_summary", J.run_summary, S.RUN_SUMMARY_SQL),
    ("merge_runs", J.merge_runs, S.MERGE_RUNS_SQL),
    ("latency_stats", J.latency_stats, S.LATENCY_STATS_SQL),
    ("first_last_access_stats", J.first_last_access_stats, S.FIRST_LAST_ACCESS_STATS_SQL),
    ("compare_runs", J.compare_runs, S.COMPARE_RUNS_SQL),
    ("approx_hot_objects", J.approx_hot_objects, S.APPROX_HOT_OBJECTS_SQL),
    ("segment_throughput", J.segment_throughput, S.SEGMENT_THROUGHPUT_SQL),
    ("throughput_summary", J.throughput_summary, S.THROUGHPUT_SUMMARY_SQL),
    ("size_class_stats", J.size_class_stats, S.SIZE_CLASS_STATS_SQL),
    ("throughput_stability", J.throughput_stability, S.THROUGHPUT_STABILITY_SQL),
    ("segment_throughput_by_host", J.segment_throughput_by_host, S.SEGMENT_THROUGHPUT_BY_HOST_SQL),
    ("throughput_by_host", J.throughput_by_host, S.THROUGHPUT_BY_HOST_SQL),
    ("size_class_edges", J.size_class_edges, S.SIZE_CLASS_EDGES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)
