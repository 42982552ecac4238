"""Request-log jobs of object-store benchmark runs: ``job(spark, folder)``.

The folder holds ``request_log.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierscope.operators import requests as Q
from tierscope.operators import sessions
from tierscope.sources.tables import read_table

# The two runs compared by default.
BEFORE_RUN = "run-000-0"
AFTER_RUN = "run-000-1"


def _req(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_log")


def active_requests(spark, folder):
    return Q.active_requests(_req(spark, folder)).select("run_id", "op", "request_id", "window_start", "window_end")


def segment_throughput(spark, folder):
    return Q.segment_throughput(_req(spark, folder), 10.0)


def throughput_summary(spark, folder):
    return Q.throughput_summary(_req(spark, folder), 10.0)


def throughput_stability(spark, folder):
    return Q.throughput_stability(_req(spark, folder))


def latency_stats(spark, folder):
    return Q.latency_stats(_req(spark, folder))


def first_last_access_stats(spark, folder):
    return Q.first_last_access_stats(_req(spark, folder))


def size_class_stats(spark, folder):
    return Q.size_class_stats(_req(spark, folder))


def operation_mix(spark, folder):
    return Q.operation_mix(_req(spark, folder))


def compare_runs(spark, folder):
    return Q.compare_runs(_req(spark, folder), BEFORE_RUN, AFTER_RUN)


def merge_runs(spark, folder):
    return Q.merge_runs(_req(spark, folder))


def run_summary(spark, folder):
    return Q.run_summary(_req(spark, folder))


def approx_latency_percentiles(spark, folder):
    return Q.approx_latency_percentiles(_req(spark, folder))


def approx_hot_objects(spark, folder):
    return Q.hot_objects(_req(spark, folder), 20)


def benchmark_analysis(spark, folder):
    return Q.benchmark_analysis(_req(spark, folder))


def segment_throughput_by_host(spark, folder):
    return Q.segment_throughput(_req(spark, folder), 10.0, Q.RUN_OP_HOST)


def throughput_by_host(spark, folder):
    return Q.throughput_summary(_req(spark, folder), 10.0, Q.RUN_OP_HOST)


def size_class_edges(spark, folder):
    return Q.size_class_edges(_req(spark, folder))


def client_sessions(spark, folder):
    return sessions.client_sessions(_req(spark, folder))
