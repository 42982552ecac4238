"""Report lines, the exported pivots and the full benchmark analysis, read line by line."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from collections import Counter

import pytest

from tierscope.operators import requests as Q
from tierscope.operators import status
from tierscope.plans import report_jobs
from tierscope.sources.tables import read_table

LISTING = "path string, access_time timestamp_ntz, modify_time timestamp_ntz, change_time timestamp_ntz, size bigint, file_type string, error string"
AS_OF = dt.datetime(2024, 11, 7)


@pytest.fixture(scope="module")
def listing(spark):
    """Files made up for the test: two hot, one warm, two cold; one department is named by a month."""
    rows = [("/mnt/S1/ev/dep/a.mp4", 1, 1 << 30), ("/mnt/S1/ev/2024-05/b.MP4", 10, 9 << 10), ("/mnt/S2/ev/dep/c.txt", 100, 5), ("/mnt/S2/ev/dep/d", 200, 1 << 20), ("/mnt/S2/ev/x y/e.txt", 400, 2 << 20)]
    return spark.createDataFrame([(p, AS_OF - dt.timedelta(days=d), AS_OF - dt.timedelta(days=d), AS_OF, size, "file", None) for p, d, size in rows], LISTING)


def lines(found):
    rows = sorted((r["section"], r["position"], r["line"]) for r in found.collect())
    for section, count in Counter(r[0] for r in rows).items():
        assert [r[1] for r in rows if r[0] == section] == list(range(1, count + 1))
    return {section: [r[2] for r in rows if r[0] == section] for section, *_ in rows}


def test_first_generation_report(listing):
    told = lines(report_jobs.hot_cold_lines(listing))
    assert told["tiers"][:3] == ["all: 5 files, 1.0 GB", "hot: 2 files, 1.0 GB", "cold: 2 files, 3.0 MB"]
    assert told["tier_extensions"][0] == "all #1 .mp4 1.0 GB"
    assert told["leaf_pairs"][0] == "hot #1 ev/dep 1.0 GB"
    assert told["seasons_and_events"] == ["#1 /mnt/S1/ev 1.0 GB, 0.00% cold", "#2 /mnt/S2/ev 3.0 MB, 100.00% cold"]
    assert told["modifications"][-1] == "modified in 2024-11: 1 files" and len(told["modifications"]) == 5
    assert told["largest_files"][0] == "all #1 /mnt/S1/ev/dep/a.mp4 1.0 GB"
    assert told["cooling"][0].startswith("idle > 30 days: 3.0 MB") and len(told["recent_access"]) == 24
    assert {"top_dirs", "leaf_dirs", "extensions", "folders", "statistics", "means", "correlation"} <= told.keys()


def test_second_generation_report(listing):
    told = lines(report_jobs.coldness_lines(listing))
    assert told["age_buckets"][0] == "0-1 months: 2 files" and len(told["age_buckets"]) == 26
    assert told["season_shares"] == ["S1 0-1 months: 100.00%", "S2 3-4 months: 33.33%", "S2 6-7 months: 33.33%", "S2 13-14 months: 33.33%"]
    assert told["department_shares"][0] == "chassis 0-1 months: 100.00%"
    assert told["extensions"][0] == "#1 mp4 1.00 GB" and told["summary"][0].startswith("5 files, 1.00 GB")


def test_exported_pivots(listing, tmp_path):
    report_jobs.export_status_report(listing, str(tmp_path / "out"))

    def read(name):
        return [row for part in sorted(glob.glob(f"{tmp_path}/out/{name}/part-*.csv")) for row in list(csv.reader(open(part, encoding="utf-8", newline="")))[1:]]

    assert [row[:3] for row in read("status_summary")] == [["Hot", "2", "1.0GB"], ["Warm", "1", "5.0B"], ["Cold", "2", "3.0MB"]]
    assert read("pivot_season_status") == [["S1", "1.0GB", "0.0B", "0.0B"], ["S2", "0.0B", "5.0B", "3.0MB"]]
    assert read("pivot_extension_status") == [[".mp4", "1.0GB", "0.0B", "0.0B"], [".txt", "0.0B", "5.0B", "2.0MB"]]
    assert read("pivot_department_status") == [["dep", "1.0GB", "5.0B", "1.0MB"], ["chassis", "9.0KB", "0.0B", "0.0B"], ["x y", "0.0B", "0.0B", "2.0MB"]]
    grid = {(ext, dep): size for ext, dep, size, _ in read("pivot_extension_department")}
    assert len(grid) == 6 and grid[".mp4", "chassis"] == "9.0KB" and grid[".mp4", "x y"] == "0.0B"
    assert len(read("labelled")) == 5


def test_benchmark_analysis_holds_the_series_of_segments(spark, sf001):
    requests = read_table(spark, sf001, "request_log")
    series = {}
    for r in Q.segment_throughput(requests).collect():
        series.setdefault((r["run_id"], r["op"]), []).append((r["index"], r["bytes"], r["mb_per_sec"]))
    found = Q.benchmark_analysis(requests).collect()
    assert {(r["run_id"], r["op"]): [(s["index"], s["bytes"], s["mb_per_sec"]) for s in r["series"]] for r in found if r["series"]} == {k: sorted(v) for k, v in series.items()}
    assert series and all(r["requests"] >= (r["used_requests"] or 0) for r in found)


def test_paths_are_read_once_for_the_extension_and_department_pivot(spark, listing):
    odd = spark.createDataFrame([("no_folder.txt", None, None, None, 4, "file", None), ("/mnt/S1/ev/dep/none.txt", AS_OF, None, None, None, "file", None)], LISTING)
    pivot = status.pivot_extension_department(listing.union(odd).union(listing.limit(1)))
    assert "substring_index" not in pivot._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["extension"], r["department"], r["bytes"], r["extension_rank"]) for r in pivot.collect()} == {
        (".mp4", "dep", 2 << 30, 1), (".mp4", "chassis", 9 << 10, 1), (".mp4", "x y", 0, 1), (".txt", "x y", 2 << 20, 2), (".txt", "dep", 5, 2), (".txt", "chassis", 0, 2),
    }
