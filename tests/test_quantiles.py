"""Exact statistics from frequency tables against a brute-force computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tierscope.operators.quantiles import (
    exact_quantiles,
    frequency_moments,
    mode_from_frequencies,
    quantiles_from_frequencies,
    value_frequencies,
)

ROWS = (
    # A hot group holding most rows, with many repeats of one value.
    [("hot", 4096.0)] * 40
    + [("hot", float(v)) for v in range(1, 200, 3)]
    + [("hot", None), ("hot", float("nan"))]
    # Odd groups: one value, only NULLs, negatives and zeros, wide spread.
    + [("single", 7.0)]
    + [("empty", None), ("empty", None)]
    + [("signed", -5.0), ("signed", 0.0), ("signed", 0.0), ("signed", 3.5), ("signed", -5.0)]
    + [("wide", 1e-6), ("wide", 1.0), ("wide", 1e9), ("wide", 123456.789), ("wide", 2.0**40)]
)


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(ROWS, "g string, v double")


def _brute() -> dict[str, np.ndarray]:
    pdf = pd.DataFrame(ROWS, columns=["g", "v"])
    return {g: part["v"].dropna().to_numpy() for g, part in pdf.groupby("g")}


def _nearest(xs: np.ndarray, p: float) -> float:
    s = np.sort(xs)
    r = max(math.ceil(round(p * len(s), 9)), 1)
    return float(s[r - 1])


def test_quantiles_match_sorting(spark, values):
    probs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    lin = {r["g"]: r for r in exact_quantiles(values, ["g"], "v", probs, "linear").collect()}
    near = {r["g"]: r for r in exact_quantiles(values, ["g"], "v", probs, "nearest").collect()}
    for g, xs in _brute().items():
        if len(xs) == 0:
            assert g not in lin and g not in near
            continue
        for name, p in probs.items():
            assert lin[g][name] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12)
            assert near[g][name] == _nearest(xs, p)


def test_moments_match_numpy(spark, values):
    freq = value_frequencies(values, ["g"], "v")
    got = {r["g"]: r for r in frequency_moments(freq, ["g"]).collect()}
    for g, xs in _brute().items():
        r = got[g]
        # NaN is no measurement; NULLs still count as rows.
        assert r["_rows"] == sum(1 for k, v in ROWS if k == g and (v is None or not math.isnan(v)))
        assert r["_n"] == len(xs)
        if len(xs) == 0:
            assert r["_mean"] is None and r["_std"] is None and r["_min"] is None
            continue
        assert r["_mean"] == pytest.approx(float(xs.mean()), rel=1e-12)
        assert r["_min"] == xs.min() and r["_max"] == xs.max()
        if len(xs) > 1:
            assert r["_std"] == pytest.approx(float(xs.std(ddof=1)), rel=1e-9)
        else:
            assert r["_std"] is None


def test_mode_takes_the_most_frequent_then_smallest(spark, values):
    freq = value_frequencies(values, ["g"], "v")
    got = {r["g"]: r["mode"] for r in mode_from_frequencies(freq, ["g"]).collect()}
    assert got["hot"] == 4096.0
    assert got["single"] == 7.0
    assert got["signed"] == -5.0  # -5 and 0 both occur twice
    assert "empty" not in got


def test_frequency_table_is_materialized_and_reusable(spark, values):
    freq = value_frequencies(values, ["g"], "v")
    plan = freq._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan  # read back from the checkpoint, no lineage to the input
    a = quantiles_from_frequencies(freq, ["g"], {"m": 0.5}, "linear").collect()
    b = quantiles_from_frequencies(freq, ["g"], {"m": 0.5}, "linear").collect()
    assert sorted(a) == sorted(b)


def test_small_tables_go_to_the_frequency_table(spark, values):
    freq = value_frequencies(values, ["g"], "v")
    # Without the size of the other side, Spark plans to sort and shuffle both.
    plan = frequency_moments(freq, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    plan = quantiles_from_frequencies(freq, ["g"], {"m": 0.5}, "linear")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
