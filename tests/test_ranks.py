"""Global ranks taken in ranges equal the position in a sorted list."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierscope.operators.ranks import ranked


def test_ranks_over_many_ranges(spark):
    rows = [(g, n * 7919 % 101, f"k{n}") for g in ("a", "b") for n in range(300)] + [("c", 5, "only")]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    expected = {(g, k): i for group in "abc" for i, (g, _, k) in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1)}
    order = [F.col("v").desc(), F.col("k").asc()]
    assert {(r["g"], r["k"]): r["rank"] for r in ranked(df, order, ["g"]).collect()} == expected
    one = ranked(df.where("g = 'a'"), order).collect()
    assert {("a", r["k"]): r["rank"] for r in one} == {key: n for key, n in expected.items() if key[0] == "a"}
    assert ranked(df.where("g = 'none'"), order, ["g"]).count() == 0
