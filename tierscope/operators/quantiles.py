"""Exact grouped quantiles without holding a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer.  That is fine for a few thousand values, but a global statistic over a
100 TB listing would funnel every distinct size into a single task.  This
operator instead:

1. counts each distinct value per group (a normal partial/final aggregate);
2. assigns values to monotone logarithmic buckets (16 per power of two) and
   counts rows per bucket -- at most a few thousand rows per group;
3. turns bucket counts into starting ranks with a window partitioned by group;
4. cuts each bucket that holds a wanted rank into ``SLICES`` equal slices
   between its smallest and largest value, in case most values lie close
   together, and finds the slice with the rank in the same way;
5. walks the distinct values of that slice only.

Only the frequency table is shuffled by value; no step sorts a whole group.

Tables with a few rows per group are stored before they are joined with the
frequency table.  Spark then knows their size and, while they are small, sends
them to the tasks instead of shuffling the frequency table to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.session import materialize, stored

_NONPOSITIVE_BUCKET = -(10**6)
SLICES = 256


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group,
    such as "all hosts", is a real group).  Keeps the left key columns."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _bucket(v: Column) -> Column:
    """Monotone non-decreasing bucket of a number: 16 buckets per octave."""
    x = v.cast("double")
    e = F.floor(F.log2(x))
    within = F.floor((x / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(16.0))
    return F.when(x > 0, (e * F.lit(16) + within).cast("bigint")).otherwise(F.lit(_NONPOSITIVE_BUCKET).cast("bigint"))


def _rank_exprs(n: Column, p: float, method: str) -> list[Column]:
    """Zero-based ranks needed for one quantile."""
    if method == "linear":
        pos = F.lit(p) * (n - F.lit(1)).cast("double")
        lo = F.floor(pos).cast("bigint")
        hi = F.ceil(pos).cast("bigint")
        return [lo, hi]
    if method == "nearest":
        # Smallest v with at least ceil(p * n) values <= v; rounding guards
        # against binary noise such as 0.29 * 100 = 28.999999999999996.
        r = F.greatest(F.ceil(F.round(F.lit(p) * n.cast("double"), 9)).cast("bigint"), F.lit(1).cast("bigint"))
        return [r - F.lit(1)]
    raise ValueError(f"unknown quantile method {method!r}")


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str, materialized: bool = True) -> DataFrame:
    """``keys, _v, _c``: how often each value occurs per group, NULL included.

    This is the one pass over the input that every exact statistic here
    needs.  Its partial aggregation combines repeated values map-side, so a
    hot group costs one row per distinct value, not one per input row.  The
    table is written once to the shared checkpoint folder (``materialized``),
    so the rank walk, the moments and the mode that read it several times do
    not recompute -- rescan, deduplicate, rejoin -- the input each time.
    NaN, which sorts above every number, is not a usable measurement and is
    left out.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v"))
    if dict(vals.dtypes)["_v"] in ("double", "float"):
        vals = vals.where(F.col("_v").isNull() | ~F.isnan("_v"))
    freq = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return materialize(freq) if materialized else freq


def frequency_moments(freq: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group from a frequency table: ``_rows`` (NULLs included), ``_n``,
    ``_sum``, ``_mean``, ``_min``, ``_max`` and the sample deviation ``_std``.

    The deviation takes two passes over the (small) frequency table --
    group means first, then squared distances from them -- which is as
    stable as a streaming variance.  Sums of whole numbers stay exact.
    """
    keys = list(keys)
    is_whole = dict(freq.dtypes)["_v"] in ("bigint", "int", "smallint", "tinyint")
    weighted = F.col("_v") * F.col("_c") if is_whole else F.col("_v").cast("double") * F.col("_c")
    first = freq.groupBy(*keys).agg(
        F.sum("_c").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0).cast("bigint")).alias("_n"),
        F.sum(weighted).alias("_sum"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).withColumn("_mean", F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")))
    first = stored(first)
    centred = join_on(freq.where(F.col("_v").isNotNull()), first.select(*keys, "_mean"), keys)
    spread = centred.groupBy(*keys).agg(
        F.sum(F.col("_c") * F.pow(F.col("_v").cast("double") - F.col("_mean"), 2)).alias("_ss")
    )
    out = join_on(first, spread, keys, "left")
    return out.withColumn(
        "_std",
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - F.lit(1)).cast("double"))),
    ).drop("_ss")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    method: str = "linear",
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys``.

    ``probs`` maps output column names to probabilities.  ``method='linear'``
    interpolates between order statistics at position ``p * (n - 1)`` (numpy's
    default); ``method='nearest'`` returns the smallest value with at least
    ``ceil(p * n)`` values at or below it.  NULL values are ignored; a group
    without values gets no row (join it back to keep it).
    Returns ``keys`` plus one double column per entry of ``probs``.
    """
    keys = list(keys)
    global_group = not keys
    if global_group:
        # One group over everything: a constant key keeps the plan uniform.
        df = df.withColumn("_g", F.lit(0))
        keys = ["_g"]
    out = quantiles_from_frequencies(value_frequencies(df, keys, value), keys, probs, method)
    if global_group:
        return _one_row(out, list(probs))
    return out


def _one_row(out: DataFrame, names: list[str]) -> DataFrame:
    """A global aggregate yields exactly one row, NULLs when there are no values."""
    return out.groupBy().agg(*[F.max(name).alias(name) for name in names])


def quantiles_from_frequencies(freq: DataFrame, keys: Sequence[str], probs: dict[str, float], method: str) -> DataFrame:
    """Exact quantiles per group from a ``value_frequencies`` table."""
    keys = list(keys)
    freq = freq.where(F.col("_v").isNotNull()).withColumn("_b", _bucket(F.col("_v")))

    # Rows per bucket, then each bucket's first rank and the group size.
    buckets = freq.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.min("_v").cast("double").alias("_lo"), F.max("_v").cast("double").alias("_hi"))
    by_group = Window.partitionBy(*keys)
    ordered = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys, "_b", "_bc", "_lo", "_hi",
        F.coalesce(F.sum("_bc").over(ordered), F.lit(0)).alias("_start"),
        F.sum("_bc").over(by_group).alias("_n"),
    )

    # Every bucket row knows n, so it can test which wanted ranks it holds.
    wanted = []
    for name, p in probs.items():
        for slot, r in enumerate(_rank_exprs(F.col("_n"), p, method)):
            wanted.append(F.struct(F.lit(name).alias("_q"), F.lit(slot).alias("_slot"), r.alias("_r")))
    located = buckets.select(*keys, "_b", "_bc", "_lo", "_hi", "_start", "_n", F.inline(F.array(*wanted)))
    located = located.where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_bc")))
    located = stored(located)

    # The same once more for slices of the buckets that hold a wanted rank.
    needed = located.select(*keys, "_b", "_lo", "_hi").distinct()
    share = F.try_divide(F.col("_v").cast("double") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    cut = join_on(freq, needed, keys + ["_b"]).withColumn("_s", F.least(F.floor(F.coalesce(share, F.lit(0.0)) * SLICES), F.lit(SLICES - 1)))
    earlier = Window.partitionBy(*keys, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy(*keys, "_b", "_s").agg(F.sum("_c").alias("_sc")).withColumn("_before", F.coalesce(F.sum("_sc").over(earlier), F.lit(0)))
    place = F.col("_r") - F.col("_start") - F.col("_before")
    located = join_on(located, slices, keys + ["_b"]).withColumn("_place", place).where((place >= 0) & (place < F.col("_sc")))

    # Walk only the distinct values of the slices that hold a wanted rank.
    at = [*keys, "_b", "_s"]
    within = Window.partitionBy(*at).orderBy("_v")
    cum = join_on(cut, located.select(*at).distinct(), at, "left_semi").select(
        *at, "_v", "_c",
        (F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_c")).alias("_cb"),
    )
    hits = join_on(located, cum, at).where((F.col("_place") >= F.col("_cb")) & (F.col("_place") < F.col("_cb") + F.col("_c")))

    exprs = []
    for name, p in probs.items():
        if method == "linear":
            lo = F.max(F.when((F.col("_q") == name) & (F.col("_slot") == 0), F.col("_v").cast("double")))
            hi = F.max(F.when((F.col("_q") == name) & (F.col("_slot") == 1), F.col("_v").cast("double")))
            pos = F.lit(p) * (F.max("_n") - F.lit(1)).cast("double")
            exprs.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
        else:
            exprs.append(F.max(F.when(F.col("_q") == name, F.col("_v").cast("double"))).alias(name))
    return hits.groupBy(*keys).agg(*exprs)


def mode_from_frequencies(freq: DataFrame, keys: Sequence[str], alias: str = "mode") -> DataFrame:
    """Most frequent non-NULL value per group, the smallest one on ties."""
    keys = list(keys)
    best = F.max(F.struct(F.col("_c"), (-F.col("_v")).alias("_neg"), F.col("_v").alias("_x")))
    return freq.where(F.col("_v").isNotNull()).groupBy(*keys).agg(best.alias("_best")).select(
        *keys, F.col("_best._x").alias(alias)
    )
