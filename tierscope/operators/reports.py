"""First-generation hot/cold reports over the cleaned inventory.

Every report is one lazy aggregation.  Where the original tooling looped over
tiers, months or top keys and rescanned the table each time, these compute all
of them in a single pass with conditional aggregates, then reshape the one
result row into report rows.  Top-k lists use ``row_number`` filters, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so only k
rows per key and partition cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions import paths as P
from tierscope.functions.time import DEFAULT_AS_OF, parse_as_of
from tierscope.operators import inventory as I
from tierscope.operators.quantiles import (
    frequency_moments,
    mode_from_frequencies,
    quantiles_from_frequencies,
    value_frequencies,
)
from tierscope.operators.ranks import ranked

# First-generation age groups: right-closed bins on whole days.  Age 0 is in
# no group and is reported separately as ungrouped bytes.
AGE_GROUPS = (
    ("lt_1m_bytes", 0, 30),
    ("m1_3_bytes", 30, 90),
    ("m3_6_bytes", 90, 180),
    ("m6_12_bytes", 180, 365),
    ("y1_2_bytes", 365, 730),
    ("gt_2y_bytes", 730, None),
)


def _bytes(cond: Column | None = None) -> Column:
    size = F.col("size") if cond is None else F.when(cond, F.col("size"))
    return F.coalesce(F.sum(size), F.lit(0)).cast("bigint")


def _rows(df: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into several narrow rows (an unpivot of column groups)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return df.select(F.inline(F.array(*structs)))


def _top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows per partition key under ``order``, numbered 1..k."""
    if not partition:
        # A global top-k: take k rows per task, merge them, then number k rows.
        small = df.orderBy(*order).limit(k)
        return small.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= F.lit(k))


def tier_totals(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Files and bytes of the whole cleaned inventory and of each tier."""
    df = I.cleaned(inv, as_of)
    preds = I.tier_predicates(as_of)
    aggs = [F.count(F.lit(1)).alias("all_files"), _bytes().alias("all_bytes")]
    for t, p in preds.items():
        aggs += [F.count(F.when(p, F.lit(1))).alias(f"{t}_files"), _bytes(p).alias(f"{t}_bytes")]
    wide = df.agg(*aggs)
    tiers = ["all", *preds]
    return _rows(
        wide,
        [[F.lit(t), F.col(f"{t}_files"), F.col(f"{t}_bytes")] for t in tiers],
        ["tier", "files", "bytes"],
    )


def size_by_extension(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bytes and files per extension for all, hot and cold files, ranked."""
    df = I.cleaned(inv, as_of).select("size", "access_time", P.extension_v1("path").alias("extension"))
    df = df.where(F.col("extension").isNotNull())
    names = F.filter(
        F.array(F.lit("all"), F.when(I.is_hot(as_of), F.lit("hot")), F.when(I.is_cold(as_of), F.lit("cold"))),
        lambda x: x.isNotNull(),
    )
    per = df.select("extension", "size", F.explode(names).alias("tier")).groupBy("tier", "extension").agg(
        F.count(F.lit(1)).alias("files"), _bytes().alias("bytes")
    )
    return ranked(per.select("tier", "extension", "files", "bytes"), [F.col("bytes").desc(), F.col("extension").asc()], ["tier"])


def size_statistics(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean, sample deviation, extremes, interpolated quartiles and mode.

    One materialized frequency table of sizes feeds all of them, so the
    listing is scanned and cleaned once.
    """
    df = I.clean_inventory(inv, as_of).select(F.lit(0).alias("_g"), "size").where(F.col("size").isNotNull())
    freq = value_frequencies(df, ["_g"], "size")
    base = frequency_moments(freq, ["_g"])
    q = quantiles_from_frequencies(freq, ["_g"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}, "linear")
    mode = mode_from_frequencies(freq, ["_g"])
    stats = base.join(q, "_g", "left").join(mode, "_g", "left")
    # A global report has exactly one row, with NULL statistics when empty.
    one = inv.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return one.join(stats, "_g", "left").select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_mean").alias("mean"), F.col("_std").alias("std"), F.col("_min").alias("min"),
        "p25", "p50", "p75", F.col("_max").alias("max"), "mode",
    )


def size_means(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Geometric and harmonic mean of positive sizes (NULL if none)."""
    pos = I.clean_inventory(inv, as_of).where(F.col("size") > 0)
    return pos.agg(
        F.exp(F.avg(F.ln(F.col("size").cast("double")))).alias("geometric_mean"),
        F.try_divide(F.count(F.lit(1)).cast("double"), F.sum(F.lit(1.0) / F.col("size").cast("double"))).alias(
            "harmonic_mean"
        ),
    )


def modifications_by_month(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Files per calendar month of last modification, ascending."""
    df = I.clean_inventory(inv, as_of).where(F.col("modify_time").isNotNull())
    month = F.format_string("%04d-%02d", F.year("modify_time"), F.month("modify_time"))
    return df.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("files")).orderBy("month")


# Verbal classes of a correlation coefficient.
CORRELATION_TEXT = {
    "self": "(Perfect correlation with itself)",
    "strong_pos": "(Strong positive correlation: as one increases, so does the other)",
    "moderate_pos": "(Moderate positive correlation: as one increases, the other tends to increase)",
    "moderate_neg": "(Moderate negative correlation: as one increases, the other tends to decrease)",
    "strong_neg": "(Strong negative correlation: as one increases, the other decreases significantly)",
    "weak": "(Weak or no correlation)",
}


def _explain(same: bool, corr: Column) -> Column:
    if same:
        return F.lit(CORRELATION_TEXT["self"])
    t = CORRELATION_TEXT
    return (
        F.when(corr > 0.5, F.lit(t["strong_pos"]))
        .when(corr > 0, F.lit(t["moderate_pos"]))
        .when(corr < -0.5, F.lit(t["strong_neg"]))
        .when(corr < 0, F.lit(t["moderate_neg"]))
        .otherwise(F.lit(t["weak"]))
    )


def size_age_correlation(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """2 x 2 Pearson matrix of size and days since access.

    Computed from co-moments so that a constant column gives NULL instead of
    a division error.
    """
    df = I.cleaned(inv, as_of).select(F.col("size").cast("double").alias("x"), F.col("age_days").cast("double").alias("y"))
    pair = df.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pair.agg(
        F.covar_samp("x", "y").alias("cxy"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    cxy = F.try_divide(F.col("cxy"), F.col("sx") * F.col("sy"))
    cxy = F.when((F.col("sx") > 0) & (F.col("sy") > 0), cxy)
    selfx = F.when(F.col("sx") > 0, F.lit(1.0))
    selfy = F.when(F.col("sy") > 0, F.lit(1.0))
    names = ["var1", "var2", "corr", "explanation"]
    return _rows(
        m,
        [
            [F.lit("size"), F.lit("size"), selfx, _explain(True, selfx)],
            [F.lit("size"), F.lit("days_since_access"), cxy, _explain(False, cxy)],
            [F.lit("days_since_access"), F.lit("size"), cxy, _explain(False, cxy)],
            [F.lit("days_since_access"), F.lit("days_since_access"), selfy, _explain(True, selfy)],
        ],
        names,
    )


def accessed_within_months(inv: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Bytes whose calendar-month distance from ``as_of`` is at most m, m = 1..months.

    One pass: a conditional sum per m, reshaped to rows.
    """
    ref = parse_as_of(as_of)
    df = I.clean_inventory(inv, as_of)
    ago = F.lit(12 * ref.year + ref.month) - (F.year("access_time") * 12 + F.month("access_time"))
    df = df.select("size", ago.alias("months_ago"))
    wide = df.agg(*[_bytes(F.col("months_ago") <= F.lit(m)).alias(f"m{m}") for m in range(1, months + 1)])
    return _rows(wide, [[F.lit(m), F.col(f"m{m}")] for m in range(1, months + 1)], ["months", "bytes"])


COOLING_DAYS = (30, 90, 180, 365, 730)


def cooling_curve(inv: DataFrame, as_of: str = DEFAULT_AS_OF, days=COOLING_DAYS) -> DataFrame:
    """Bytes, and share of all bytes, not read for more than d days."""
    df = I.clean_inventory(inv, as_of)
    wide = df.agg(_bytes().alias("total"), *[_bytes(I.is_cold(as_of, d)).alias(f"d{d}") for d in days])

    def pct(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c) * F.lit(100.0), F.col("total")), F.lit(0.0))

    return _rows(wide, [[F.lit(d), F.col(f"d{d}"), pct(f"d{d}")] for d in days], ["days", "cold_bytes", "pct_of_total"])


def _best_above(held: Column, limit: Column, k: int) -> Column:
    """For each depth from 2 to ``limit``, the k first files of all smaller depths, passed on from depth to depth."""
    levels = "array<struct<depth:int,files:array<struct<less:bigint,prefix:string>>>>"

    def step(told: Column, depth: Column) -> Column:
        before = F.coalesce(F.try_element_at(told, F.lit(-1))["files"], F.array())
        new = F.coalesce(F.try_element_at(held, depth - 1), F.array())
        files = F.slice(F.array_sort(F.concat(before, new)), 1, k)
        return F.concat(told, F.array(F.struct(depth.cast("int").alias("depth"), files.alias("files")))).cast(levels)

    depths = F.when(limit > 1, F.sequence(F.lit(2), limit)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(depths, F.array().cast(levels), step)


def top_dirs_by_depth(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 20, cap: int | None = None) -> DataFrame:
    """Largest directory prefixes by bytes at every depth, for every tier.

    A prefix at depth d is the first d '/'-parts of a path, or the whole path
    when it is shorter.  Instead of multiplying every file by the maximum
    depth, the work is split:

    * directory prefixes (d below the file's own depth) come from a per-tier
      aggregate by parent directory -- one row per directory, not per file --
      exploded over its depths;
    * a file is its own prefix from its depth on.  Files at exactly depth d can
      merge with directory prefixes of d parts, so they join that aggregate;
      deeper d can only see the file itself, so only the k largest files of all
      smaller depths are passed on from depth to depth.

    Only k rows per (tier, depth) survive the final ranking, and a depth whose
    tier has at most one distinct prefix is skipped.
    """
    base = I.cleaned(inv, as_of).select("path", "size", "access_time", "gap_days")
    base = I.explode_tiers(base, as_of).select("tier", "path", "size", P.depth("path").alias("own_depth"))
    # The deepest level, as a scalar subquery evaluated once.
    limit = I.max_depth(inv, as_of, cap).scalar()

    # Files merged by path: repeated rows add up.
    files = base.groupBy("tier", "path", "own_depth").agg(_bytes().alias("bytes"))

    # Directory prefixes, aggregated per parent directory first.
    dirs = (
        base.where(F.col("own_depth") > 1)
        .groupBy("tier", P.directory("path").alias("dir"), "own_depth")
        .agg(_bytes().alias("bytes"))
        .select(
            "tier", "dir", "bytes",
            F.explode(F.sequence(F.lit(1), F.least(F.col("own_depth") - 1, limit))).alias("depth"),
        )
        .select("tier", F.col("depth").cast("int").alias("depth"), P.prefix_at("dir", F.col("depth")).alias("prefix"), "bytes")
    )
    # With a cap, files deeper than it are not their own prefix at any depth.
    own_files = files if cap is None else files.where(F.col("own_depth") <= limit)
    own_level = own_files.select(
        "tier", F.col("own_depth").cast("int").alias("depth"), F.col("path").alias("prefix"), "bytes"
    )
    merged = dirs.unionByName(own_level).groupBy("tier", "depth", "prefix").agg(F.sum("bytes").alias("bytes"))

    # Two rows at least, to see whether a depth has more than one prefix.
    most = max(k, 2)
    # Files shown at depths below their own level: the best of all depths above.
    shallow = _top_k(files, ["tier", "own_depth"], [F.col("bytes").desc(), F.col("path").asc()], most, "_r")
    held = shallow.groupBy("tier", "own_depth").agg(F.collect_list(F.struct((-F.col("bytes")).alias("less"), F.col("path").alias("prefix"))).alias("files"))
    levels = held.groupBy("tier").agg(F.map_from_entries(F.collect_list(F.struct("own_depth", "files"))).alias("held"))
    levels = levels.withColumn("_limit", limit)
    carried = levels.select("tier", F.explode(_best_above(F.col("held"), F.col("_limit"), most)).alias("_at")).select("tier", "_at.depth", F.explode("_at.files").alias("_f"))
    carried = carried.select("tier", "depth", "_f.prefix", (-F.col("_f.less")).alias("bytes"))
    candidates = merged.unionByName(carried)
    ranked = _top_k(candidates, ["tier", "depth"], [F.col("bytes").desc(), F.col("prefix").asc()], most)
    spread = Window.partitionBy("tier", "depth")
    return (
        ranked.withColumn("_n", F.count(F.lit(1)).over(spread))
        .where((F.col("_n") > 1) & (F.col("rank") <= k))
        .select("tier", "depth", "rank", "prefix", F.col("bytes").cast("bigint").alias("bytes"))
    )


def _top_by_name(inv: DataFrame, as_of: str, name_col: Column, name: str, k: int) -> DataFrame:
    base = I.cleaned(inv, as_of).select(name_col.alias(name), "size", "access_time", "gap_days")
    per = I.explode_tiers(base, as_of).groupBy("tier", name).agg(_bytes().alias("bytes"))
    return _top_k(per, ["tier"], [F.col("bytes").desc(), F.col(name).asc()], k).select("tier", "rank", name, "bytes")


def top_leaf_dirs(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Largest parent-directory names per tier; equal names in different trees merge."""
    return _top_by_name(inv, as_of, P.leaf_dir("path"), "leaf_dir", k)


def top_leaf_pairs(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Largest last-two-directory names per tier."""
    return _top_by_name(inv, as_of, P.leaf_pair("path"), "leaf_pair", k)


def largest_files(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The k largest files overall, among hot and among cold files."""
    df = I.clean_inventory(inv, as_of).where(F.col("size").isNotNull())
    scopes = F.filter(
        F.array(F.lit("all"), F.when(I.is_hot(as_of), F.lit("hot")), F.when(I.is_cold(as_of), F.lit("cold"))),
        lambda x: x.isNotNull(),
    )
    df = df.select("path", "size", F.explode(scopes).alias("scope"))
    return _top_k(df, ["scope"], [F.col("size").desc(), F.col("path").asc()], k).select("scope", "rank", "path", "size")


def _coldness(df: DataFrame, key: str, as_of: str, k: int) -> DataFrame:
    """Bytes, cold bytes, cold share and bytes per age group, top k keys by bytes."""
    age = F.col("age_days")
    aggs = [_bytes().alias("total_bytes"), _bytes(I.is_cold(as_of)).alias("cold_bytes")]
    for name, lo, hi in AGE_GROUPS:
        cond = age > F.lit(lo) if hi is None else (age > F.lit(lo)) & (age <= F.lit(hi))
        aggs.append(_bytes(cond).alias(name))
    aggs.append(_bytes(age == F.lit(0)).alias("ungrouped_bytes"))
    per = df.groupBy(key).agg(*aggs).withColumn(
        "cold_pct", F.coalesce(F.try_divide(F.col("cold_bytes") * F.lit(100.0), F.col("total_bytes")), F.lit(0.0))
    )
    top = _top_k(per, [], [F.col("total_bytes").desc(), F.col(key).asc()], k)
    cols = [key, "total_bytes", "cold_bytes", "cold_pct", *[g[0] for g in AGE_GROUPS], "ungrouped_bytes", "rank"]
    return top.select(*cols)


def extension_coldness(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 25) -> DataFrame:
    df = I.cleaned(inv, as_of).withColumn("extension", P.extension_v1("path")).where(F.col("extension").isNotNull())
    return _coldness(df, "extension", as_of, k)


def folder_coldness(inv: DataFrame, as_of: str = DEFAULT_AS_OF, depth: int = 3, k: int = 20) -> DataFrame:
    df = I.cleaned(inv, as_of).withColumn("folder", P.prefix_at("path", depth))
    return _coldness(df, "folder", as_of, k)


def hierarchy_coldness(inv: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    df = I.cleaned(inv, as_of)
    levels = [P.positional_level("path", i) for i in (1, 2, 3)]
    df = df.where(levels[0].isNotNull() & levels[1].isNotNull() & levels[2].isNotNull()).withColumn(
        "label", F.concat_ws("/", F.lit(""), *levels)
    )
    return _coldness(df, "label", as_of, k)


def sample_rows(df: DataFrame, n: int = 100, seed: int = 1) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows without replacement.

    The rows with the n smallest hashes of seed and whole row win, however the
    input is partitioned; each task passes on n rows at most.  Copies of a row
    share its hash, so they are drawn together as far as there is room.
    """
    return df.orderBy(*[F.xxhash64(F.lit(seed + k), *[F.col(f"`{c}`") for c in df.columns]) for k in range(2)]).limit(n)


def profile_table(df: DataFrame) -> DataFrame:
    """Row count plus type and non-NULL count of every column, one aggregation pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = [
        [F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"_c{i}"), F.col("_rows")]
        for i, f in enumerate(fields)
    ]
    return _rows(counts, rows, ["position", "column_name", "data_type", "non_null", "rows"])


def humanize_sizes(inv: DataFrame) -> DataFrame:
    """Each distinct non-negative size in the three report dialects."""
    from tierscope.functions.humanize import human_size

    sizes = inv.select("size").where(F.col("size") >= 0).distinct()
    return sizes.select(
        "size",
        human_size("size", "v1").alias("v1_text"),
        human_size("size", "v2").alias("v2_text"),
        human_size("size", "v3").alias("v3_text"),
    )


def approx_size_percentiles(inv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of size per department, for very large inventories.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error
    about 1/accuracy), so memory does not grow with the department.
    """
    df = inv.where(F.col("size").isNotNull()).select(P.department_v3("path").alias("department"), "size")
    df = df.where(F.col("department").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("department").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "department", "files",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def crawl_error_summary(errors: DataFrame) -> DataFrame:
    """Unreadable directories per error text and season."""
    df = errors.dropDuplicates().select("error", "path", P.component_v3("path", 1).alias("season"))
    return df.groupBy("error", "season").agg(
        F.count_distinct("path").alias("directories"), F.min("path").alias("first_path")
    )

