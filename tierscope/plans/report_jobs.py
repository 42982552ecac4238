"""Full reports: the labelled export with its pivots, and the first- and
second-generation reports rendered as text lines.

A rendered report is a small DataFrame ``section, position, line``: every
section is computed by its own aggregation, formatted in Spark and unioned;
only the finished lines are meant to be printed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierscope.functions.humanize import human_count, human_percent, human_size
from tierscope.operators import coldness as C
from tierscope.operators import reports as R
from tierscope.operators import status as S
from tierscope.session import fresh_dir, materialize
from tierscope.sources.tables import read_table

# The listing columns every report section reads.
LISTING_COLUMNS = ("path", "access_time", "modify_time", "change_time", "size")
# The order in which tiers are reported.
TIERS = ("all", "hot", "cold", "especially_hot", "especially_cold")


def read_once(inv: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a many-section report over a single read of the listing.

    The pruned listing is cached (spilling to disk) while the report runs; the
    small finished result is written with ``checkpoint()`` so the cache can be
    released before returning.  A lost cache block is recomputed from the
    table, and the result does not depend on the cache at all.
    """
    base = inv.select(*LISTING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return materialize(build(base))
    finally:
        base.unpersist()


CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def export_status_report(inv: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled rows and five size pivots as CSV; return the labelled rows.

    Pivots are ordered on their byte columns before sizes are rendered as
    text, so '9.0KB' never outranks '1.0TB'.
    """
    # Six CSV writes are six jobs; they share one cached read of the listing.
    inv = inv.select(*LISTING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _export_status_report(inv, out_dir)
    finally:
        inv.unpersist()


def _export_status_report(inv: DataFrame, out_dir: str) -> DataFrame:
    rows = S.export_rows(inv)
    _csv(rows, f"{out_dir}/labelled")
    summary = S.status_summary(inv)
    _csv(
        summary.orderBy(F.array_position(F.array(*[F.lit(s) for s in S.STATUSES]), F.col("access_status"))).select(
            "access_status", "files",
            *[human_size(c, "v3").alias(c) for c in ("total_bytes", "mean_bytes", "median_bytes", "max_bytes", "min_bytes")],
        ),
        f"{out_dir}/status_summary",
    )
    ext_dep = S.pivot_extension_department(inv)
    _csv(
        ext_dep.orderBy("extension_rank", "department").select(
            "extension", "department", human_size("bytes", "v3").alias("bytes"), human_size("extension_total", "v3").alias("extension_total")
        ),
        f"{out_dir}/pivot_extension_department",
    )
    for name, piv, key in (
        ("pivot_season_status", S.pivot_season_status(inv).withColumn("rank", F.lit(0)), "season"),
        ("pivot_extension_status", S.pivot_extension_status(inv), "extension"),
        ("pivot_department_status", S.pivot_department_status(inv), "department"),
    ):
        ordered = piv.orderBy(F.col("hot_bytes").desc(), F.col(key).asc())
        _csv(
            ordered.select(key, *[human_size(c, "v3").alias(c) for c in ("hot_bytes", "warm_bytes", "cold_bytes")]),
            f"{out_dir}/{name}",
        )
    return rows


def status_report_export(spark: SparkSession, folder: str) -> DataFrame:
    inv = read_table(spark, folder, "file_listing")
    out = fresh_dir(spark, "status-report")
    export_status_report(inv, out)
    return spark.read.schema(S.export_rows(inv).schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{out}/labelled")


def _lines(section: str, df: DataFrame, order: list[Column], text: Column) -> DataFrame:
    """The finished lines of a section, numbered from 1; a section is short, so one task can number it."""
    position = F.row_number().over(Window.partitionBy(F.lit(section)).orderBy(*order))
    return df.select(F.lit(section).alias("section"), position.alias("position"), text.alias("line"))


def _place(column: str, names: Sequence[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, names)), F.col(column))


def hot_cold_lines(inv: DataFrame, k: int = 25) -> DataFrame:
    """The first-generation report: tiers, top folders and files, coldness of
    extensions, folders, seasons and events, statistics and trends.

    Of the extensions, each tier shows the `k` with the most bytes.
    """
    tier, rank = _place("tier", TIERS), F.col("rank")
    parts = [
        _lines("tiers", R.tier_totals(inv), [tier], F.format_string("%s: %s files, %s", F.col("tier"), human_count("files"), human_size("bytes"))),
        _lines("tier_extensions", R.size_by_extension(inv).where(rank <= k), [tier, rank],
               F.format_string("%s #%d .%s %s", F.col("tier"), rank, F.col("extension"), human_size("bytes"))),
        _lines("top_dirs", R.top_dirs_by_depth(inv), [tier, F.col("depth"), rank],
               F.format_string("%s depth %d #%d %s %s", F.col("tier"), F.col("depth"), rank, F.col("prefix"), human_size("bytes"))),
        _lines("leaf_dirs", R.top_leaf_dirs(inv), [tier, rank], F.format_string("%s #%d %s %s", F.col("tier"), rank, F.col("leaf_dir"), human_size("bytes"))),
        _lines("leaf_pairs", R.top_leaf_pairs(inv), [tier, rank], F.format_string("%s #%d %s %s", F.col("tier"), rank, F.col("leaf_pair"), human_size("bytes"))),
        _lines("largest_files", R.largest_files(inv), [_place("scope", TIERS), rank],
               F.format_string("%s #%d %s %s", F.col("scope"), rank, F.col("path"), human_size("size"))),
        *[
            _lines(section, found, [rank], F.format_string("#%d %s %s, %s cold", rank, F.col(name), human_size("total_bytes"), human_percent("cold_pct")))
            for section, name, found in (
                ("extensions", "extension", R.extension_coldness(inv)), ("folders", "folder", R.folder_coldness(inv)), ("seasons_and_events", "label", R.hierarchy_coldness(inv))
            )
        ],
        _lines("statistics", R.size_statistics(inv), [F.lit(1)],
               F.format_string("count %s, mean %s, median %s, max %s", human_count("count"), human_size("mean"), human_size("p50"), human_size("max"))),
        _lines("means", R.size_means(inv), [F.lit(1)], F.format_string("geometric mean %s, harmonic mean %s", human_size("geometric_mean"), human_size("harmonic_mean"))),
        _lines("modifications", R.modifications_by_month(inv), [F.col("month")], F.format_string("modified in %s: %s files", F.col("month"), human_count("files"))),
        _lines("correlation", R.size_age_correlation(inv), [F.col("var1"), F.col("var2")],
               F.format_string("%s ~ %s: %s %s", F.col("var1"), F.col("var2"), F.coalesce(F.format_number("corr", 2), F.lit("n/a")), F.col("explanation"))),
        _lines("recent_access", R.accessed_within_months(inv), [F.col("months")],
               F.format_string("read within %d months: %s", F.col("months"), human_size("bytes"))),
        _lines("cooling", R.cooling_curve(inv), [F.col("days")],
               F.format_string("idle > %d days: %s (%s)", F.col("days"), human_size("cold_bytes"), human_percent("pct_of_total"))),
    ]
    return reduce(DataFrame.union, parts)


def hot_cold_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_once(read_table(spark, folder, "file_listing"), hot_cold_lines)


def coldness_lines(inv: DataFrame) -> DataFrame:
    """The second-generation report: bucket counts, shares per category,
    top extensions and the dataset summary, in the v2 text dialect."""
    shares = C.age_bucket_shares(inv).where(F.col("files") > 0)
    parts = [
        _lines("age_buckets", C.age_bucket_counts(inv), [F.col("bucket_order")], F.format_string("%s: %s files", F.col("bucket"), human_count("files"))),
        *[
            _lines(f"{dimension}_shares", shares.where(F.col("dimension") == dimension), [F.col("category"), _place("bucket", C.bucket_names())],
                   F.format_string("%s %s: %s", F.col("category"), F.col("bucket"), human_percent("share_pct")))
            for dimension in ("season", "event", "department")
        ],
        _lines("extensions", C.top_extensions_with_other(inv), [F.col("rank")], F.format_string("#%d %s %s", F.col("rank"), F.col("extension"), human_size("bytes", "v2"))),
        _lines("summary", C.dataset_summary(inv), [F.lit(1)],
               F.format_string("%s files, %s, mean %s, %s extensions", human_count("total_files"), human_size("total_bytes", "v2"),
                               human_size("mean_size", "v2"), human_count("distinct_extensions"))),
    ]
    return reduce(DataFrame.union, parts)


def coldness_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_once(read_table(spark, folder, "file_listing"), coldness_lines)
