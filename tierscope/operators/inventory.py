"""Preparing a file inventory: cleaning, ages, tiers and per-file features.

An inventory has one row per file: ``path, access_time, modify_time,
change_time, size, file_type, error``.  Times are wall-clock ``timestamp_ntz``.

First-generation reports work on the *cleaned* inventory: rows without a path
or access time, or with an access after the report date, are dropped and
backslashes become '/'.  Ages are whole days, floored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions import paths as P
from tierscope.functions.time import DEFAULT_AS_OF, age_cutoff, days_between, days_since, ntz_literal

HOT_DAYS = 30
COLD_DAYS = 180
ESPECIALLY_HOT_GAP = 365
ESPECIALLY_COLD_GAP = 7
ESPECIALLY_COLD_IDLE = 90

TIER_NAMES = ("hot", "cold", "especially_hot", "especially_cold")


def clean_inventory(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Drop rows without path or access time, and accesses after ``as_of``.

    Backslashes in kept paths become '/'.  The filter is a plain comparison on
    the stored column, so it is pushed into the Parquet scan.
    """
    kept = inv.where(
        F.col("path").isNotNull() & F.col("access_time").isNotNull() & (F.col("access_time") <= ntz_literal(as_of))
    )
    return kept.select(
        P.slash_path("path").alias("path"), "access_time", "modify_time", "change_time", "size"
    )


def with_ages(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Adds ``age_days`` (since access) and ``gap_days`` (modification to access)."""
    return inv.withColumn("age_days", days_since(F.col("access_time"), as_of)).withColumn(
        "gap_days", days_between(F.col("modify_time"), F.col("access_time"))
    )


def cleaned(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaning followed by ages: the input of every first-generation report."""
    return with_ages(clean_inventory(inv, as_of), as_of)


# Tier predicates.  Age tests are rewritten as comparisons of access_time with
# a literal so that Parquet row groups can be skipped on the time column.


def is_hot(as_of: str = DEFAULT_AS_OF, days: int = HOT_DAYS) -> Column:
    return F.col("access_time") > age_cutoff(as_of, days)


def is_cold(as_of: str = DEFAULT_AS_OF, days: int = COLD_DAYS) -> Column:
    return F.col("access_time") <= age_cutoff(as_of, days)


def is_especially_hot(as_of: str = DEFAULT_AS_OF, days: int = HOT_DAYS, gap: int = ESPECIALLY_HOT_GAP) -> Column:
    """Hot files whose content is more than ``gap`` days older than the read."""
    return is_hot(as_of, days) & (F.col("gap_days") > F.lit(gap))


def is_especially_cold(
    as_of: str = DEFAULT_AS_OF,
    days: int = COLD_DAYS,
    gap: int = ESPECIALLY_COLD_GAP,
    idle: int = ESPECIALLY_COLD_IDLE,
) -> Column:
    """Cold files read within ``gap`` days of being written, then left for ``idle`` days.

    Negative gaps qualify, NULL gaps do not.
    """
    return is_cold(as_of, days) & F.col("gap_days").isNotNull() & (F.col("gap_days") <= F.lit(gap)) & is_cold(as_of, idle)


def tier_predicates(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    return {
        "hot": is_hot(as_of),
        "cold": is_cold(as_of),
        "especially_hot": is_especially_hot(as_of),
        "especially_cold": is_especially_cold(as_of),
    }


def explode_tiers(df: DataFrame, as_of: str = DEFAULT_AS_OF, tiers=TIER_NAMES) -> DataFrame:
    """One row per (file, tier it belongs to); tiers overlap.

    A single scan feeds every tier: the tier names a row belongs to are built
    as an array and exploded inside the same codegen stage.
    """
    preds = tier_predicates(as_of)
    names = F.filter(F.array(*[F.when(preds[t], F.lit(t)) for t in tiers]), lambda x: x.isNotNull())
    return df.withColumn("tier", F.explode(names))


def tier_files(inv: DataFrame, tier: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned files of one tier with ``path, size, age_days, gap_days``."""
    pred = tier_predicates(as_of)[tier]
    return cleaned(inv, as_of).where(pred).select("path", "size", "age_days", "gap_days")


def future_access(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Files whose last access lies after ``as_of``; path as stored."""
    return inv.where(F.col("path").isNotNull() & (F.col("access_time") > ntz_literal(as_of))).select(
        "path", "access_time"
    )


def cleaning_audit(inv: DataFrame, as_of: str = DEFAULT_AS_OF, mount: str = "/mnt/") -> DataFrame:
    """One row counting rows with missing fields, future access, bad size or a
    path outside the mount -- a single aggregation pass."""

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return inv.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("path").isNull()).alias("missing_path"),
        count_if(F.col("access_time").isNull()).alias("missing_access_time"),
        count_if(F.col("modify_time").isNull()).alias("missing_modify_time"),
        count_if(F.col("change_time").isNull()).alias("missing_change_time"),
        count_if(F.col("size").isNull()).alias("missing_size"),
        count_if(F.col("access_time") > ntz_literal(as_of)).alias("future_access"),
        count_if(F.col("size") < 0).alias("negative_size"),
        count_if(~F.coalesce(F.col("path").startswith(mount), F.lit(False))).alias("outside_mount"),
        count_if(F.col("error").isNotNull()).alias("failed_stat"),
    )


def enrich_v1(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First-generation per-file features of the cleaned inventory."""
    df = cleaned(inv, as_of)
    return df.select(
        "path",
        "size",
        "age_days",
        "gap_days",
        P.extension_v1("path").alias("extension"),
        P.directory("path").alias("directory"),
        P.depth("path").alias("depth"),
        P.leaf_dir("path").alias("leaf_dir"),
        P.leaf_pair("path").alias("leaf_pair"),
        P.positional_level("path", 1).alias("mountpoint"),
        P.positional_level("path", 2).alias("season"),
        P.positional_level("path", 3).alias("event"),
    )


def max_depth(inv: DataFrame, as_of: str = DEFAULT_AS_OF, cap: int | None = None) -> DataFrame:
    """Deepest path of the cleaned inventory, optionally capped."""
    m = F.max(P.depth("path"))
    if cap is not None:
        m = F.least(m, F.lit(cap))
    return clean_inventory(inv, as_of).agg(m.cast("int").alias("max_depth"))


def path_prefixes(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every cleaned file at every depth 1..D with its prefix at that depth.

    D is the inventory's maximum depth, a scalar subquery evaluated once.  The
    output is D times the input; reports that only need totals per prefix
    should aggregate first (see ``reports.top_dirs_by_depth``).
    """
    df = clean_inventory(inv, as_of).select("path", "size")
    d = max_depth(inv, as_of).scalar()
    return (
        df.select("path", "size", F.explode(F.sequence(F.lit(1), d)).alias("depth"))
        .select("path", F.col("depth").cast("int").alias("depth"), P.prefix_at("path", F.col("depth")).alias("prefix"), "size")
    )


def hierarchy_under_mount(inv: DataFrame, mount: str = "/mnt/") -> DataFrame:
    """Second-generation labels for every row with an access time."""
    df = inv.where(F.col("access_time").isNotNull())
    h = P.under_mount("path", mount)
    return df.select(
        "path", h["season"].alias("season"), h["event"].alias("event"), h["department"].alias("department"),
        P.extension_v2("path").alias("file_extension"),
    )


def convert_inventory(inv: DataFrame, as_of: str = DEFAULT_AS_OF, levels: int = 3) -> DataFrame:
    """Third-generation enriched form; no row is dropped.

    Hierarchy columns come from splitting on runs of either slash with empty
    parts dropped; ``remaining_level_N`` are directories below the department,
    never the file name.
    """
    cols = [
        "path", "access_time", "modify_time", "change_time", "size", "error",
        days_since(F.col("access_time"), as_of).alias("days_since_last_access"),
        days_since(F.col("modify_time"), as_of).alias("days_since_last_modify"),
        days_since(F.col("change_time"), as_of).alias("days_since_last_change"),
        P.extension_v3("path").alias("file_extension"),
        P.file_name("path").alias("filename_with_extension"),
        P.file_stem("path").alias("filename_without_extension"),
        P.component_v3("path", 0).alias("mount_point"),
        P.component_v3("path", 1).alias("season"),
        P.component_v3("path", 2).alias("event"),
        P.department_v3("path").alias("department"),
    ]
    cols += [P.remaining_level("path", i).alias(f"remaining_level_{i}") for i in range(1, levels + 1)]
    return inv.select(*cols)


def access_status_column(days: Column, hot: int = HOT_DAYS, cold: int = COLD_DAYS) -> Column:
    """Hot / Warm / Cold from clamped days; NULL days are Warm."""
    return (
        F.when(days.isNull(), F.lit("Warm"))
        .when(days <= F.lit(hot), F.lit("Hot"))
        .when(days >= F.lit(cold), F.lit("Cold"))
        .otherwise(F.lit("Warm"))
    )


def with_access_status(inv: DataFrame, as_of: str = DEFAULT_AS_OF, hot: int = HOT_DAYS, cold: int = COLD_DAYS) -> DataFrame:
    """Third-generation labelling: negative days clamp to 0 (a NULL stays NULL)."""
    raw = days_since(F.col("access_time"), as_of)
    clamped = F.when(raw < 0, F.lit(0).cast("bigint")).otherwise(raw)
    return inv.withColumn("days_since_last_access", clamped).withColumn(
        "access_status", access_status_column(F.col("days_since_last_access"), hot, cold)
    )
