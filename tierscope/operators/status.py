"""Third-generation Hot / Warm / Cold labelling and size pivots.

No row is dropped: a NULL access time is Warm, a future access clamps to day
0 and is Hot.  Pivots are produced in long or fixed-width form with the three
statuses as known columns, so their width never depends on the data.  Rows
whose pivot key is NULL are left out of that pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions import paths as P
from tierscope.functions.humanize import human_size
from tierscope.functions.time import DEFAULT_AS_OF
from tierscope.operators.inventory import with_access_status
from tierscope.operators.quantiles import frequency_moments, quantiles_from_frequencies, value_frequencies
from tierscope.operators.ranks import ranked
from tierscope.session import materialize

STATUSES = ("Hot", "Warm", "Cold")


def labelled(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every row with ``days_since_last_access`` (clamped) and ``access_status``."""
    return with_access_status(inv, as_of)


def export_rows(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The labelled export: path, size, clamped days, status and readable size."""
    df = labelled(inv, as_of)
    return df.select("path", "size", "days_since_last_access", "access_status", human_size("size", "v3").alias("size_hr"))


def _status_bytes(status: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("access_status") == status, F.col("size"))), F.lit(0)).cast("bigint")


def status_summary(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Total, mean, median, largest and smallest size per status; all three listed."""
    df = labelled(inv, as_of).select("access_status", "size")
    # One materialized (status, size) frequency table serves both the sums
    # and the exact median; the listing is read once.
    freq = value_frequencies(df, ["access_status"], "size")
    agg = frequency_moments(freq, ["access_status"])
    med = quantiles_from_frequencies(freq, ["access_status"], {"median_bytes": 0.5}, "linear")
    spark = inv.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "access_status string")
    out = statuses.join(agg, "access_status", "left").join(med, "access_status", "left")
    return out.select(
        "access_status",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.col("_mean").alias("mean_bytes"), "median_bytes",
        F.col("_max").alias("max_bytes"), F.col("_min").alias("min_bytes"),
    )


def _status_pivot(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        _status_bytes("Hot").alias("hot_bytes"),
        _status_bytes("Warm").alias("warm_bytes"),
        _status_bytes("Cold").alias("cold_bytes"),
    )


def _ranked_by_hot(piv: DataFrame, key: str) -> DataFrame:
    # Ranked on the numbers, never on formatted text.
    return ranked(piv, [F.col("hot_bytes").desc(), F.col(key).asc()])


def pivot_season_status(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    df = labelled(inv, as_of).select("access_status", "size", P.season_v3("path").alias("season"))
    return _status_pivot(df, "season")


def pivot_extension_status(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    df = labelled(inv, as_of).select("access_status", "size", P.extension_v3("path").alias("extension"))
    return _ranked_by_hot(_status_pivot(df, "extension"), "extension")


def pivot_department_status(inv: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    df = labelled(inv, as_of).select("access_status", "size", P.department_v3("path").alias("department"))
    return _ranked_by_hot(_status_pivot(df, "department"), "department")


def pivot_extension_department(inv: DataFrame) -> DataFrame:
    """Long form of the zero-filled extension x department byte pivot.

    Observed pairs are aggregated once; the zero cells come from crossing the
    observed extensions with the observed departments.  The department list
    is bounded by the directory layout, and each side is itself an aggregate.
    """
    df = inv.select("size", P.extension_v3("path").alias("extension"), P.department_v3("path").alias("department"))
    df = df.where(F.col("extension").isNotNull() & F.col("department").isNotNull())
    pairs = df.groupBy("extension", "department").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
    # Small, and needed three times below.
    pairs = materialize(pairs)
    exts = pairs.groupBy("extension").agg(F.sum("bytes").cast("bigint").alias("extension_total"))
    exts = ranked(exts, [F.col("extension_total").desc(), F.col("extension").asc()]).withColumnRenamed("rank", "extension_rank")
    deps = pairs.select("department").distinct()
    grid = exts.crossJoin(deps)
    return grid.join(pairs, ["extension", "department"], "left").select(
        "extension", "department", F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        "extension_total", "extension_rank",
    )
