"""Inventory jobs: each reads the tables of one folder and returns a report.

Every job has the signature ``job(spark, folder) -> DataFrame``; the folder
holds ``file_listing.parquet`` and ``crawl_errors.parquet``.  The report date
is the listing's reference date unless a caller passes another one to the
operator functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierscope.operators import coldness as C
from tierscope.operators import folders as D
from tierscope.operators import inventory as I
from tierscope.operators import reports as R
from tierscope.operators import status as S
from tierscope.session import fresh_dir
from tierscope.sources.tables import read_table


def _inv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_listing")


# First generation: cleaned inventory, tiers and top lists.


def clean_inventory(spark, folder):
    return I.clean_inventory(_inv(spark, folder))


def cleaning_audit(spark, folder):
    return I.cleaning_audit(_inv(spark, folder))


def future_access(spark, folder):
    return I.future_access(_inv(spark, folder))


def enrich_inventory_v1(spark, folder):
    return I.enrich_v1(_inv(spark, folder))


def hot_files(spark, folder):
    return I.tier_files(_inv(spark, folder), "hot")


def cold_files(spark, folder):
    return I.tier_files(_inv(spark, folder), "cold")


def especially_hot_files(spark, folder):
    return I.tier_files(_inv(spark, folder), "especially_hot")


def especially_cold_files(spark, folder):
    return I.tier_files(_inv(spark, folder), "especially_cold")


def max_depth(spark, folder):
    return I.max_depth(_inv(spark, folder))


def path_prefixes(spark, folder):
    return I.path_prefixes(_inv(spark, folder))


def tier_totals(spark, folder):
    return R.tier_totals(_inv(spark, folder))


def size_by_extension(spark, folder):
    return R.size_by_extension(_inv(spark, folder))


def size_statistics(spark, folder):
    return R.size_statistics(_inv(spark, folder))


def size_means(spark, folder):
    return R.size_means(_inv(spark, folder))


def modifications_by_month(spark, folder):
    return R.modifications_by_month(_inv(spark, folder))


def size_age_correlation(spark, folder):
    return R.size_age_correlation(_inv(spark, folder))


def accessed_within_months(spark, folder):
    return R.accessed_within_months(_inv(spark, folder))


def cooling_curve(spark, folder):
    return R.cooling_curve(_inv(spark, folder))


def top_dirs_by_depth(spark, folder):
    return R.top_dirs_by_depth(_inv(spark, folder))


def top_leaf_dirs(spark, folder):
    return R.top_leaf_dirs(_inv(spark, folder))


def top_leaf_pairs(spark, folder):
    return R.top_leaf_pairs(_inv(spark, folder))


def largest_files(spark, folder):
    return R.largest_files(_inv(spark, folder))


def extension_coldness(spark, folder):
    return R.extension_coldness(_inv(spark, folder))


def folder_coldness(spark, folder):
    return R.folder_coldness(_inv(spark, folder))


def hierarchy_coldness(spark, folder):
    return R.hierarchy_coldness(_inv(spark, folder))


def sample_rows(spark, folder):
    return R.sample_rows(_inv(spark, folder), n=100, seed=1)


def profile_table(spark, folder):
    return R.profile_table(_inv(spark, folder))


def humanize_sizes(spark, folder):
    return R.humanize_sizes(_inv(spark, folder))


def approx_size_percentiles(spark, folder):
    return R.approx_size_percentiles(_inv(spark, folder))


def crawl_error_summary(spark, folder):
    return R.crawl_error_summary(read_table(spark, folder, "crawl_errors"))


# Second generation: age buckets below the mount.


def hierarchy_under_mount(spark, folder):
    return I.hierarchy_under_mount(_inv(spark, folder))


def age_bucket_counts(spark, folder):
    return C.age_bucket_counts(_inv(spark, folder))


def age_bucket_crosstab(spark, folder):
    return C.age_bucket_crosstab(_inv(spark, folder))


def age_bucket_shares(spark, folder):
    return C.age_bucket_shares(_inv(spark, folder))


def dataset_summary(spark, folder):
    return C.dataset_summary(_inv(spark, folder))


def top_extensions_with_other(spark, folder):
    return C.top_extensions_with_other(_inv(spark, folder))


# Third generation: enriched form, status labels and pivots.


def convert_inventory(spark, folder, out: str | None = None):
    """Write the enriched inventory as a Parquet dataset at ``out``, a new folder, and return it read back."""
    out = out or f"{fresh_dir(spark, 'inventory')}/inventory"
    I.convert_inventory(_inv(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def status_summary(spark, folder):
    return S.status_summary(_inv(spark, folder))


def pivot_extension_department(spark, folder):
    return S.pivot_extension_department(_inv(spark, folder))


def pivot_season_status(spark, folder):
    return S.pivot_season_status(_inv(spark, folder))


def pivot_extension_status(spark, folder):
    return S.pivot_extension_status(_inv(spark, folder))


def pivot_department_status(spark, folder):
    return S.pivot_department_status(_inv(spark, folder))


# Whole directory trees.


def archive_plan(spark, folder):
    return D.archive_plan(_inv(spark, folder), read_table(spark, folder, "crawl_errors"))


def team_coldness(spark, folder):
    return D.team_coldness(_inv(spark, folder), read_table(spark, folder, "directory_teams"))


def directory_usage(spark, folder):
    return D.directory_usage(_inv(spark, folder))
