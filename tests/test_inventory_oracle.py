"""Inventory jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tierscope.plans import inventory_jobs as J
from tierscope.plans import inventory_sql as S
from tierscope.plans import report_jobs as RP

CASES = [
    ("clean_inventory", J.clean_inventory, S.CLEAN_INVENTORY_SQL),
    ("cleaning_audit", J.cleaning_audit, S.CLEANING_AUDIT_SQL),
    ("future_access", J.future_access, S.FUTURE_ACCESS_SQL),
    ("hot_files", J.hot_files, S.HOT_FILES_SQL),
    ("cold_files", J.cold_files, S.COLD_FILES_SQL),
    ("especially_hot_files", J.especially_hot_files, S.ESPECIALLY_HOT_FILES_SQL),
    ("especially_cold_files", J.especially_cold_files, S.ESPECIALLY_COLD_FILES_SQL),
    ("max_depth", J.max_depth, S.MAX_DEPTH_SQL),
    ("tier_totals", J.tier_totals, S.TIER_TOTALS_SQL),
    ("top_dirs_by_depth", J.top_dirs_by_depth, S.TOP_DIRS_BY_DEPTH_SQL),
    ("top_leaf_dirs", J.top_leaf_dirs, S.TOP_LEAF_DIRS_SQL),
    ("top_leaf_pairs", J.top_leaf_pairs, S.TOP_LEAF_PAIRS_SQL),
    ("size_by_extension", J.size_by_extension, S.SIZE_BY_EXTENSION_SQL),
    ("largest_files", J.largest_files, S.LARGEST_FILES_SQL),
    ("accessed_within_months", J.accessed_within_months, S.ACCESSED_WITHIN_MONTHS_SQL),
    ("cooling_curve", J.cooling_curve, S.COOLING_CURVE_SQL),
    ("extension_coldness", J.extension_coldness, S.EXTENSION_COLDNESS_SQL),
    ("folder_coldness", J.folder_coldness, S.FOLDER_COLDNESS_SQL),
    ("hierarchy_coldness", J.hierarchy_coldness, S.HIERARCHY_COLDNESS_SQL),
    ("modifications_by_month", J.modifications_by_month, S.MODIFICATIONS_BY_MONTH_SQL),
    ("size_means", J.size_means, S.SIZE_MEANS_SQL),
    ("size_statistics", J.size_statistics, S.SIZE_STATISTICS_SQL),
    ("crawl_error_summary", J.crawl_error_summary, S.CRAWL_ERROR_SUMMARY_SQL),
    ("dataset_summary", J.dataset_summary, S.DATASET_SUMMARY_SQL),
    ("top_extensions_with_other", J.top_extensions_with_other, S.TOP_EXTENSIONS_WITH_OTHER_SQL),
    ("age_bucket_counts", J.age_bucket_counts, S.AGE_BUCKET_COUNTS_SQL),
    ("pivot_season_status", J.pivot_season_status, S.PIVOT_SEASON_STATUS_SQL),
    ("pivot_extension_status", J.pivot_extension_status, S.PIVOT_EXTENSION_STATUS_SQL),
    ("pivot_department_status", J.pivot_department_status, S.PIVOT_DEPARTMENT_STATUS_SQL),
    ("status_summary", J.status_summary, S.STATUS_SUMMARY_SQL),
    ("pivot_extension_department", J.pivot_extension_department, S.PIVOT_EXTENSION_DEPARTMENT_SQL),
    ("profile_table", J.profile_table, S.PROFILE_TABLE_SQL),
    ("age_bucket_crosstab", J.age_bucket_crosstab, S.AGE_BUCKET_CROSSTAB_SQL),
    ("age_bucket_shares", J.age_bucket_shares, S.AGE_BUCKET_SHARES_SQL),
    ("size_age_correlation", J.size_age_correlation, S.SIZE_AGE_CORRELATION_SQL),
    ("hierarchy_under_mount", J.hierarchy_under_mount, S.HIERARCHY_UNDER_MOUNT_SQL),
    ("enrich_inventory_v1", J.enrich_inventory_v1, S.ENRICH_INVENTORY_V1_SQL),
    ("convert_inventory", J.convert_inventory, S.CONVERT_INVENTORY_SQL),
    ("path_prefixes", J.path_prefixes, S.PATH_PREFIXES_SQL),
    ("humanize_sizes", J.humanize_sizes, S.HUMANIZE_SIZES_SQL),
    ("status_report_export", RP.status_report_export, S.STATUS_REPORT_EXPORT_SQL),
    ("directory_usage", J.directory_usage, S.DIRECTORY_USAGE_SQL),
    ("archive_plan", J.archive_plan, S.ARCHIVE_PLAN_SQL),
    ("team_coldness", J.team_coldness, S.TEAM_COLDNESS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)
