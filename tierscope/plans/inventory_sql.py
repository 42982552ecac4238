"""Reference SQL (DuckDB dialect) for the inventory jobs.

Each constant states, independently of the Spark implementation, what one
job returns over tables registered as views under their own names.  The
test suite runs both and compares the results.
"""

# Cleaned first-generation inventory with floored ages, as a CTE.
CLEANED_CTE = r"""
cleaned AS (
  SELECT replace(path, '\', '/') AS path, access_time, modify_time, change_time, size,
         CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS BIGINT) AS age,
         CAST(floor((epoch_us(access_time) - epoch_us(modify_time)) / 86400000000.0) AS BIGINT) AS gap
  FROM file_listing
  WHERE path IS NOT NULL AND access_time IS NOT NULL AND access_time <= TIMESTAMP '2024-11-07 00:00:00'
)"""

TIERED_CTE = r"""
tiered AS (
  SELECT *, 'hot' AS tier FROM cleaned WHERE age <= 30
  UNION ALL SELECT *, 'cold' AS tier FROM cleaned WHERE age > 180
  UNION ALL SELECT *, 'especially_hot' AS tier FROM cleaned WHERE age <= 30 AND gap > 365
  UNION ALL SELECT *, 'especially_cold' AS tier FROM cleaned WHERE age > 180 AND gap <= 7 AND age > 90
)"""

CLEAN_INVENTORY_SQL = f"""WITH {CLEANED_CTE}
SELECT path, access_time, modify_time, change_time, size FROM cleaned"""

CLEANING_AUDIT_SQL = r"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE path IS NULL) AS missing_path,
  count(*) FILTER (WHERE access_time IS NULL) AS missing_access_time,
  count(*) FILTER (WHERE modify_time IS NULL) AS missing_modify_time,
  count(*) FILTER (WHERE change_time IS NULL) AS missing_change_time,
  count(*) FILTER (WHERE size IS NULL) AS missing_size,
  count(*) FILTER (WHERE access_time > TIMESTAMP '2024-11-07 00:00:00') AS future_access,
  count(*) FILTER (WHERE size < 0) AS negative_size,
  count(*) FILTER (WHERE path IS NULL OR NOT starts_with(path, '/mnt/')) AS outside_mount,
  count(*) FILTER (WHERE error IS NOT NULL) AS failed_stat
FROM file_listing"""

FUTURE_ACCESS_SQL = r"""
SELECT path, access_time FROM file_listing
WHERE path IS NOT NULL AND access_time > TIMESTAMP '2024-11-07 00:00:00'"""


def _tier_files(cond: str) -> str:
    return f"""WITH {CLEANED_CTE}
SELECT path, size, age AS age_days, gap AS gap_days FROM cleaned WHERE {cond}"""


HOT_FILES_SQL = _tier_files("age <= 30")
COLD_FILES_SQL = _tier_files("age > 180")
ESPECIALLY_HOT_FILES_SQL = _tier_files("age <= 30 AND gap > 365")
ESPECIALLY_COLD_FILES_SQL = _tier_files("age > 180 AND gap <= 7 AND age > 90")

MAX_DEPTH_SQL = f"""WITH {CLEANED_CTE}
SELECT CAST(max(len(string_split(path, '/'))) AS INTEGER) AS max_depth FROM cleaned"""

TIER_TOTALS_SQL = f"""WITH {CLEANED_CTE}, {TIERED_CTE},
tiers(tier) AS (VALUES ('hot'), ('cold'), ('especially_hot'), ('especially_cold'))
SELECT 'all' AS tier, count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM cleaned
UNION ALL
SELECT t.tier, count(x.tier) AS files, CAST(coalesce(sum(x.size), 0) AS BIGINT) AS bytes
FROM tiers t LEFT JOIN tiered x ON x.tier = t.tier GROUP BY t.tier"""

TOP_DIRS_BY_DEPTH_SQL = f"""WITH {CLEANED_CTE}, {TIERED_CTE},
d AS (SELECT max(len(string_split(path, '/'))) AS m FROM cleaned),
depths AS (SELECT unnest(range(1, (SELECT m FROM d) + 1)) AS depth),
exploded AS (
  SELECT tier, depth, array_to_string(list_slice(string_split(path, '/'), 1, depth), '/') AS prefix, size
  FROM tiered CROSS JOIN depths
),
agg AS (SELECT tier, depth, prefix, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM exploded GROUP BY tier, depth, prefix),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tier, depth ORDER BY bytes DESC, prefix ASC) AS rank,
         count(*) OVER (PARTITION BY tier, depth) AS n
  FROM agg
)
SELECT tier, CAST(depth AS INTEGER) AS depth, CAST(rank AS INTEGER) AS rank, prefix, bytes
FROM ranked WHERE rank <= 20 AND n > 1"""


def _top_names(expr: str, name: str) -> str:
    return f"""WITH {CLEANED_CTE}, {TIERED_CTE},
named AS (SELECT tier, {expr} AS {name}, size FROM tiered),
agg AS (SELECT tier, {name}, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM named GROUP BY tier, {name}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tier ORDER BY bytes DESC, {name} ASC) AS rank FROM agg)
SELECT tier, CAST(rank AS INTEGER) AS rank, {name}, bytes FROM ranked WHERE rank <= 20"""


_PARTS = "string_split(path, '/')"
TOP_LEAF_DIRS_SQL = _top_names(f"CASE WHEN len({_PARTS}) >= 2 THEN {_PARTS}[-2] ELSE '' END", "leaf_dir")
TOP_LEAF_PAIRS_SQL = _top_names(
    f"CASE WHEN len({_PARTS}) >= 3 THEN {_PARTS}[-3] || '/' || {_PARTS}[-2] "
    f"WHEN len({_PARTS}) = 2 THEN {_PARTS}[-2] ELSE '' END",
    "leaf_pair",
)

_V1_EXT = r"lower(nullif(regexp_extract(path, '\.([^./]+)$', 1), ''))"

SIZE_BY_EXTENSION_SQL = f"""WITH {CLEANED_CTE},
scoped AS (
  SELECT 'all' AS tier, {_V1_EXT} AS extension, size FROM cleaned
  UNION ALL SELECT 'hot', {_V1_EXT}, size FROM cleaned WHERE age <= 30
  UNION ALL SELECT 'cold', {_V1_EXT}, size FROM cleaned WHERE age > 180
),
agg AS (SELECT tier, extension, count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
        FROM scoped WHERE extension IS NOT NULL GROUP BY tier, extension)
SELECT tier, extension, files, bytes,
       CAST(row_number() OVER (PARTITION BY tier ORDER BY bytes DESC, extension ASC) AS INTEGER) AS rank
FROM agg"""

LARGEST_FILES_SQL = f"""WITH {CLEANED_CTE},
scoped AS (
  SELECT 'all' AS scope, path, size FROM cleaned WHERE size IS NOT NULL
  UNION ALL SELECT 'hot', path, size FROM cleaned WHERE size IS NOT NULL AND age <= 30
  UNION ALL SELECT 'cold', path, size FROM cleaned WHERE size IS NOT NULL AND age > 180
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY size DESC, path ASC) AS rank FROM scoped)
SELECT scope, CAST(rank AS INTEGER) AS rank, path, size FROM ranked WHERE rank <= 20"""

ACCESSED_WITHIN_MONTHS_SQL = f"""WITH {CLEANED_CTE},
m AS (SELECT unnest(range(1, 25)) AS months),
d AS (SELECT size, 12 * (2024 - year(access_time)) + 11 - month(access_time) AS ago FROM cleaned)
SELECT CAST(m.months AS INTEGER) AS months, CAST(coalesce(sum(d.size), 0) AS BIGINT) AS bytes
FROM m LEFT JOIN d ON d.ago <= m.months GROUP BY m.months"""

COOLING_CURVE_SQL = f"""WITH {CLEANED_CTE},
d(days) AS (VALUES (30), (90), (180), (365), (730)),
total AS (SELECT coalesce(sum(size), 0) AS t FROM cleaned)
SELECT CAST(d.days AS INTEGER) AS days,
       CAST(coalesce(sum(c.size), 0) AS BIGINT) AS cold_bytes,
       CASE WHEN (SELECT t FROM total) = 0 THEN 0.0
            ELSE 100.0 * coalesce(sum(c.size), 0) / (SELECT t FROM total) END AS pct_of_total
FROM d LEFT JOIN cleaned c ON c.age > d.days GROUP BY d.days"""


def _coldness(key_expr: str, key: str, k: int, extra_where: str = "TRUE") -> str:
    return f"""WITH {CLEANED_CTE},
keyed AS (SELECT {key_expr} AS {key}, size, age FROM cleaned),
agg AS (
  SELECT {key},
    CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 180), 0) AS BIGINT) AS cold_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 0 AND age <= 30), 0) AS BIGINT) AS lt_1m_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 30 AND age <= 90), 0) AS BIGINT) AS m1_3_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 90 AND age <= 180), 0) AS BIGINT) AS m3_6_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 180 AND age <= 365), 0) AS BIGINT) AS m6_12_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 365 AND age <= 730), 0) AS BIGINT) AS y1_2_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age > 730), 0) AS BIGINT) AS gt_2y_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE age = 0), 0) AS BIGINT) AS ungrouped_bytes
  FROM keyed WHERE {extra_where} GROUP BY {key}
),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_bytes DESC, {key} ASC) AS rank FROM agg)
SELECT {key}, total_bytes, cold_bytes,
  CASE WHEN total_bytes = 0 THEN 0.0 ELSE 100.0 * cold_bytes / total_bytes END AS cold_pct,
  lt_1m_bytes, m1_3_bytes, m3_6_bytes, m6_12_bytes, y1_2_bytes, gt_2y_bytes, ungrouped_bytes,
  CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= {k}"""


EXTENSION_COLDNESS_SQL = _coldness(_V1_EXT, "extension", 25, "extension IS NOT NULL")
FOLDER_COLDNESS_SQL = _coldness(f"array_to_string(list_slice({_PARTS}, 1, 3), '/')", "folder", 20)
HIERARCHY_COLDNESS_SQL = _coldness(
    f"CASE WHEN len({_PARTS}) >= 4 THEN '/' || {_PARTS}[2] || '/' || {_PARTS}[3] || '/' || {_PARTS}[4] END",
    "label", 20, "label IS NOT NULL",
)

MODIFICATIONS_BY_MONTH_SQL = f"""WITH {CLEANED_CTE}
SELECT strftime(modify_time, '%Y-%m') AS month, count(*) AS files
FROM cleaned WHERE modify_time IS NOT NULL GROUP BY month"""

SIZE_MEANS_SQL = f"""WITH {CLEANED_CTE}
SELECT exp(avg(ln(size))) AS geometric_mean, CASE WHEN count(*) = 0 THEN NULL ELSE count(*) / sum(1.0 / size) END AS harmonic_mean
FROM cleaned WHERE size > 0"""

SIZE_STATISTICS_SQL = f"""WITH {CLEANED_CTE},
s AS (SELECT size FROM cleaned WHERE size IS NOT NULL),
m AS (SELECT size AS mode FROM s GROUP BY size ORDER BY count(*) DESC, size ASC LIMIT 1)
SELECT count(*) AS count, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
  quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
  max(size) AS max, (SELECT mode FROM m) AS mode
FROM s"""

CRAWL_ERROR_SUMMARY_SQL = r"""
WITH e AS (SELECT DISTINCT path, error FROM crawl_errors),
s AS (SELECT error, path, list_filter(regexp_split_to_array(path, '[/\\]+'), lambda x: x <> '')[2] AS season FROM e)
SELECT error, season, count(DISTINCT path) AS directories, min(path) AS first_path FROM s GROUP BY error, season"""

# Second generation.

_V2_EXT = r"""coalesce(lower(nullif(regexp_extract(path, '\.([^.\\/:*?"<>|' || chr(13) || chr(10) || ']+)$', 1), '')), 'unknown')"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS total_files, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes, avg(size) AS mean_size,
       count(DISTINCT {_V2_EXT}) AS distinct_extensions
FROM file_listing WHERE access_time IS NOT NULL"""

TOP_EXTENSIONS_WITH_OTHER_SQL = f"""
WITH e AS (SELECT {_V2_EXT} AS extension, size FROM file_listing WHERE access_time IS NOT NULL AND size IS NOT NULL),
agg AS (SELECT extension, CAST(sum(size) AS BIGINT) AS bytes FROM e GROUP BY extension),
ranked AS (SELECT *, row_number() OVER (ORDER BY bytes DESC, extension ASC) AS rank FROM agg)
SELECT CAST(rank AS INTEGER) AS rank, extension, bytes FROM ranked WHERE rank <= 25
UNION ALL
SELECT 26, 'other', CAST(coalesce(sum(bytes) FILTER (WHERE rank > 25), 0) AS BIGINT) FROM ranked"""

AGE_BUCKET_COUNTS_SQL = r"""
WITH b AS (
  SELECT CASE WHEN age < 0 THEN 25 ELSE least(CAST(floor(age / 30) AS INTEGER), 24) END AS bucket_order
  FROM (SELECT floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS age
        FROM file_listing WHERE access_time IS NOT NULL)
),
names AS (
  SELECT CAST(i AS INTEGER) AS bucket_order,
    CASE WHEN i < 24 THEN i || '-' || (i + 1) || ' months' WHEN i = 24 THEN '24+ months' ELSE 'Future' END AS bucket
  FROM range(0, 26) t(i)
)
SELECT n.bucket, n.bucket_order, count(b.bucket_order) AS files
FROM names n LEFT JOIN b ON b.bucket_order = n.bucket_order GROUP BY n.bucket, n.bucket_order"""

# Third generation.

_STATUS_CTE = r"""
labelled AS (
  SELECT *, CASE WHEN days IS NULL THEN 'Warm' WHEN days <= 30 THEN 'Hot' WHEN days >= 180 THEN 'Cold' ELSE 'Warm' END AS access_status
  FROM (SELECT *, CASE WHEN raw_days < 0 THEN 0 ELSE raw_days END AS days
        FROM (SELECT *, CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS BIGINT) AS raw_days
              FROM file_listing))
),
keyed AS (
  SELECT *, lower(nullif(regexp_extract(path, '(\.[^./\\]+)$', 1), '')) AS extension,
    list_filter(regexp_split_to_array(path, '[/\\]+'), lambda x: x <> '') AS comps
  FROM labelled
),
keys AS (
  SELECT *, comps[2] AS season,
    CASE WHEN regexp_matches(comps[4], '^[0-9]{4}-[0-9]{2}$') THEN 'chassis' ELSE comps[4] END AS department
  FROM keyed
)"""


def _status_pivot(key: str, ranked: bool) -> str:
    rank = f", CAST(row_number() OVER (ORDER BY hot_bytes DESC, {key} ASC) AS INTEGER) AS rank" if ranked else ""
    return f"""WITH {_STATUS_CTE},
p AS (
  SELECT {key},
    CAST(coalesce(sum(size) FILTER (WHERE access_status = 'Hot'), 0) AS BIGINT) AS hot_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE access_status = 'Warm'), 0) AS BIGINT) AS warm_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE access_status = 'Cold'), 0) AS BIGINT) AS cold_bytes
  FROM keys WHERE {key} IS NOT NULL GROUP BY {key}
)
SELECT *{rank} FROM p"""


PIVOT_SEASON_STATUS_SQL = _status_pivot("season", False)
PIVOT_EXTENSION_STATUS_SQL = _status_pivot("extension", True)
PIVOT_DEPARTMENT_STATUS_SQL = _status_pivot("department", True)

STATUS_SUMMARY_SQL = f"""WITH {_STATUS_CTE},
s(access_status) AS (VALUES ('Hot'), ('Warm'), ('Cold'))
SELECT s.access_status, count(l.access_status) AS files, CAST(coalesce(sum(l.size), 0) AS BIGINT) AS total_bytes,
  avg(l.size) AS mean_bytes, quantile_cont(l.size, 0.5) AS median_bytes, max(l.size) AS max_bytes, min(l.size) AS min_bytes
FROM s LEFT JOIN labelled l ON l.access_status = s.access_status GROUP BY s.access_status"""

PIVOT_EXTENSION_DEPARTMENT_SQL = f"""WITH {_STATUS_CTE},
pairs AS (SELECT extension, department, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM keys
          WHERE extension IS NOT NULL AND department IS NOT NULL GROUP BY extension, department),
exts AS (SELECT extension, CAST(sum(bytes) AS BIGINT) AS extension_total FROM pairs GROUP BY extension),
deps AS (SELECT DISTINCT department FROM pairs)
SELECT e.extension, d.department, CAST(coalesce(p.bytes, 0) AS BIGINT) AS bytes, e.extension_total,
  CAST(dense_rank() OVER (ORDER BY e.extension_total DESC, e.extension ASC) AS INTEGER) AS extension_rank
FROM exts e CROSS JOIN deps d LEFT JOIN pairs p ON p.extension = e.extension AND p.department = d.department"""

PROFILE_TABLE_SQL = r"""
SELECT 1 AS position, 'path' AS column_name, 'string' AS data_type, count(path) AS non_null, count(*) AS rows FROM file_listing
UNION ALL SELECT 2, 'access_time', 'timestamp_ntz', count(access_time), count(*) FROM file_listing
UNION ALL SELECT 3, 'modify_time', 'timestamp_ntz', count(modify_time), count(*) FROM file_listing
UNION ALL SELECT 4, 'change_time', 'timestamp_ntz', count(change_time), count(*) FROM file_listing
UNION ALL SELECT 5, 'size', 'bigint', count(size), count(*) FROM file_listing
UNION ALL SELECT 6, 'file_type', 'string', count(file_type), count(*) FROM file_listing
UNION ALL SELECT 7, 'error', 'string', count(error), count(*) FROM file_listing"""

# Second-generation labels below /mnt: components after dropping empty and '.'
# parts; outside the mount or missing, a level is 'Unknown'; a department
# starting with YYYY-MM is 'chassis'.  Bucket orders 0..24 are 30-day blocks
# (24 = 24+ months), 25 is Future.
_BUCKETED_LABELS_CTE = r"""
parsed AS (
  SELECT floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS age,
    list_filter(string_split(path, '/'), lambda x: x <> '' AND x <> '.') AS comps,
    starts_with(path, '/') AS rooted
  FROM file_listing WHERE access_time IS NOT NULL
),
labelled AS (
  SELECT CASE WHEN age < 0 THEN 25 ELSE least(CAST(floor(age / 30) AS INTEGER), 24) END AS bucket_order,
    CASE WHEN inside THEN coalesce(comps[2], 'Unknown') ELSE 'Unknown' END AS season,
    CASE WHEN inside THEN coalesce(comps[3], 'Unknown') ELSE 'Unknown' END AS event,
    CASE WHEN NOT inside OR comps[4] IS NULL THEN 'Unknown'
         WHEN regexp_matches(comps[4], '^[0-9]{4}-[0-9]{2}') THEN 'chassis' ELSE comps[4] END AS department
  FROM (SELECT *, rooted AND len(comps) > 1 AND comps[1] = 'mnt' AS inside FROM parsed)
),
dims AS (
  SELECT 'season' AS dimension, season AS category, bucket_order FROM labelled
  UNION ALL SELECT 'event', event, bucket_order FROM labelled
  UNION ALL SELECT 'department', department, bucket_order FROM labelled
),
names AS (
  SELECT CAST(i AS INTEGER) AS bucket_order,
    CASE WHEN i < 24 THEN i || '-' || (i + 1) || ' months' WHEN i = 24 THEN '24+ months' ELSE 'Future' END AS bucket
  FROM range(0, 26) t(i)
),
grid AS (
  SELECT c.dimension, c.category, n.bucket, n.bucket_order, CAST(coalesce(k.files, 0) AS BIGINT) AS files
  FROM (SELECT DISTINCT dimension, category FROM dims) c
  CROSS JOIN names n
  LEFT JOIN (SELECT dimension, category, bucket_order, count(*) AS files FROM dims GROUP BY ALL) k
    ON k.dimension = c.dimension AND k.category = c.category AND k.bucket_order = n.bucket_order
)"""

AGE_BUCKET_CROSSTAB_SQL = "WITH " + _BUCKETED_LABELS_CTE + "\nSELECT dimension, category, bucket, bucket_order, files FROM grid"

AGE_BUCKET_SHARES_SQL = "WITH " + _BUCKETED_LABELS_CTE + r"""
SELECT dimension, category, bucket, files,
  coalesce(CAST(files AS DOUBLE) * 100.0 / nullif(CAST(sum(files) OVER (PARTITION BY dimension, category) AS DOUBLE), 0), 0.0) AS share_pct
FROM grid"""

# Pearson matrix of size and floored days since access over the first-generation
# cleaned rows; NULL where a variable is constant or fewer than two pairs exist.
SIZE_AGE_CORRELATION_SQL = r"""
WITH c AS (
  SELECT CAST(size AS DOUBLE) AS size,
    floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS days_since_access
  FROM file_listing
  WHERE path IS NOT NULL AND access_time IS NOT NULL AND access_time <= TIMESTAMP '2024-11-07 00:00:00'
),
pairs AS (
  SELECT 'size' AS var1, 'size' AS var2, size AS x, size AS y FROM c
  UNION ALL SELECT 'size', 'days_since_access', size, days_since_access FROM c
  UNION ALL SELECT 'days_since_access', 'size', days_since_access, size FROM c
  UNION ALL SELECT 'days_since_access', 'days_since_access', days_since_access, days_since_access FROM c
),
r AS (
  SELECT var1, var2,
    CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2 THEN NULL
         WHEN var_samp(x) FILTER (WHERE y IS NOT NULL) = 0 OR var_samp(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
         ELSE covar_samp(x, y) / (stddev_samp(x) FILTER (WHERE y IS NOT NULL) * stddev_samp(y) FILTER (WHERE x IS NOT NULL)) END AS corr
  FROM pairs GROUP BY var1, var2
)
SELECT var1, var2, corr,
  CASE WHEN var1 = var2 THEN '(Perfect correlation with itself)'
       WHEN corr > 0.5 THEN '(Strong positive correlation: as one increases, so does the other)'
       WHEN corr > 0 THEN '(Moderate positive correlation: as one increases, the other tends to increase)'
       WHEN corr >= -0.5 AND corr < 0 THEN '(Moderate negative correlation: as one increases, the other tends to decrease)'
       WHEN corr < -0.5 THEN '(Strong negative correlation: as one increases, the other decreases significantly)'
       ELSE '(Weak or no correlation)' END AS explanation
FROM r"""

# Second-generation labels and extension for every row with an access time.
HIERARCHY_UNDER_MOUNT_SQL = r"""
WITH parsed AS (
  SELECT path,
    list_filter(string_split(path, '/'), lambda x: x <> '' AND x <> '.') AS comps,
    starts_with(path, '/') AS rooted
  FROM file_listing WHERE access_time IS NOT NULL
),
m AS (SELECT *, rooted AND len(comps) > 1 AND comps[1] = 'mnt' AS inside FROM parsed)
SELECT path,
  CASE WHEN inside THEN coalesce(comps[2], 'Unknown') ELSE 'Unknown' END AS season,
  CASE WHEN inside THEN coalesce(comps[3], 'Unknown') ELSE 'Unknown' END AS event,
  CASE WHEN NOT inside OR comps[4] IS NULL THEN 'Unknown'
       WHEN regexp_matches(comps[4], '^[0-9]{4}-[0-9]{2}') THEN 'chassis' ELSE comps[4] END AS department,
  coalesce(lower(nullif(regexp_extract(path, '\.([^.\\/:*?"<>|\r\n]+)$', 1), '')), 'unknown') AS file_extension
FROM m"""

# First-generation per-file features over the cleaned rows.
ENRICH_INVENTORY_V1_SQL = r"""
WITH c AS (
  SELECT replace(path, '\', '/') AS path, size, access_time, modify_time
  FROM file_listing
  WHERE path IS NOT NULL AND access_time IS NOT NULL AND access_time <= TIMESTAMP '2024-11-07 00:00:00'
),
f AS (SELECT *, string_split(path, '/') AS parts FROM c)
SELECT path, size,
  CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS BIGINT) AS age_days,
  CAST(floor((epoch_us(access_time) - epoch_us(modify_time)) / 86400000000.0) AS BIGINT) AS gap_days,
  lower(nullif(regexp_extract(path, '\.([^./]+)$', 1), '')) AS extension,
  CASE WHEN strpos(path, '/') = 0 THEN path ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS directory,
  CAST(len(parts) AS INTEGER) AS depth,
  CASE WHEN len(parts) >= 2 THEN parts[-2] ELSE '' END AS leaf_dir,
  CASE WHEN len(parts) >= 3 THEN parts[-3] || '/' || parts[-2] WHEN len(parts) = 2 THEN parts[-2] ELSE '' END AS leaf_pair,
  parts[2] AS mountpoint, parts[3] AS season, parts[4] AS event
FROM f"""

# Third-generation enriched rows: every input row, file_type dropped.
CONVERT_INVENTORY_SQL = r"""
WITH k AS (
  SELECT *,
    regexp_extract(path, '(\.[^./\\]+)$', 1) AS raw_ext,
    regexp_extract(path, '([^/\\]*)$', 1) AS fname,
    list_filter(regexp_split_to_array(path, '[/\\]+'), lambda x: x <> '') AS comps
  FROM file_listing
)
SELECT path, access_time, modify_time, change_time, size, error,
  CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS BIGINT) AS days_since_last_access,
  CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(modify_time)) / 86400000000.0) AS BIGINT) AS days_since_last_modify,
  CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(change_time)) / 86400000000.0) AS BIGINT) AS days_since_last_change,
  lower(nullif(raw_ext, '')) AS file_extension,
  fname AS filename_with_extension,
  left(fname, length(fname) - length(raw_ext)) AS filename_without_extension,
  comps[1] AS mount_point, comps[2] AS season, comps[3] AS event,
  CASE WHEN regexp_matches(comps[4], '^[0-9]{4}-[0-9]{2}$') THEN 'chassis' ELSE comps[4] END AS department,
  CASE WHEN len(comps) > 5 THEN comps[5] END AS remaining_level_1,
  CASE WHEN len(comps) > 6 THEN comps[6] END AS remaining_level_2,
  CASE WHEN len(comps) > 7 THEN comps[7] END AS remaining_level_3
FROM k"""

# Every cleaned file at every depth 1..D (D = deepest cleaned path).
PATH_PREFIXES_SQL = r"""
WITH c AS (
  SELECT replace(path, '\', '/') AS path, size, string_split(replace(path, '\', '/'), '/') AS parts
  FROM file_listing
  WHERE path IS NOT NULL AND access_time IS NOT NULL AND access_time <= TIMESTAMP '2024-11-07 00:00:00'
),
d AS (SELECT CAST(i AS INTEGER) AS depth FROM range(1, (SELECT max(len(parts)) FROM c) + 1) t(i))
SELECT c.path, d.depth, array_to_string(c.parts[1:d.depth], '/') AS prefix, c.size
FROM c CROSS JOIN d"""

# Readable sizes in the three report dialects (steps of 1024, ties to even).
HUMANIZE_SIZES_SQL = r"""
WITH s AS (SELECT DISTINCT size FROM file_listing WHERE size IS NOT NULL AND size >= 0),
k AS (
  SELECT size,
    CAST(size >= 1024 AS INTEGER) + CAST(size >= 1048576 AS INTEGER) + CAST(size >= 1073741824 AS INTEGER)
    + CAST(size >= 1099511627776 AS INTEGER) + CAST(size >= 1125899906842624 AS INTEGER)
    + CAST(size >= 1152921504606846976 AS INTEGER) AS k1,
    CAST(size >= 1024 AS INTEGER) + CAST(size >= 1048576 AS INTEGER) + CAST(size >= 1073741824 AS INTEGER)
    + CAST(size >= 1099511627776 AS INTEGER) + CAST(size >= 1125899906842624 AS INTEGER) AS k2
  FROM s
)
SELECT size,
  printf('%.1f %sB', size / pow(1024.0, k1), ['', 'K', 'M', 'G', 'T', 'P', 'E', 'Z'][k1 + 1]) AS v1_text,
  printf('%.2f %s', size / pow(1024.0, k2), ['bytes', 'KB', 'MB', 'GB', 'TB', 'PB'][k2 + 1]) AS v2_text,
  printf('%.1f%sB', size / pow(1024.0, k1), ['', 'K', 'M', 'G', 'T', 'P', 'E', 'Z'][k1 + 1]) AS v3_text
FROM k"""

# The labelled export: clamped days, Hot/Warm/Cold and third-generation size text.
STATUS_REPORT_EXPORT_SQL = r"""
WITH d AS (
  SELECT path, size,
    CASE WHEN raw < 0 THEN 0 ELSE raw END AS days
  FROM (SELECT *, CAST(floor((epoch_us(TIMESTAMP '2024-11-07 00:00:00') - epoch_us(access_time)) / 86400000000.0) AS BIGINT) AS raw
        FROM file_listing)
),
k AS (
  SELECT *, least(CAST(size >= 1024 AS INTEGER) + CAST(size >= 1048576 AS INTEGER) + CAST(size >= 1073741824 AS INTEGER)
    + CAST(size >= 1099511627776 AS INTEGER) + CAST(size >= 1125899906842624 AS INTEGER), 5) AS k FROM d
)
SELECT path, size, days AS days_since_last_access,
  CASE WHEN days IS NULL THEN 'Warm' WHEN days <= 30 THEN 'Hot' WHEN days >= 180 THEN 'Cold' ELSE 'Warm' END AS access_status,
  CASE WHEN size IS NOT NULL THEN printf('%.1f%sB', size / pow(1024.0, k), ['', 'K', 'M', 'G', 'T', 'P'][k + 1]) END AS size_hr
FROM k"""

# Every directory of every file, spelled out per file.
ARCHIVE_PLAN_SQL = r"""
WITH f AS (SELECT regexp_replace(replace(path, '\', '/'), '/+', '/', 'g') AS p, size, access_time FROM (SELECT DISTINCT * FROM file_listing)),
e AS (SELECT regexp_replace(replace(path, '\', '/'), '/+', '/', 'g') AS p FROM crawl_errors),
parts AS (SELECT *, string_split(p, '/') AS s FROM f),
above AS (SELECT size, access_time, array_to_string(s[1:n], '/') AS d FROM (SELECT *, unnest(range(1, len(s))) AS n FROM parts)),
dirs AS (
  SELECT d, count(*) AS files, coalesce(sum(size), 0) AS bytes, max(access_time) AS last_access,
    bool_and(coalesce(floor((epoch_us(TIMESTAMP '2024-11-07') - epoch_us(access_time)) / 86400000000.0) > 180, false)) AS cold
  FROM above WHERE d <> '' GROUP BY d
),
c AS (SELECT * FROM dirs WHERE cold AND NOT EXISTS (SELECT 1 FROM e WHERE e.p = d OR starts_with(e.p, d || '/')))
SELECT d AS directory, files, CAST(bytes AS BIGINT) AS bytes, last_access FROM c
WHERE NOT EXISTS (SELECT 1 FROM c AS up WHERE starts_with(c.d, up.d || '/'))"""

# Every file tested against every registered directory.
TEAM_COLDNESS_SQL = r"""
WITH f AS (
  SELECT row_number() OVER () AS id, regexp_replace(replace(path, '\', '/'), '/+', '/', 'g') AS p, size,
    floor((epoch_us(TIMESTAMP '2024-11-07') - epoch_us(access_time)) / 86400000000.0) AS age
  FROM file_listing WHERE access_time <= TIMESTAMP '2024-11-07'
),
o AS (
  SELECT f.*, t.team FROM f LEFT JOIN directory_teams t ON starts_with(p, t.directory || '/')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(t.directory) DESC NULLS LAST) = 1
)
SELECT team, count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
  CAST(coalesce(sum(size) FILTER (WHERE age <= 30), 0) AS BIGINT) AS hot_bytes,
  CAST(coalesce(sum(size) FILTER (WHERE age > 180), 0) AS BIGINT) AS cold_bytes,
  CASE WHEN coalesce(sum(size), 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(sum(size) FILTER (WHERE age > 180), 0) / sum(size) END AS cold_pct
FROM o GROUP BY team"""

DIRECTORY_USAGE_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(replace(path, '\', '/'), '/+', '/', 'g'), '/') AS s, size, access_time FROM (SELECT DISTINCT * FROM file_listing)),
above AS (SELECT *, array_to_string(s[1:n], '/') AS directory, n = len(s) - 1 AS own FROM (SELECT *, unnest(range(1, len(s))) AS n FROM f))
SELECT directory, count(*) AS files, count(*) FILTER (WHERE own) AS own_files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
  CAST(coalesce(sum(size) FILTER (WHERE floor((epoch_us(TIMESTAMP '2024-11-07') - epoch_us(access_time)) / 86400000000.0) > 180), 0) AS BIGINT) AS cold_bytes,
  max(access_time) AS last_access
FROM above WHERE directory <> '' GROUP BY directory"""
