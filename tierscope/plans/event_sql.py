"""Reference SQL (DuckDB dialect) for the version, capacity, log, metric,
alert and audit jobs."""

LISTINGS_CTE = r"""
latest AS (
  SELECT *, row_number() OVER (PARTITION BY site, bucket, key ORDER BY modified DESC, version_id DESC) AS pos
  FROM object_versions
),
src AS (SELECT bucket, key, size, etag FROM latest WHERE site = 'primary' AND pos = 1 AND NOT is_delete_marker),
dst AS (SELECT bucket, key, size, etag FROM latest WHERE site = 'replica' AND pos = 1 AND NOT is_delete_marker),
cmp AS (
  SELECT coalesce(s.bucket, t.bucket) AS bucket, coalesce(s.key, t.key) AS key,
    s.bucket IS NOT NULL AS in_s, t.bucket IS NOT NULL AS in_t, s.size AS source_size, t.size AS target_size,
    (s.size IS NOT DISTINCT FROM t.size) AND (s.etag IS NOT DISTINCT FROM t.etag) AS same
  FROM src s FULL OUTER JOIN dst t ON s.bucket = t.bucket AND s.key = t.key
)"""

MIRROR_PLAN_SQL = f"""WITH {LISTINGS_CTE}
SELECT bucket, key,
  CASE WHEN in_s AND NOT in_t THEN 'copy' WHEN in_t AND NOT in_s THEN 'remove' ELSE 'overwrite' END AS action,
  source_size, target_size
FROM cmp WHERE NOT (in_s AND in_t AND same)"""

REPLICATION_STATUS_SQL = f"""WITH {LISTINGS_CTE},
st AS (SELECT bucket,
  CASE WHEN in_s AND in_t AND same THEN 'in_sync' WHEN in_s THEN 'pending' ELSE 'orphaned' END AS status,
  CASE WHEN in_s THEN source_size ELSE target_size END AS size FROM cmp)
SELECT bucket, status, count(*) AS objects, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes FROM st GROUP BY bucket, status"""

VERSION_STORAGE_SUMMARY_SQL = f"""WITH {LISTINGS_CTE}
SELECT site, bucket, count(DISTINCT key) AS keys,
  count(*) FILTER (WHERE NOT is_delete_marker) AS versions,
  count(*) FILTER (WHERE is_delete_marker) AS delete_markers,
  CAST(coalesce(sum(size) FILTER (WHERE pos = 1 AND NOT is_delete_marker), 0) AS BIGINT) AS current_bytes,
  CAST(coalesce(sum(size) FILTER (WHERE pos > 1 AND NOT is_delete_marker), 0) AS BIGINT) AS noncurrent_bytes,
  count(*) FILTER (WHERE pos = 1 AND is_delete_marker) AS deleted_keys
FROM latest GROUP BY site, bucket"""

EXPIRE_VERSIONS_SQL = r"""
WITH v AS (SELECT * FROM object_versions WHERE site = 'primary'),
cutoff AS (SELECT max(modified) AS t FROM v),
r AS (
  SELECT *, row_number() OVER w AS pos, lag(modified) OVER w AS noncurrent_since
  FROM v WINDOW w AS (PARTITION BY bucket, key ORDER BY modified DESC, version_id DESC)
),
e AS (SELECT *, pos > 1 AND epoch_us((SELECT t FROM cutoff)) - epoch_us(noncurrent_since) > 86400000000 AS expired FROM r),
k AS (SELECT bucket, key, bool_and(expired) FILTER (WHERE pos > 1) AS older_all FROM e GROUP BY bucket, key)
SELECT e.bucket, e.key, e.version_id, e.noncurrent_since, e.is_delete_marker, e.size
FROM e JOIN k USING (bucket, key)
WHERE e.expired OR (e.pos = 1 AND e.is_delete_marker AND coalesce(k.older_all, TRUE))"""

REDUCTION_RATIO_SQL = r"""
WITH r AS (
  SELECT pool, ts, kind,
    CASE WHEN regexp_matches(used, '^([0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?)([KMGT]?)$')
      THEN TRY_CAST(regexp_extract(used, '^([0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?)([KMGT]?)$', 1) AS DOUBLE)
           * CASE regexp_extract(used, '^([0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?)([KMGT]?)$', 3)
               WHEN 'K' THEN 1024.0 WHEN 'M' THEN 1048576.0 WHEN 'G' THEN 1073741824.0 WHEN 'T' THEN 1099511627776.0 ELSE 1.0 END
    END AS bytes
  FROM capacity_readings
)
SELECT l.pool, l.ts, l.bytes AS logical_bytes, p.bytes AS physical_bytes,
  CASE WHEN p.bytes <> 0 THEN floor(l.bytes / p.bytes * 100.0 + 1e-9) / 100.0 END AS ratio
FROM r l JOIN r p ON l.pool = p.pool AND l.ts = p.ts AND l.kind = 'logical' AND p.kind = 'physical'"""

ALERT_DURATIONS_SQL = r"""
SELECT labels['alertname'] AS alertname, labels['severity'] AS severity, count(*) AS firings,
  count(*) FILTER (WHERE ends_at IS NULL) AS still_firing, count(ends_at) AS resolved,
  avg((epoch_us(ends_at) - epoch_us(starts_at)) / 1e6) AS mean_duration_s,
  max((epoch_us(ends_at) - epoch_us(starts_at)) / 1e6) AS max_duration_s,
  min(starts_at) AS first_start, max(starts_at) AS last_start
FROM alerts GROUP BY ALL"""

GROUP_ALERTS_SQL = r"""
SELECT CASE WHEN labels['alertname'] IN ('Watchdog', 'InfoInhibitor') THEN 'null' ELSE 'default' END AS receiver,
  coalesce(labels['namespace'], '') AS group_namespace,
  make_timestamptz(CAST(floor(epoch_us(starts_at) / 300000000.0) AS BIGINT) * 300000000) AS window_start,
  count(*) AS alerts, list_sort(list_distinct(list(labels['alertname']) FILTER (WHERE labels['alertname'] IS NOT NULL))) AS alertnames
FROM alerts GROUP BY ALL"""

INHIBIT_ALERTS_SQL = r"""
WITH a AS (SELECT alert_id, starts_at, ends_at, labels['alertname'] AS alertname, labels['severity'] AS severity,
                  labels['namespace'] AS namespace FROM alerts),
m AS (
  SELECT DISTINCT t.alert_id FROM a t JOIN a s
    ON s.alert_id <> t.alert_id AND s.starts_at <= t.starts_at AND (s.ends_at IS NULL OR s.ends_at > t.starts_at)
   AND s.namespace IS NOT DISTINCT FROM t.namespace
  WHERE (s.severity = 'critical' AND t.severity IN ('warning', 'info') AND s.alertname IS NOT DISTINCT FROM t.alertname)
     OR (s.severity = 'warning' AND t.severity = 'info' AND s.alertname IS NOT DISTINCT FROM t.alertname)
     OR (s.alertname = 'InfoInhibitor' AND t.severity = 'info')
)
SELECT a.alert_id, a.alertname, a.severity, a.namespace,
  (m.alert_id IS NOT NULL) OR coalesce(a.alertname = 'InfoInhibitor', FALSE) AS muted
FROM a LEFT JOIN m USING (alert_id)"""

FILTER_METRICS_SQL = r"""
SELECT * FROM metric_samples
WHERE name IN ('s3_requests_total', 's3_rx_bytes_total', 's3_tx_bytes_total', 'disk_used_bytes')
  AND NOT regexp_full_match(coalesce(labels['namespace'], '') || ';' || coalesce(labels['job'], ''), 'kube-system;.*|monitoring;node')"""

ROUTE_LOGS_SQL = r"""
SELECT ts, namespace || '.' || pod || coalesce('.' || container, '') AS tag, message
FROM log_records WHERE labels['app.kubernetes.io/managed-by'] = 'Helm'"""

APPLY_RETENTION_SQL = r"""
SELECT * FROM log_records
WHERE ts > TIMESTAMPTZ '2024-11-07 00:00:00+00' - INTERVAL 168 HOUR AND ts <= TIMESTAMPTZ '2024-11-07 00:00:00+00'"""

AUTHORIZE_EVENTS_SQL = r"""
SELECT received_at, body FROM audit_landing WHERE "authorization" = 'Bearer tkn-5c0e81d2f7a4'"""


# Three labels set to constants, then labels named by the pattern removed.
RELABEL_METRICS_SQL = r"""
SELECT ts, name,
  map_from_entries(
    list_filter(map_entries(labels), lambda e: e.key NOT IN ('instance', 'location', 'country')
                                        AND NOT regexp_full_match(e.key, 'container|endpoint|job|namespace|pod|service'))
    || [{'key': 'instance', 'value': 'array-01'}, {'key': 'location', 'value': 'site-a'}, {'key': 'country', 'value': 'XX'}]
  ) AS labels,
  value
FROM metric_samples"""

# Rates of '_total' counters between consecutive samples of a series (name and
# label set, entry order ignored); exact repeats count once.  NaN is tested as
# neither finite nor infinite, since DuckDB's isnan misses sign-bit NaNs.
COUNTER_RATES_SQL = r"""
WITH c AS (
  SELECT DISTINCT ts, name, list_sort(map_entries(labels)) AS series, value
  FROM metric_samples WHERE suffix(name, '_total')
),
l AS (
  SELECT name, map_from_entries(series) AS labels, ts,
    lag(ts) OVER (PARTITION BY name, series ORDER BY ts) AS prev_ts,
    lag(value) OVER (PARTITION BY name, series ORDER BY ts) AS pv, value
  FROM c
)
SELECT name, labels, ts, prev_ts, value - pv AS delta,
  CASE WHEN value - pv < 0 OR (NOT isfinite(value) AND NOT isinf(value)) OR (NOT isfinite(pv) AND NOT isinf(pv))
       OR ts = prev_ts THEN NULL
       ELSE (value - pv) / ((epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0) END AS rate
FROM l WHERE prev_ts IS NOT NULL"""

# One bucket's notifications of the six selected kinds, redeliveries kept.
BUCKET_NOTIFICATIONS_SQL = r"""
SELECT seq, ts, bucket, key, kind, size FROM bucket_events
WHERE bucket = 'media' AND (starts_with(kind, 's3:ObjectCreated:') OR starts_with(kind, 's3:ObjectAccessed:')
  OR starts_with(kind, 's3:ObjectRemoved:') OR starts_with(kind, 's3:Replication:')
  OR starts_with(kind, 's3:ObjectTransition:') OR starts_with(kind, 's3:Scanner:'))"""

# The mirror's listing: per object, the put or delete with the highest sequence.
FOLLOW_CHANGES_SQL = r"""
WITH e AS (
  SELECT DISTINCT seq, ts, bucket, key, kind, size FROM bucket_events
  WHERE starts_with(kind, 's3:ObjectCreated:') OR starts_with(kind, 's3:ObjectRemoved:')
)
SELECT bucket, key, starts_with(kind, 's3:ObjectRemoved:') AS deleted,
  CASE WHEN starts_with(kind, 's3:ObjectRemoved:') THEN NULL ELSE size END AS size, seq AS last_seq, ts AS last_ts
FROM e QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY seq DESC) = 1"""

# Request totals per client, operation and host, and per client and operation.
RUNNING_TOTALS_SQL = r"""
WITH r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
h AS (SELECT *, host AS endpoint FROM r UNION ALL SELECT *, NULL AS endpoint FROM r)
SELECT client_id, op, endpoint AS host, count(*) AS requests, CAST(sum(objects) AS BIGINT) AS objects,
  CAST(sum(bytes) AS BIGINT) AS bytes, count(*) FILTER (WHERE error IS NOT NULL) AS errors,
  sum((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS request_seconds,
  sum((epoch_us(first_byte_time) - epoch_us(start_time)) / 1000000.0) AS first_byte_seconds
FROM h GROUP BY client_id, op, endpoint"""

# Records of every topic except internal and already mirrored ones, once each.
MIRROR_TOPICS_SQL = r"""
SELECT DISTINCT 'mirror.' || topic AS target_topic, topic, "partition", "offset", "timestamp", key, value
FROM topic_records
WHERE NOT starts_with(topic, '__') AND NOT starts_with(topic, 'mirror.')"""

# Fixed 4 KiB blocks per file (compared as hex text), distinct per dataset.
DEDUP_ESTIMATE_SQL = r"""
WITH f AS (SELECT dataset, path, hex(content) AS hx, octet_length(content) AS n FROM file_contents),
b AS (
  SELECT dataset, substr(hx, CAST(i * 8192 + 1 AS BIGINT), 8192) AS block
  FROM (SELECT dataset, hx, unnest(range(0, CAST(ceil(n / 4096.0) AS BIGINT))) AS i FROM f)
),
u AS (SELECT dataset, count(*) AS unique_blocks, sum(length(block) // 2) AS unique_bytes FROM (SELECT DISTINCT dataset, block FROM b) GROUP BY dataset),
t AS (SELECT dataset, count(*) AS blocks FROM b GROUP BY dataset),
fl AS (SELECT dataset, count(*) AS files, sum(n) AS logical_bytes FROM f GROUP BY dataset)
SELECT fl.dataset, fl.files, CAST(fl.logical_bytes AS BIGINT) AS logical_bytes, coalesce(t.blocks, 0) AS blocks,
  coalesce(u.unique_blocks, 0) AS unique_blocks, CAST(coalesce(u.unique_bytes, 0) AS BIGINT) AS unique_bytes,
  CAST(fl.logical_bytes AS DOUBLE) / nullif(CAST(coalesce(u.unique_bytes, 0) AS DOUBLE), 0) AS dedup_ratio
FROM fl LEFT JOIN t USING (dataset) LEFT JOIN u USING (dataset)"""

# Typed audit records from authorised bodies that are JSON objects, without
# bucket listings.  Times carry nine fractional digits and are cut to six.
AUDIT_EVENT_TABLE_SQL = r"""
WITH o AS (
  SELECT received_at, CAST(body AS JSON) AS d FROM audit_landing
  WHERE "authorization" = 'Bearer tkn-5c0e81d2f7a4' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
t AS (
  SELECT received_at,
    json_extract_string(d, '$.time') AS time_raw,
    CASE WHEN regexp_matches(json_extract_string(d, '$.time'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{9}Z$')
         THEN TRY_CAST(left(json_extract_string(d, '$.time'), 26) || '+00:00' AS TIMESTAMPTZ) END AS event_time,
    json_extract_string(d, '$.deploymentid') AS deployment_id,
    json_extract_string(d, '$.api.name') AS api_name,
    json_extract_string(d, '$.api.bucket') AS bucket,
    json_extract_string(d, '$.api.status') AS status,
    TRY_CAST(json_extract_string(d, '$.api.statusCode') AS INTEGER) AS status_code,
    TRY_CAST(nullif(regexp_extract(json_extract_string(d, '$.api.timeToFirstByte'), '^([0-9]+)ns$', 1), '') AS BIGINT) AS ttfb_ns,
    TRY_CAST(nullif(regexp_extract(json_extract_string(d, '$.api.timeToResponse'), '^([0-9]+)ns$', 1), '') AS BIGINT) AS ttr_ns,
    json_extract_string(d, '$.remotehost') AS remote_host,
    json_extract_string(d, '$.requestID') AS request_id,
    json_extract_string(d, '$.userAgent') AS user_agent,
    json_transform(json_extract(d, '$.requestQuery'), '"MAP(VARCHAR, VARCHAR)"') AS request_query,
    map_from_entries(list_filter(map_entries(json_transform(json_extract(d, '$.requestHeader'), '"MAP(VARCHAR, VARCHAR)"')),
                                 lambda e: e.key <> 'Authorization')) AS request_header
  FROM o
)
SELECT * FROM t WHERE api_name IS NULL OR api_name <> 'ListBuckets'"""

# Accepted audit bodies once each: a re-delivery repeats the request ID (or,
# without one, the whole body).
_AUDIT_ONCE_CTE = r"""
o AS (
  SELECT received_at, body, CAST(body AS JSON) AS d FROM audit_landing
  WHERE "authorization" = 'Bearer tkn-5c0e81d2f7a4' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
once AS (
  SELECT json_extract_string(d, '$.api.name') AS api_name,
    CASE WHEN regexp_matches(json_extract_string(d, '$.time'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{9}Z$')
         THEN TRY_CAST(left(json_extract_string(d, '$.time'), 26) || '+00:00' AS TIMESTAMPTZ) END AS event_time,
    TRY_CAST(json_extract_string(d, '$.api.statusCode') AS INTEGER) AS status_code,
    TRY_CAST(nullif(regexp_extract(json_extract_string(d, '$.api.timeToFirstByte'), '^([0-9]+)ns$', 1), '') AS BIGINT) AS ttfb_ns,
    TRY_CAST(nullif(regexp_extract(json_extract_string(d, '$.api.timeToResponse'), '^([0-9]+)ns$', 1), '') AS BIGINT) AS ttr_ns
  FROM o
  QUALIFY row_number() OVER (PARTITION BY coalesce(json_extract_string(d, '$.requestID'), sha256(body)) ORDER BY received_at) = 1
)"""

AUDIT_ERROR_RATES_SQL = "WITH " + _AUDIT_ONCE_CTE + r"""
SELECT date_trunc('hour', event_time) AS hour, api_name, count(*) AS calls,
  count(*) FILTER (WHERE status_code >= 400) AS errors,
  100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_pct
FROM once WHERE event_time IS NOT NULL GROUP BY ALL"""

AUDIT_LATENCY_STATS_SQL = "WITH " + _AUDIT_ONCE_CTE + r""",
g AS (
  SELECT api_name, count(*) AS calls, list_sort(list(ttr_ns) FILTER (WHERE ttr_ns IS NOT NULL)) AS tt,
    max(ttr_ns) AS ttr_max_ns, avg(ttfb_ns) AS ttfb_mean_ns
  FROM once GROUP BY api_name
)
SELECT api_name, calls,
  tt[greatest(CAST(ceil(round(0.5 * len(tt), 9)) AS BIGINT), 1)] AS ttr_p50_ns,
  tt[greatest(CAST(ceil(round(0.99 * len(tt), 9)) AS BIGINT), 1)] AS ttr_p99_ns,
  ttr_max_ns, ttfb_mean_ns
FROM g"""

# Keyed messages of authorised JSON-object bodies: key = the 'event' string or ''.
RELAY_AUDIT_EVENTS_SQL = r"""
SELECT received_at,
  CASE WHEN json_type(body, '$.event') = 'VARCHAR' THEN json_extract_string(body, '$.event') ELSE '' END AS key,
  body AS value
FROM audit_landing
WHERE "authorization" = 'Bearer tkn-5c0e81d2f7a4' AND json_valid(body) AND json_type(body) = 'OBJECT'"""

VERSION_AGE_REPORT_SQL = r"""
WITH v AS (
  SELECT *, epoch_us((SELECT max(modified) FROM object_versions))
    - epoch_us(lag(modified) OVER (PARTITION BY site, bucket, key ORDER BY modified DESC, version_id DESC)) AS age
  FROM object_versions
),
bands AS (SELECT * FROM (VALUES (0, 1), (1, 30), (30, 90), (90, 180), (180, 365), (365, 730), (730, NULL)) b(low, high)),
held AS (SELECT site, bucket, size, age / 86400000000.0 AS days FROM v WHERE age IS NOT NULL AND NOT is_delete_marker)
SELECT k.site, k.bucket, low AS over_days, high AS up_to_days,
  count(days) FILTER (WHERE high IS NULL OR days <= high) AS versions,
  CAST(coalesce(sum(size) FILTER (WHERE high IS NULL OR days <= high), 0) AS BIGINT) AS bytes,
  CAST(coalesce(sum(size), 0) AS BIGINT) AS expirable_bytes
FROM (SELECT DISTINCT site, bucket FROM object_versions) k CROSS JOIN bands
LEFT JOIN held h ON h.site = k.site AND h.bucket = k.bucket AND (days > low OR low = 0)
GROUP BY ALL"""

OBJECT_COLDNESS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM bucket_events),
last AS (
  SELECT * FROM e WHERE starts_with(kind, 's3:ObjectCreated:') OR starts_with(kind, 's3:ObjectRemoved:')
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY seq DESC) = 1
),
o AS (
  SELECT l.bucket, coalesce(l.size, 0) AS size,
    (SELECT max(ts) FROM e WHERE e.bucket = l.bucket AND e.key = l.key
       AND (starts_with(kind, 's3:ObjectCreated:') OR starts_with(kind, 's3:ObjectAccessed:'))) AS used,
    NOT EXISTS (SELECT 1 FROM e WHERE e.bucket = l.bucket AND e.key = l.key AND e.seq > l.seq AND starts_with(kind, 's3:ObjectAccessed:')) AS unread
  FROM last l WHERE starts_with(l.kind, 's3:ObjectCreated:')
),
c AS (SELECT *, floor((epoch_us((SELECT max(ts) FROM e)) - epoch_us(used)) / 86400000000.0) > 30 AS cold FROM o)
SELECT bucket, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE cold) AS cold_objects, CAST(coalesce(sum(size) FILTER (WHERE cold), 0) AS BIGINT) AS cold_bytes,
  count(*) FILTER (WHERE unread) AS unread_objects, CAST(coalesce(sum(size) FILTER (WHERE unread), 0) AS BIGINT) AS unread_bytes
FROM c GROUP BY bucket"""

REPLICATION_DELAY_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM bucket_events),
w AS (
  SELECT *, lead(seq) OVER (PARTITION BY bucket, key ORDER BY seq) AS next_write FROM e WHERE starts_with(kind, 's3:ObjectCreated:')
),
d AS (
  SELECT w.bucket, (epoch_us(arg_min(c.ts, c.seq)) - epoch_us(any_value(w.ts))) / 1e6 AS delay
  FROM w LEFT JOIN e c ON c.bucket = w.bucket AND c.key = w.key AND c.kind = 's3:Replication:OperationCompletedReplication'
    AND c.seq > w.seq AND (w.next_write IS NULL OR c.seq < w.next_write)
  GROUP BY w.bucket, w.seq
),
g AS (SELECT bucket, count(*) AS writes, count(delay) AS replicated, list_sort(list(delay) FILTER (WHERE delay IS NOT NULL)) AS s FROM d GROUP BY bucket)
SELECT bucket, writes, replicated, s[greatest(CAST(ceil(round(0.5 * len(s), 9)) AS BIGINT), 1)] AS delay_p50_s,
  s[greatest(CAST(ceil(round(0.99 * len(s), 9)) AS BIGINT), 1)] AS delay_p99_s, s[-1] AS delay_max_s
FROM g"""

# Both default rules as one rebuilt map: first nodename from instance, then workload from pod.
COPY_LABELS_SQL = r"""
SELECT ts, name, map_from_entries(list_concat(
    list_filter(map_entries(labels), lambda x: x.key NOT IN ('nodename', 'workload')),
    list_filter([{'key': 'nodename', 'value': labels['instance']}, {'key': 'workload', 'value': labels['pod']}], lambda x: coalesce(x.value, '') <> '')
  )) AS labels, value
FROM metric_samples"""

# Every alert joined with every record of its namespace.
ALERT_LOGS_SQL = r"""
WITH a AS (SELECT *, labels['alertname'] AS alertname, labels['severity'] AS severity, labels['namespace'] AS namespace FROM alerts)
SELECT alert_id, any_value(a.alertname) AS alertname, any_value(a.severity) AS severity, any_value(a.namespace) AS namespace,
  count(l.ts) AS records, count(*) FILTER (WHERE l.labels['level'] = 'error') AS error_records,
  min(l.ts) FILTER (WHERE l.labels['level'] = 'error') AS first_error_at, max(l.ts) FILTER (WHERE l.labels['level'] = 'error') AS last_error_at
FROM a LEFT JOIN log_records l ON l.namespace = a.namespace AND l.ts >= a.starts_at AND (a.ends_at IS NULL OR l.ts < a.ends_at)
GROUP BY alert_id"""

# Every time against the latest reading of every pool.
FLEET_REDUCTION_SQL = r"""
WITH r AS (
  SELECT pool, ts, kind, regexp_extract(used, '^([0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?)([KMGT]?)$', ['n', 'e', 'u']) AS p FROM capacity_readings
),
k AS (
  SELECT pool, ts, kind, max(CAST(p.n AS DOUBLE) * CASE p.u WHEN 'K' THEN 1024.0 WHEN 'M' THEN 1048576.0 WHEN 'G' THEN 1073741824.0 WHEN 'T' THEN 1099511627776.0 ELSE 1.0 END) AS bytes
  FROM r WHERE p.n <> '' GROUP BY ALL
),
moments AS (SELECT * FROM (SELECT DISTINCT ts FROM k), (SELECT DISTINCT pool FROM k)),
found AS (
  SELECT m.ts, l.bytes AS l, p.bytes AS p FROM moments m
  ASOF LEFT JOIN (FROM k WHERE kind = 'logical') l ON m.pool = l.pool AND m.ts >= l.ts
  ASOF LEFT JOIN (FROM k WHERE kind = 'physical') p ON m.pool = p.pool AND m.ts >= p.ts
),
s AS (SELECT ts, count(l + p) AS pools, coalesce(sum(l) FILTER (WHERE p IS NOT NULL), 0) AS l, coalesce(sum(p) FILTER (WHERE l IS NOT NULL), 0) AS p FROM found GROUP BY ts)
SELECT ts, pools, l AS logical_bytes, p AS physical_bytes, CASE WHEN p <> 0 THEN l / p END AS ratio FROM s"""

RESTORE_PLAN_SQL = r"""
WITH v AS (SELECT *, modified <= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS past FROM object_versions WHERE site = 'primary'),
o AS (
  SELECT bucket, key, last(v ORDER BY modified, version_id) FILTER (WHERE past) AS t, last(v ORDER BY modified, version_id) AS n FROM v GROUP BY ALL
),
a AS (SELECT *, coalesce(NOT t.is_delete_marker, false) AS was, NOT n.is_delete_marker AS is_there FROM o)
SELECT bucket, key, CASE WHEN was AND is_there THEN 'revert' WHEN was THEN 'restore' ELSE 'remove' END AS action,
  CASE WHEN was THEN t.version_id END AS version_id, CASE WHEN was THEN t.size END AS size, n.version_id AS current_version_id
FROM a WHERE (was OR is_there) AND NOT (was AND is_there AND t.version_id = n.version_id)"""

# Every write against every completion of its object.
OVERDUE_REPLICATION_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM bucket_events),
w AS (SELECT * FROM e WHERE starts_with(kind, 's3:ObjectCreated:')),
c AS (SELECT * FROM e WHERE kind = 's3:Replication:OperationCompletedReplication'),
m AS (SELECT w.seq AS w, c.seq AS c FROM w JOIN c ON w.bucket = c.bucket AND w.key = c.key AND c.ts BETWEEN w.ts AND w.ts + INTERVAL 24 HOURS)
SELECT seq, bucket, key, ts, 'overdue' AS problem FROM w
WHERE seq NOT IN (SELECT w FROM m) AND ts + INTERVAL 24 HOURS < (SELECT max(ts) FROM e)
UNION ALL SELECT seq, bucket, key, ts, 'late' FROM c WHERE seq NOT IN (SELECT c FROM m)"""
