"""Reference SQL (DuckDB dialect) for the request-log jobs."""

# One row per request_id, and the all-threads-busy window per run and op.
UNIQUE_CTE = r"""
req AS (SELECT DISTINCT ON (request_id) * FROM request_log ORDER BY request_id),
per_thread AS (SELECT run_id, op, client_id, thread, min(end_time) AS fe, max(start_time) AS ls
               FROM request_log GROUP BY run_id, op, client_id, thread),
win AS (SELECT run_id, op, max(fe) AS window_start, min(ls) AS window_end FROM per_thread GROUP BY run_id, op),
active AS (
  SELECT r.*, w.window_start, w.window_end FROM req r JOIN win w USING (run_id, op)
  WHERE w.window_end > w.window_start AND r.start_time >= w.window_start AND r.end_time <= w.window_end
),
used AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS dur,
         (epoch_us(first_byte_time) - epoch_us(start_time)) / 1e6 AS ttfb
  FROM active WHERE error IS NULL
)"""

ACTIVE_REQUESTS_SQL = f"""WITH {UNIQUE_CTE}
SELECT run_id, op, request_id, window_start, window_end FROM active"""

OPERATION_MIX_SQL = f"""WITH {UNIQUE_CTE},
per AS (SELECT run_id, op, count(*) AS requests FROM req GROUP BY run_id, op),
run AS (SELECT run_id, (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS secs, count(*) AS total FROM req GROUP BY run_id)
SELECT p.run_id, p.op, p.requests, 100.0 * p.requests / r.total AS share_pct,
       CASE WHEN r.secs > 0 THEN p.requests / r.secs END AS ops_per_sec
FROM per p JOIN run r USING (run_id)"""

RUN_SUMMARY_SQL = f"""WITH {UNIQUE_CTE},
d AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS dur,
             (epoch_us(first_byte_time) - epoch_us(start_time)) / 1e6 AS fb FROM req)
SELECT run_id, host, op, count(*) AS requests, CAST(sum(objects) AS BIGINT) AS objects, CAST(sum(bytes) AS BIGINT) AS bytes,
  count(error) AS errors, avg(dur) AS req_mean_s, min(dur) AS req_min_s, max(dur) AS req_max_s,
  avg(fb) AS fb_mean_s, min(fb) AS fb_min_s, max(fb) AS fb_max_s
FROM d GROUP BY run_id, host, op"""

MERGE_RUNS_SQL = f"""WITH {UNIQUE_CTE},
spans AS (SELECT run_id, client_id, min(start_time) AS s, max(end_time) AS e FROM req GROUP BY run_id, client_id),
common AS (SELECT run_id, max(s) AS common_start, min(e) AS common_end FROM spans GROUP BY run_id)
SELECT r.request_id, r.run_id, r.client_id, r.thread, c.common_start, c.common_end
FROM req r JOIN common c USING (run_id)
WHERE c.common_end > c.common_start AND r.start_time >= c.common_start AND r.end_time <= c.common_end"""


def _nearest(col: str, p: float, part: str) -> str:
    """Nearest-rank percentile: the value at rank ceil(p * n) within ``part``."""
    return f"min({col}) FILTER (WHERE rn_{col} = greatest(CAST(ceil(round({p} * n_{col}, 9)) AS BIGINT), 1))"


LATENCY_STATS_SQL = f"""WITH {UNIQUE_CTE},
hosts AS (
  SELECT run_id, op, host, dur, ttfb FROM used
  UNION ALL SELECT run_id, op, NULL AS host, dur, ttfb FROM used
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, op, host ORDER BY dur) AS rn_dur,
    count(*) OVER (PARTITION BY run_id, op, host) AS n_dur,
    CASE WHEN ttfb IS NOT NULL THEN row_number() OVER (PARTITION BY run_id, op, host, ttfb IS NULL ORDER BY ttfb) END AS rn_ttfb,
    count(ttfb) OVER (PARTITION BY run_id, op, host) AS n_ttfb
  FROM hosts
)
SELECT run_id, op, host, count(*) AS requests,
  avg(dur) AS dur_mean, {_nearest('dur', 0.5, '')} AS dur_p50, {_nearest('dur', 0.9, '')} AS dur_p90,
  {_nearest('dur', 0.99, '')} AS dur_p99, min(dur) AS dur_min, max(dur) AS dur_max, stddev_samp(dur) AS dur_std,
  count(ttfb) AS ttfb_requests, avg(ttfb) AS ttfb_mean,
  {_nearest('ttfb', 0.25, '')} AS ttfb_p25, {_nearest('ttfb', 0.5, '')} AS ttfb_p50, {_nearest('ttfb', 0.75, '')} AS ttfb_p75,
  {_nearest('ttfb', 0.9, '')} AS ttfb_p90, {_nearest('ttfb', 0.99, '')} AS ttfb_p99,
  min(ttfb) AS ttfb_min, max(ttfb) AS ttfb_max
FROM ranked GROUP BY run_id, op, host"""

FIRST_LAST_ACCESS_STATS_SQL = f"""WITH {UNIQUE_CTE},
firsts AS (SELECT run_id, op, 'first' AS access, dur FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, op, object_key ORDER BY start_time, request_id) AS k FROM used) WHERE k = 1),
lasts AS (SELECT run_id, op, 'last' AS access, dur FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, op, object_key ORDER BY start_time DESC, request_id DESC) AS k FROM used) WHERE k = 1),
both_ AS (SELECT * FROM firsts UNION ALL SELECT * FROM lasts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, op, access ORDER BY dur) AS rn_dur,
                  count(*) OVER (PARTITION BY run_id, op, access) AS n_dur FROM both_)
SELECT run_id, op, access, count(*) AS requests, avg(dur) AS dur_mean,
  {_nearest('dur', 0.5, '')} AS dur_p50, {_nearest('dur', 0.9, '')} AS dur_p90, {_nearest('dur', 0.99, '')} AS dur_p99,
  min(dur) AS dur_min, max(dur) AS dur_max
FROM ranked GROUP BY run_id, op, access"""

COMPARE_RUNS_SQL = f"""WITH {UNIQUE_CTE},
m AS (
  SELECT run_id, op, CAST(count(*) AS DOUBLE) AS requests,
    CASE WHEN epoch_us(max(end_time)) - epoch_us(min(start_time)) <> 0
         THEN sum(bytes) / 1048576.0 / ((epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6) END AS mib_per_sec,
    avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS mean_duration_s,
    max((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS max_duration_s
  FROM req WHERE error IS NULL AND run_id IN ('run-000-0', 'run-000-1') GROUP BY run_id, op
),
b AS (SELECT * FROM m WHERE run_id = 'run-000-0'),
a AS (SELECT * FROM m WHERE run_id = 'run-000-1'),
j AS (SELECT coalesce(b.op, a.op) AS op,
        [b.requests, b.mib_per_sec, b.mean_duration_s, b.max_duration_s] AS bv,
        [a.requests, a.mib_per_sec, a.mean_duration_s, a.max_duration_s] AS av
      FROM b FULL OUTER JOIN a ON a.op = b.op),
names AS (SELECT * FROM (VALUES (1, 'requests'), (2, 'mib_per_sec'), (3, 'mean_duration_s'), (4, 'max_duration_s')) t(i, measure))
SELECT op, measure, bv[i] AS before, av[i] AS after, av[i] - bv[i] AS change,
  CASE WHEN bv[i] IS NULL OR bv[i] = 0 THEN NULL ELSE 100.0 * (av[i] - bv[i]) / bv[i] END AS change_pct
FROM j CROSS JOIN names"""

APPROX_HOT_OBJECTS_SQL = f"""WITH {UNIQUE_CTE},
c AS (SELECT object_key, count(*) AS est_requests FROM req GROUP BY object_key),
t AS (SELECT count(*) AS n FROM req)
SELECT object_key, est_requests, 100.0 * est_requests / (SELECT n FROM t) AS share_pct
FROM c ORDER BY est_requests DESC, object_key ASC LIMIT 20"""

# Per-segment series by brute force: every request of a run and operation is
# tested against every 10 s segment of its active window.
_SEGMENTS_CTE = r"""
req AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
thr AS (SELECT run_id, op, client_id, thread, min(end_time) AS fe, max(start_time) AS ls FROM request_log GROUP BY ALL),
win AS (SELECT run_id, op, epoch_us(max(fe)) AS ws, epoch_us(min(ls)) AS we FROM thr GROUP BY ALL),
segs AS (
  SELECT run_id, op, ws, unnest(range(0, greatest(CAST(floor((we - ws) / 10000000.0) AS BIGINT), 0))) AS idx FROM win
),
bounds AS (SELECT run_id, op, idx, ws + idx * 10000000 AS a, ws + (idx + 1) * 10000000 AS b FROM segs),
pairs AS (
  SELECT s.run_id, s.op, s.idx, s.a, s.b, epoch_us(r.start_time) AS st, epoch_us(r.end_time) AS en,
    CAST(r.bytes AS DOUBLE) AS bytes, CAST(r.objects AS DOUBLE) AS objects, r.error
  FROM bounds s JOIN req r ON r.run_id = s.run_id AND r.op = s.op
),
flags AS (
  SELECT *,
    CASE WHEN en = st THEN (CASE WHEN st >= a AND st < b THEN 1.0 ELSE 0.0 END)
         ELSE greatest(least(en, b) - greatest(st, a), 0) / CAST(en - st AS DOUBLE) END AS share,
    CASE WHEN en = st THEN st >= a AND st < b ELSE least(en, b) > greatest(st, a) END AS touches,
    st >= a AND en <= b AS within
  FROM pairs
),
seg AS (
  SELECT run_id, op, idx AS "index", make_timestamp(a) AS start_time, make_timestamp(b) AS end_time,
    coalesce(sum(bytes * share), 0.0) AS bytes, coalesce(sum(objects * share), 0.0) AS objects,
    count(*) FILTER (WHERE touches AND within) AS full_ops,
    count(*) FILTER (WHERE touches AND NOT within) AS partial_ops,
    count(*) FILTER (WHERE st >= a AND st < b) AS ops_started,
    count(*) FILTER (WHERE en >= a AND en < b) AS ops_ended,
    count(*) FILTER (WHERE en >= a AND en < b AND error IS NOT NULL) AS errors
  FROM flags GROUP BY run_id, op, idx, a, b
)"""

SEGMENT_THROUGHPUT_SQL = "WITH " + _SEGMENTS_CTE + r"""
SELECT run_id, op, "index", start_time, end_time, bytes, objects, full_ops, partial_ops, ops_started, ops_ended, errors,
  bytes / 1048576.0 / 10.0 AS mb_per_sec, objects / 10.0 AS objs_per_sec, ops_ended / 10.0 AS ops_ended_per_sec
FROM seg"""

THROUGHPUT_SUMMARY_SQL = "WITH " + _SEGMENTS_CTE + r""",
ranked AS (
  SELECT *, bytes / 1048576.0 / 10.0 AS mbs,
    row_number() OVER (PARTITION BY run_id, op ORDER BY bytes / 1048576.0 / 10.0, "index") - 1 AS pos,
    count(*) OVER (PARTITION BY run_id, op) AS n
  FROM seg
)
SELECT run_id, op, count(*) AS segments,
  sum(bytes) / 1048576.0 / (10.0 * count(*)) AS mib_per_sec,
  sum(objects) / (10.0 * count(*)) AS objs_per_sec,
  max(mbs) FILTER (WHERE pos = n - 1) AS fastest_mib_per_sec, max(start_time) FILTER (WHERE pos = n - 1) AS fastest_start,
  max(mbs) FILTER (WHERE pos = (n - 1) // 2) AS median_mib_per_sec, max(start_time) FILTER (WHERE pos = (n - 1) // 2) AS median_start,
  max(mbs) FILTER (WHERE pos = 0) AS slowest_mib_per_sec, max(start_time) FILTER (WHERE pos = 0) AS slowest_start
FROM ranked GROUP BY run_id, op"""

# Speed and first-byte percentiles per size class over used requests; a
# nearest-rank percentile is the element at rank ceil(p * n) of the sorted list.
SIZE_CLASS_STATS_SQL = r"""
WITH req AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
thr AS (SELECT run_id, op, client_id, thread, min(end_time) AS fe, max(start_time) AS ls FROM request_log GROUP BY ALL),
win AS (SELECT run_id, op, max(fe) AS ws, min(ls) AS we FROM thr GROUP BY ALL),
used AS (
  SELECT r.* FROM req r JOIN win w ON r.run_id = w.run_id AND r.op = w.op
  WHERE r.error IS NULL AND r.start_time >= w.ws AND r.end_time <= w.we AND r.bytes > 0 AND r.end_time > r.start_time
),
x AS (
  SELECT run_id, op,
    CASE WHEN bytes < 1024 THEN '<1KiB' WHEN bytes < 1048576 THEN '1KiB-1MiB' WHEN bytes < 10485760 THEN '1MiB-10MiB'
         WHEN bytes < 104857600 THEN '10MiB-100MiB' ELSE '>=100MiB' END AS size_class,
    CAST(bytes AS DOUBLE) / 1048576.0 / ((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS speed,
    (epoch_us(first_byte_time) - epoch_us(start_time)) / 1000000.0 AS ttfb
  FROM used
),
g AS (
  SELECT run_id, op, size_class, count(*) AS requests, avg(speed) AS mib_s_mean,
    list_sort(list(speed)) AS sp, list_sort(list(ttfb) FILTER (WHERE ttfb IS NOT NULL)) AS tt
  FROM x GROUP BY ALL
)
SELECT run_id, op, size_class, requests, mib_s_mean,
  sp[greatest(CAST(ceil(round(0.5 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p50,
  sp[greatest(CAST(ceil(round(0.1 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p90,
  sp[greatest(CAST(ceil(round(0.01 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p99,
  tt[greatest(CAST(ceil(round(0.5 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p50,
  tt[greatest(CAST(ceil(round(0.9 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p90,
  tt[greatest(CAST(ceil(round(0.99 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p99
FROM g"""

# 25 equal segments of each active window, prorated bytes per segment, and the
# spread of the last seven around the last one.
THROUGHPUT_STABILITY_SQL = r"""
WITH req AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1),
thr AS (SELECT run_id, op, client_id, thread, min(end_time) AS fe, max(start_time) AS ls FROM request_log GROUP BY ALL),
win AS (SELECT run_id, op, epoch_us(max(fe)) AS ws, epoch_us(min(ls)) AS we FROM thr GROUP BY ALL),
segs AS (SELECT run_id, op, ws, (we - ws) // 25 AS seg, unnest(range(0, 25)) AS idx FROM win WHERE we > ws),
pairs AS (
  SELECT s.run_id, s.op, s.idx, s.seg, s.ws + s.idx * s.seg AS a, s.ws + (s.idx + 1) * s.seg AS b,
    epoch_us(r.start_time) AS st, epoch_us(r.end_time) AS en, CAST(r.bytes AS DOUBLE) AS bytes
  FROM segs s JOIN req r ON r.run_id = s.run_id AND r.op = s.op
),
per AS (
  SELECT run_id, op, idx,
    sum(bytes * CASE WHEN en = st THEN (CASE WHEN st >= a AND st < b THEN 1.0 ELSE 0.0 END)
                     ELSE greatest(least(en, b) - greatest(st, a), 0) / CAST(en - st AS DOUBLE) END)
      / 1048576.0 / (max(seg) / 1000000.0) AS mibs
  FROM pairs GROUP BY run_id, op, idx
),
summary AS (
  SELECT run_id, op, max(mibs) FILTER (WHERE idx = 24) AS cur,
    min(mibs) FILTER (WHERE idx >= 18) AS lo, max(mibs) FILTER (WHERE idx >= 18) AS hi
  FROM per GROUP BY run_id, op
)
SELECT run_id, op, cur AS current_mib_per_sec, lo AS last7_min, hi AS last7_max,
  (hi - cur <= 0.075 * cur) AND (cur - lo <= 0.075 * cur) AS stable
FROM summary"""

# The same segments with each operation and host taken as one operation.
_HOST_SEGMENTS_CTE = "WITH logged AS (SELECT * REPLACE (op || '|' || host AS op) FROM request_log)," + _SEGMENTS_CTE.replace("request_log", "logged")

SEGMENT_THROUGHPUT_BY_HOST_SQL = _HOST_SEGMENTS_CTE + r"""
SELECT run_id, split_part(op, '|', 1) AS op, split_part(op, '|', 2) AS host, "index", start_time, end_time, bytes, objects,
  full_ops, partial_ops, ops_started, ops_ended, errors,
  bytes / 1048576.0 / 10.0 AS mb_per_sec, objects / 10.0 AS objs_per_sec, ops_ended / 10.0 AS ops_ended_per_sec
FROM seg"""

THROUGHPUT_BY_HOST_SQL = _HOST_SEGMENTS_CTE + r""",
sorted AS (
  SELECT run_id, op, count(*) AS segments, sum(bytes) AS bytes, sum(objects) AS objects,
    list({'v': bytes / 1048576.0 / 10.0, 't': start_time} ORDER BY bytes / 1048576.0 / 10.0, "index") AS s
  FROM seg GROUP BY run_id, op
)
SELECT run_id, split_part(op, '|', 1) AS op, split_part(op, '|', 2) AS host, segments,
  bytes / 1048576.0 / (10.0 * segments) AS mib_per_sec, objects / (10.0 * segments) AS objs_per_sec,
  s[-1].v AS fastest_mib_per_sec, s[-1].t AS fastest_start,
  s[(segments - 1) // 2 + 1].v AS median_mib_per_sec, s[(segments - 1) // 2 + 1].t AS median_start,
  s[1].v AS slowest_mib_per_sec, s[1].t AS slowest_start
FROM sorted"""

SIZE_CLASS_EDGES_SQL = f"""WITH {UNIQUE_CTE},
g AS (
  SELECT run_id, op, lower_bytes, upper_bytes, count(*) AS requests, avg(bytes / 1048576.0 / dur) AS mib_s_mean,
    list_sort(list(bytes / 1048576.0 / dur)) AS sp, list_sort(list(ttfb) FILTER (WHERE ttfb IS NOT NULL)) AS tt
  FROM used JOIN (VALUES (0, 10240), (10240, 1048576), (1048576, 10485760), (10485760, NULL)) c(lower_bytes, upper_bytes)
    ON bytes >= lower_bytes AND (upper_bytes IS NULL OR bytes < upper_bytes)
  WHERE bytes > 0 AND dur > 0 GROUP BY ALL
)
SELECT run_id, op, lower_bytes, upper_bytes, requests, mib_s_mean,
  sp[greatest(CAST(ceil(round(0.5 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p50,
  sp[greatest(CAST(ceil(round(0.1 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p90,
  sp[greatest(CAST(ceil(round(0.01 * len(sp), 9)) AS BIGINT), 1)] AS mib_s_p99,
  tt[greatest(CAST(ceil(round(0.5 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p50,
  tt[greatest(CAST(ceil(round(0.9 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p90,
  tt[greatest(CAST(ceil(round(0.99 * len(tt), 9)) AS BIGINT), 1)] AS ttfb_p99
FROM g"""

CLIENT_SESSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
b AS (SELECT *, max(end_time) OVER (PARTITION BY client_id, host ORDER BY epoch_us(start_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM r),
s AS (
  SELECT *, max(CASE WHEN busy IS NULL OR start_time > busy + INTERVAL 2 SECONDS THEN start_time END)
    OVER (PARTITION BY client_id, host ORDER BY start_time) AS session_start FROM b
)
SELECT client_id, host, session_start, max(end_time) AS session_end,
  max((epoch_us(start_time) - epoch_us(busy)) / 1e6) FILTER (WHERE start_time = session_start) AS idle_s,
  count(*) AS requests, count(error) AS errors, CAST(sum(bytes) AS BIGINT) AS bytes
FROM s GROUP BY client_id, host, session_start"""
