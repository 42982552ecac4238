"""Request-log analytics of object-store benchmark runs.

A request log has one row per request: ``request_id, run_id, client_id,
thread, op, host, object_key, objects, bytes, start_time, first_byte_time,
end_time, error``.  Re-read rows repeat a ``request_id``; every report first
keeps one copy.

The *active window* of a run and operation trims warm-up and wind-down: it
opens when every thread has finished its first request and closes when the
first thread starts its last one.  Windows are one row per (run, op), joined
back to the requests; Spark broadcasts that small side when its measured size
allows and falls back to a shuffle join otherwise.

All time arithmetic is in integer microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_SECOND, floor_div, seconds_between
from tierscope.operators.quantiles import (
    frequency_moments,
    join_on,
    quantiles_from_frequencies,
    value_frequencies,
)

MIB = float(2**20)
RUN_OP = ["run_id", "op"]
RUN_OP_HOST = [*RUN_OP, "host"]


def unique_requests(req: DataFrame) -> DataFrame:
    """One row per request_id (repeated rows are copies)."""
    return req.dropDuplicates(["request_id"])


def _us(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def active_windows(req: DataFrame, skip_seconds: float = 0.0, keys=RUN_OP) -> DataFrame:
    """(run, op) -> window_start, window_end of the all-threads-busy period.

    Two small aggregations: per thread, then per run and op.  Copies of a
    request do not change minima and maxima, so no deduplication is needed.
    """
    per_thread = req.groupBy(*keys, "client_id", "thread").agg(
        F.min("end_time").alias("_first_end"), F.max("start_time").alias("_last_start")
    )
    w = per_thread.groupBy(*keys).agg(
        F.max("_first_end").alias("window_start"), F.min("_last_start").alias("window_end")
    )
    if skip_seconds:
        w = w.withColumn(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(int(skip_seconds * MICROS_PER_SECOND))),
        )
    return w


def active_requests(req: DataFrame, skip_seconds: float = 0.0) -> DataFrame:
    """Requests wholly inside their run and operation's active window."""
    reqs = unique_requests(req)
    w = active_windows(req, skip_seconds).where(F.col("window_end") > F.col("window_start"))
    j = reqs.join(w, RUN_OP)
    j = j.where((F.col("start_time") >= F.col("window_start")) & (F.col("end_time") <= F.col("window_end")))
    return j


def used_requests(req: DataFrame) -> DataFrame:
    """Successful requests inside the active window: the input of latency tables."""
    return active_requests(req).where(F.col("error").isNull())


def _durations(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_s", seconds_between(F.col("start_time"), F.col("end_time"))).withColumn(
        "ttfb_s", seconds_between(F.col("start_time"), F.col("first_byte_time"))
    )


def _floor_div(a: Column, b: Column) -> Column:
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def prorated_segments(req: DataFrame, windows: DataFrame, keys=RUN_OP) -> DataFrame:
    """Per group and segment index, sums of prorated bytes and objects and counts.

    ``windows`` has the ``keys`` and ``window_start, seg_us, segments``.  Each
    request is exploded only over the segments between the one holding its
    start and the one holding its end, so the fan-out is its duration over the
    segment length, never the run's length.  Idle segments get zeros.
    """
    reqs = unique_requests(req).join(windows, keys)
    ws = _us("window_start")
    s = _us("start_time") - ws
    e = _us("end_time") - ws
    seg = F.col("seg_us")
    first_idx = _floor_div(s, seg)
    last_idx = _floor_div(e, seg)
    reqs = reqs.select(
        *keys, "seg_us", "segments", "bytes", "objects", "error",
        s.alias("_s"), e.alias("_e"), first_idx.alias("_i0"), last_idx.alias("_i1"),
    ).where((F.col("_i1") >= 0) & (F.col("_i0") < F.col("segments")))
    lo = F.greatest(F.col("_i0"), F.lit(0).cast("bigint"))
    hi = F.least(F.col("_i1"), F.col("segments") - 1)
    rows = reqs.select("*", F.explode(F.sequence(lo, hi)).alias("index"))
    a = F.col("index") * seg
    b = a + seg
    dur = F.col("_e") - F.col("_s")
    overlap = F.least(F.col("_e"), b) - F.greatest(F.col("_s"), a)
    zero_len = dur == 0
    in_seg_start = (F.col("_s") >= a) & (F.col("_s") < b)
    share = F.when(zero_len, F.when(in_seg_start, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.greatest(overlap, F.lit(0)).cast("double") / dur.cast("double")
    )
    whole = (F.col("_s") >= a) & (F.col("_e") <= b) & (F.when(zero_len, in_seg_start).otherwise(overlap > 0))
    touches = F.when(zero_len, in_seg_start).otherwise(overlap > 0)
    ended_here = (F.col("_e") >= a) & (F.col("_e") < b)
    contrib = rows.groupBy(*keys, "index").agg(
        F.sum(F.col("bytes") * share).alias("bytes"),
        F.sum(F.col("objects") * share).alias("objects"),
        F.count(F.when(whole, F.lit(1))).alias("full_ops"),
        F.count(F.when(touches & ~whole, F.lit(1))).alias("partial_ops"),
        F.count(F.when(in_seg_start, F.lit(1))).alias("ops_started"),
        F.count(F.when(ended_here, F.lit(1))).alias("ops_ended"),
        F.count(F.when(ended_here & F.col("error").isNotNull(), F.lit(1))).alias("errors"),
    )
    grid = windows.where(F.col("segments") > 0).select(
        *keys, "window_start", "seg_us",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("segments") - 1)).alias("index"),
    )
    out = grid.join(contrib, [*keys, "index"], "left")
    start = F.timestamp_micros(F.unix_micros("window_start") + F.col("index") * F.col("seg_us"))
    return out.select(
        *keys, "index", "seg_us",
        start.alias("start_time"),
        F.timestamp_micros(F.unix_micros("window_start") + (F.col("index") + 1) * F.col("seg_us")).alias("end_time"),
        F.coalesce(F.col("bytes"), F.lit(0.0)).alias("bytes"),
        F.coalesce(F.col("objects"), F.lit(0.0)).alias("objects"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("full_ops", "partial_ops", "ops_started", "ops_ended", "errors")],
    )


def fixed_segment_windows(req: DataFrame, seconds: float, keys=RUN_OP) -> DataFrame:
    """Active windows cut into whole segments of ``seconds``; a trailing part is dropped."""
    seg = int(seconds * MICROS_PER_SECOND)
    w = active_windows(req, keys=keys)
    length = F.unix_micros("window_end") - F.unix_micros("window_start")
    return w.select(
        *keys, "window_start",
        F.lit(seg).cast("bigint").alias("seg_us"),
        F.when(length > 0, floor_div(length, seg)).otherwise(F.lit(0)).cast("bigint").alias("segments"),
    )


def segment_throughput(req: DataFrame, seconds: float = 10.0, keys=RUN_OP) -> DataFrame:
    """The per-segment throughput series of every group.

    Groups are runs and operations, or with ``RUN_OP_HOST`` each host on its
    own, whose window then depends on its own threads only.
    """
    seg = prorated_segments(req, fixed_segment_windows(req, seconds, keys), keys)
    return seg.select(
        *keys, "index", "start_time", "end_time", "bytes", "objects",
        "full_ops", "partial_ops", "ops_started", "ops_ended", "errors",
        (F.col("bytes") / F.lit(MIB) / F.lit(seconds)).alias("mb_per_sec"),
        (F.col("objects") / F.lit(seconds)).alias("objs_per_sec"),
        (F.col("ops_ended") / F.lit(seconds)).alias("ops_ended_per_sec"),
    )


def throughput_summary(req: DataFrame, seconds: float = 10.0, keys=RUN_OP) -> DataFrame:
    """Average speed and the fastest, median and slowest segment per group."""
    seg = segment_throughput(req, seconds, keys)
    w = Window.partitionBy(*keys)
    order = w.orderBy(F.col("mb_per_sec").asc(), F.col("index").asc())
    ranked = seg.withColumn("_pos", F.row_number().over(order) - 1).withColumn("_n", F.count(F.lit(1)).over(w))
    mid = F.floor((F.col("_n") - 1) / 2)

    def pick(cond: Column, col: str) -> Column:
        return F.max(F.when(cond, F.col(col)))

    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum("bytes") / F.lit(MIB) / (F.lit(seconds) * F.count(F.lit(1)))).alias("mib_per_sec"),
        (F.sum("objects") / (F.lit(seconds) * F.count(F.lit(1)))).alias("objs_per_sec"),
        pick(F.col("_pos") == F.col("_n") - 1, "mb_per_sec").alias("fastest_mib_per_sec"),
        pick(F.col("_pos") == F.col("_n") - 1, "start_time").alias("fastest_start"),
        pick(F.col("_pos") == mid, "mb_per_sec").alias("median_mib_per_sec"),
        pick(F.col("_pos") == mid, "start_time").alias("median_start"),
        pick(F.col("_pos") == 0, "mb_per_sec").alias("slowest_mib_per_sec"),
        pick(F.col("_pos") == 0, "start_time").alias("slowest_start"),
    )


def throughput_stability(req: DataFrame, points: int = 25, pct: float = 7.5, last: int = 7) -> DataFrame:
    """Whether each run and op reached a steady speed over its last segments."""
    w = active_windows(req).where(F.col("window_end") > F.col("window_start"))
    length = F.unix_micros("window_end") - F.unix_micros("window_start")
    windows = w.select(
        "run_id", "op", "window_start",
        floor_div(length, points).alias("seg_us"), F.lit(points).cast("bigint").alias("segments"),
    ).where(F.col("seg_us") > 0)
    seg = prorated_segments(req, windows)
    seg = seg.withColumn("mib_s", F.col("bytes") / F.lit(MIB) / (F.col("seg_us") / F.lit(float(MICROS_PER_SECOND))))
    tail = seg.where(F.col("index") >= points - last)
    cur = F.max(F.when(F.col("index") == points - 1, F.col("mib_s")))
    agg = tail.groupBy(*RUN_OP).agg(
        cur.alias("current_mib_per_sec"),
        F.min("mib_s").alias("last7_min"),
        F.max("mib_s").alias("last7_max"),
    )
    tol = F.lit(pct / 100.0) * F.col("current_mib_per_sec")
    stable = (F.abs(F.col("last7_min") - F.col("current_mib_per_sec")) <= tol) & (
        F.abs(F.col("last7_max") - F.col("current_mib_per_sec")) <= tol
    )
    return agg.withColumn("stable", stable)


NEAREST = "nearest"


def _stats(df: DataFrame, keys: list[str], value: str, prefix: str, probs: dict[str, float], extra_std: bool) -> DataFrame:
    return _multi_stats(df, keys, {prefix: (value, probs, extra_std)})


def _multi_stats(df: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Count, mean, min, max (and sample deviation) plus nearest-rank
    percentiles of several measures, all from one frequency table.

    ``measures`` maps an output prefix to ``(column, {name: p}, with_std)``.
    The measures are stacked as (measure, value) rows and counted once per
    distinct value; that table is materialized, so the request log below it
    is read, deduplicated and trimmed a single time for every statistic.
    """
    stacked = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(pre).alias("_m"), F.col(col).cast("double").alias("_x")) for pre, (col, _, _) in measures.items()])).alias("_s"),
    ).select(*keys, "_s._m", "_s._x").where(F.col("_x").isNotNull())
    all_probs = {}
    for pre, (_, probs, _) in measures.items():
        for n, p in probs.items():
            all_probs[f"q_{pre}_{n}"] = p
    groups = keys + ["_m"]
    freq = value_frequencies(stacked, groups, "_x")
    q = quantiles_from_frequencies(freq, groups, all_probs, NEAREST)
    long = join_on(frequency_moments(freq, groups), q, groups, "left")
    aggs = []
    for pre, (_, probs, with_std) in measures.items():
        def pick(c, pre=pre):
            return F.max(F.when(F.col("_m") == pre, F.col(c)))

        aggs += [pick("_n").alias(f"{pre}_n"), pick("_mean").alias(f"{pre}_mean"), pick("_min").alias(f"{pre}_min"), pick("_max").alias(f"{pre}_max")]
        if with_std:
            aggs.append(pick("_std").alias(f"{pre}_std"))
        aggs += [pick(f"q_{pre}_{n}").alias(f"{pre}_{n}") for n in probs]
    return long.groupBy(*keys).agg(*aggs)


def _with_all_hosts(df: DataFrame) -> DataFrame:
    """Each row once under its host and once under host NULL (all hosts)."""
    return df.withColumn("host", F.explode(F.array(F.col("host"), F.lit(None).cast("string"))))


def latency_stats(req: DataFrame) -> DataFrame:
    """Duration and time-to-first-byte statistics per run, op and host (NULL = all)."""
    used = _durations(used_requests(req)).select("run_id", "op", "host", "duration_s", "ttfb_s")
    used = _with_all_hosts(used)
    keys = ["run_id", "op", "host"]
    out = _multi_stats(used, keys, {
        "dur": ("duration_s", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, True),
        "ttfb": ("ttfb_s", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}, False),
    })
    return out.select(
        *keys,
        F.col("dur_n").alias("requests"),
        "dur_mean", "dur_p50", "dur_p90", "dur_p99", "dur_min", "dur_max", "dur_std",
        F.coalesce(F.col("ttfb_n"), F.lit(0)).cast("bigint").alias("ttfb_requests"),
        "ttfb_mean", "ttfb_p25", "ttfb_p50", "ttfb_p75", "ttfb_p90", "ttfb_p99", "ttfb_min", "ttfb_max",
    )


def first_last_access_stats(req: DataFrame) -> DataFrame:
    """Duration statistics over each object's first and last request.

    First and last are found with one min/max of (start, request_id) structs
    per object -- a partial aggregation, no window over the whole log.
    """
    used = _durations(used_requests(req))
    probe = F.struct(F.col("start_time"), F.col("request_id"), F.col("duration_s"))
    per_obj = used.groupBy("run_id", "op", "object_key").agg(F.min(probe).alias("_first"), F.max(probe).alias("_last"))
    both = per_obj.select(
        "run_id", "op",
        F.explode(F.array(
            F.struct(F.lit("first").alias("access"), F.col("_first.duration_s").alias("duration_s")),
            F.struct(F.lit("last").alias("access"), F.col("_last.duration_s").alias("duration_s")),
        )).alias("_a"),
    ).select("run_id", "op", "_a.access", "_a.duration_s")
    keys = ["run_id", "op", "access"]
    s = _stats(both, keys, "duration_s", "dur", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, False)
    return s.select(
        *keys, F.col("dur_n").alias("requests"), "dur_mean", "dur_p50", "dur_p90", "dur_p99", "dur_min", "dur_max"
    )


# Object size classes: left-closed byte ranges.
SIZE_CLASSES = (
    ("<1KiB", 0, 1024),
    ("1KiB-1MiB", 1024, 2**20),
    ("1MiB-10MiB", 2**20, 10 * 2**20),
    ("10MiB-100MiB", 10 * 2**20, 100 * 2**20),
    (">=100MiB", 100 * 2**20, None),
)


def size_class_column(bytes_col: Column, classes=SIZE_CLASSES) -> Column:
    out = None
    for name, lo, hi in classes:
        cond = bytes_col >= lo if hi is None else (bytes_col >= lo) & (bytes_col < hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _size_class_stats(req: DataFrame, classes: list[Column]) -> DataFrame:
    """Requests, speed and first-byte statistics per run, operation and class.

    Speed percentiles 90 and 99 describe the slow side: the 10th and 1st
    percentile of MiB/s.
    """
    used = _durations(used_requests(req)).where((F.col("bytes") > 0) & (F.col("end_time") > F.col("start_time")))
    used = used.select("run_id", "op", *classes, (F.col("bytes") / F.lit(MIB) / F.col("duration_s")).alias("speed"), "ttfb_s")
    keys = [c for c in used.columns if c not in ("speed", "ttfb_s")]
    out = _multi_stats(used, keys, {
        "speed": ("speed", {"p50": 0.5, "p90": 0.1, "p99": 0.01}, False),
        "ttfb": ("ttfb_s", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, False),
    })
    return out.select(
        *keys, F.col("speed_n").alias("requests"), F.col("speed_mean").alias("mib_s_mean"),
        F.col("speed_p50").alias("mib_s_p50"), F.col("speed_p90").alias("mib_s_p90"), F.col("speed_p99").alias("mib_s_p99"),
        "ttfb_p50", "ttfb_p90", "ttfb_p99",
    )


def size_class_stats(req: DataFrame) -> DataFrame:
    """Request statistics per named object size class."""
    return _size_class_stats(req, [size_class_column(F.col("bytes")).alias("size_class")])


def size_class_edges(req: DataFrame, edges: Sequence[int] = (10 * 2**10, 2**20, 10 * 2**20)) -> DataFrame:
    """Request statistics per object size class between the given ascending byte counts.

    A class holds ``lower_bytes <= bytes < upper_bytes``; the last one has no
    upper end.
    """
    limits = [0, *edges]
    lower = F.greatest(F.lit(0), *[F.when(F.col("bytes") >= e, F.lit(e)) for e in edges]) if edges else F.lit(0)
    upper = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in zip(limits, edges) for x in pair]), F.col("lower_bytes")) if edges else F.lit(None).cast("bigint")
    out = _size_class_stats(req, [lower.cast("bigint").alias("lower_bytes")])
    return out.select("run_id", "op", "lower_bytes", upper.alias("upper_bytes"), *out.columns[3:])


def operation_mix(req: DataFrame) -> DataFrame:
    """Requests, share of the run and rate per operation."""
    reqs = unique_requests(req)
    per = reqs.groupBy(*RUN_OP).agg(
        F.count(F.lit(1)).alias("requests"), F.min("start_time").alias("_s"), F.max("end_time").alias("_e")
    )
    w = Window.partitionBy("run_id")
    run_s = seconds_between(F.min("_s").over(w), F.max("_e").over(w))
    total = F.sum("requests").over(w)
    return per.select(
        "run_id", "op", "requests",
        (F.col("requests") * F.lit(100.0) / total).alias("share_pct"),
        F.when(run_s > 0, F.col("requests") / run_s).alias("ops_per_sec"),
    )


def run_measures(req: DataFrame) -> DataFrame:
    """Requests, MiB/s over the run span and mean and max duration per run and op
    (successful requests only)."""
    ok = unique_requests(req).where(F.col("error").isNull())
    ok = ok.withColumn("_d", seconds_between(F.col("start_time"), F.col("end_time")))
    return ok.groupBy(*RUN_OP).agg(
        F.count(F.lit(1)).cast("double").alias("requests"),
        F.try_divide(F.sum("bytes") / F.lit(MIB), seconds_between(F.min("start_time"), F.max("end_time"))).alias("mib_per_sec"),
        F.avg("_d").alias("mean_duration_s"),
        F.max("_d").alias("max_duration_s"),
    )


COMPARED = ("requests", "mib_per_sec", "mean_duration_s", "max_duration_s")


def compare_runs(req: DataFrame, before: str, after: str) -> DataFrame:
    """Absolute and percentage change of run measures between two runs, per op."""
    m = run_measures(req.where(F.col("run_id").isin(before, after)))
    b = m.where(F.col("run_id") == before).drop("run_id")
    a = m.where(F.col("run_id") == after).drop("run_id")
    j = b.alias("b").join(a.alias("a"), "op", "full_outer")
    rows = [
        F.struct(F.lit(c).alias("measure"), F.col(f"b.{c}").alias("before"), F.col(f"a.{c}").alias("after"))
        for c in COMPARED
    ]
    out = j.select("op", F.explode(F.array(*rows)).alias("_m")).select("op", "_m.*")
    change = F.col("after") - F.col("before")
    return out.select(
        "op", "measure", "before", "after", change.alias("change"),
        F.when(F.col("before") != 0, F.lit(100.0) * change / F.col("before")).alias("change_pct"),
    )


def merge_runs(req: DataFrame) -> DataFrame:
    """Requests of each run inside the period every client was running."""
    reqs = unique_requests(req)
    spans = reqs.groupBy("run_id", "client_id").agg(F.min("start_time").alias("_s"), F.max("end_time").alias("_e"))
    common = spans.groupBy("run_id").agg(F.max("_s").alias("common_start"), F.min("_e").alias("common_end"))
    common = common.where(F.col("common_end") > F.col("common_start"))
    j = reqs.join(common, "run_id")
    j = j.where((F.col("start_time") >= F.col("common_start")) & (F.col("end_time") <= F.col("common_end")))
    return j.select("request_id", "run_id", "client_id", "thread", "common_start", "common_end")


def run_summary(req: DataFrame) -> DataFrame:
    """Totals and request and first-byte time ranges per run, host and op."""
    reqs = _durations(unique_requests(req))
    return reqs.groupBy("run_id", "host", "op").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("objects").cast("bigint").alias("objects"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count("error").alias("errors"),
        F.avg("duration_s").alias("req_mean_s"),
        F.min("duration_s").alias("req_min_s"),
        F.max("duration_s").alias("req_max_s"),
        F.avg("ttfb_s").alias("fb_mean_s"),
        F.min("ttfb_s").alias("fb_min_s"),
        F.max("ttfb_s").alias("fb_max_s"),
    )


def running_totals(req: DataFrame) -> DataFrame:
    """Accumulated totals per client, op and endpoint, plus all endpoints (host NULL).

    Works on a batch or a streaming DataFrame (the caller deduplicates a stream
    within its watermark).
    """
    reqs = _durations(req)
    reqs = _with_all_hosts(reqs)
    return reqs.groupBy("client_id", "op", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("objects").cast("bigint").alias("objects"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count("error").alias("errors"),
        F.sum("duration_s").alias("request_seconds"),
        F.sum("ttfb_s").alias("first_byte_seconds"),
    )


def approx_latency_percentiles(req: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p99 durations per run, op and host with a fixed-size sketch."""
    ok = unique_requests(req).where(F.col("error").isNull())
    ok = ok.withColumn("_us", F.unix_micros("end_time") - F.unix_micros("start_time"))
    q = F.percentile_approx("_us", [0.5, 0.99], accuracy)
    return ok.groupBy("run_id", "op", "host").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "run_id", "op", "host", "requests", F.col("_q")[0].cast("bigint").alias("p50_us"), F.col("_q")[1].cast("bigint").alias("p99_us")
    )


def hot_objects(req: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested object keys and their share of all requests.

    Counts are exact: a grouped count combines map-side, so even a key with
    a large share of the log is reduced before the shuffle; the top k is a
    per-task partial sort merged on one task (k rows each).
    """
    reqs = unique_requests(req).select("object_key")
    counts = reqs.groupBy("object_key").agg(F.count(F.lit(1)).alias("est_requests"))
    total = reqs.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("est_requests").desc(), F.col("object_key").asc()).limit(k)
    return top.select("object_key", "est_requests", (F.col("est_requests") * F.lit(100.0) / total).alias("share_pct"))


def benchmark_analysis(req: DataFrame, seconds: float = 10.0) -> DataFrame:
    """The full analysis per run and op: throughput summary, operation mix, all-host
    latency statistics and the series of segments side by side."""
    tp = throughput_summary(req, seconds)
    mix = operation_mix(req)
    lat = latency_stats(req).where(F.col("host").isNull()).drop("host")
    series = segment_throughput(req, seconds)
    segment = F.struct(*[c for c in series.columns if c not in RUN_OP])
    # One entry per segment of a run, however many requests it has.
    segments = series.groupBy(*RUN_OP).agg(F.sort_array(F.collect_list(segment)).alias("series"))
    return mix.join(tp, RUN_OP, "left").join(lat.withColumnRenamed("requests", "used_requests"), RUN_OP, "left").join(segments, RUN_OP, "left")
