"""Metric, log and alert tables: relabelling, filtering, retention, counter
rates, inhibition and grouping.

Rules are plain Python values (no configuration language is parsed).  Label
sets are ``map<string,string>`` columns; where a label set must be compared
or grouped, it is turned into its sorted entry array, which Spark can hash
and compare (maps themselves cannot be grouped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.time import floor_div, floor_instant, utc_literal
from tierscope.operators.quantiles import join_on

FAR_FUTURE_US = 2**62


def label(name: str, labels: str = "labels") -> Column:
    return F.col(labels).getItem(name)


def label_key(labels: str = "labels") -> Column:
    """A comparable form of a label map: its entries sorted by key."""
    return F.array_sort(F.map_entries(F.col(labels)))


def whole_match(col: Column, pattern: str) -> Column:
    """``col`` matches ``pattern`` as a whole string (not just a substring)."""
    return col.rlike(f"^(?:{pattern})\\z")


# Relabelling: set labels to constants, then drop labels whose name matches.
DEFAULT_SET_LABELS = (("instance", "array-01"), ("location", "site-a"), ("country", "XX"))
DEFAULT_DROP_PATTERN = "container|endpoint|job|namespace|pod|service"


def relabel_metrics(samples: DataFrame, set_labels=DEFAULT_SET_LABELS, drop_pattern: str = DEFAULT_DROP_PATTERN) -> DataFrame:
    """Replace or add constant labels, then drop labels by name pattern."""
    def without(name: str):
        return lambda k, v: k != F.lit(name)

    m = F.col("labels")
    for name, value in set_labels:
        m = F.map_concat(F.map_filter(m, without(name)), F.create_map(F.lit(name), F.lit(value)))
    if drop_pattern:
        m = F.map_filter(m, lambda k, v: ~whole_match(k, drop_pattern))
    return samples.withColumn("labels", m)


# Labels that name the same thing in different exporters: (source, target).
DEFAULT_COPIES = (("instance", "nodename"), ("pod", "workload"))


def copy_labels(samples: DataFrame, copies=DEFAULT_COPIES) -> DataFrame:
    """Give each target label its source label's value, one rule after another.

    A sample whose source label is missing or empty loses the target label.
    """
    def without(name: str):
        return lambda k, v: k != F.lit(name)

    for source, target in copies:
        rest = F.map_filter("labels", without(target))
        copied = F.map_concat(rest, F.create_map(F.lit(target), label(source)))
        samples = samples.withColumn("labels", F.when(label(source) != "", copied).otherwise(rest))
    return samples


# Default allow-list of metric names and label-value drop rule.
DEFAULT_KEEP_NAMES = ("s3_requests_total", "s3_rx_bytes_total", "s3_tx_bytes_total", "disk_used_bytes")
DEFAULT_DROP_LABELS = ("namespace", "job")
DEFAULT_DROP_VALUES = "kube-system;.*|monitoring;node"


def filter_metrics(
    samples: DataFrame,
    keep_names=DEFAULT_KEEP_NAMES,
    source_labels=DEFAULT_DROP_LABELS,
    drop_regex: str = DEFAULT_DROP_VALUES,
    separator: str = ";",
) -> DataFrame:
    """Keep allow-listed names; drop samples whose joined label values match."""
    joined = F.concat_ws(separator, *[F.coalesce(label(n), F.lit("")) for n in source_labels])
    return samples.where(F.col("name").isin(*keep_names) & ~whole_match(joined, drop_regex))


def apply_retention(df: DataFrame, ts: str, as_of: str | dt.datetime, period: dt.timedelta) -> DataFrame:
    """Rows with ``as_of - period < ts <= as_of`` (UTC); a pushed-down range filter."""
    end = dt.datetime.fromisoformat(str(as_of)) if not isinstance(as_of, dt.datetime) else as_of
    return df.where((F.col(ts) > utc_literal(end - period)) & (F.col(ts) <= utc_literal(end)))


def counter_rates(samples: DataFrame, suffix: str = "_total", chunk: str = "hour") -> DataFrame:
    """Per-second rates of cumulative counters, NULL across a reset.

    A series (name + label set) can hold a large share of all samples, so it
    is never ordered in one piece.  Samples are cut into (series, ``chunk``)
    pieces -- ``date_trunc`` units such as hour or day -- and ``lag`` runs
    inside each piece.  The first sample of a piece takes its predecessor from
    the last sample of the series' previous non-empty piece, found with a
    window over the per-piece summaries, whose size grows with the time span,
    not with the number of samples.
    """
    c = samples.where(F.col("name").endswith(suffix)).withColumn("_series", label_key())
    c = c.dropDuplicates(["ts", "name", "_series", "value"]).withColumn("_piece", F.date_trunc(chunk, "ts"))
    series = ["name", "_series"]
    w = Window.partitionBy(*series, "_piece").orderBy("ts", "value")
    inner = c.select(
        *series, "_piece", "labels", "ts", F.lag("ts").over(w).alias("prev_ts"), F.lag("value").over(w).alias("_pv"), "value"
    )
    tail = c.groupBy(*series, "_piece").agg(F.max(F.struct("ts", "value")).alias("_last"))
    before = Window.partitionBy(*series).orderBy("_piece")
    handover = tail.select(
        *series, "_piece", F.lag("_last").over(before).alias("_before")
    ).where(F.col("_before").isNotNull())
    heads = inner.where(F.col("prev_ts").isNull()).drop("prev_ts", "_pv").join(handover, [*series, "_piece"]).select(
        *series, "_piece", "labels", "ts", F.col("_before.ts").alias("prev_ts"), F.col("_before.value").alias("_pv"), "value"
    )
    out = inner.where(F.col("prev_ts").isNotNull()).unionByName(heads)
    delta = F.col("value") - F.col("_pv")
    secs = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    bad = (delta < 0) | F.isnan("value") | F.isnan("_pv") | (secs == 0)
    return out.select(
        "name", "labels", "ts", "prev_ts", delta.alias("delta"), F.when(~bad, delta / secs).alias("rate")
    )


# Log routing.
def route_logs(logs: DataFrame, selector: tuple[str, str] = ("app.kubernetes.io/managed-by", "Helm")) -> DataFrame:
    """Records whose label equals the selector value, with a namespace.pod[.container] tag."""
    name, value = selector
    sel = logs.where(F.coalesce(label(name) == F.lit(value), F.lit(False)))
    tag = F.concat_ws(".", F.col("namespace"), F.col("pod"), F.col("container"))
    return sel.select("ts", tag.alias("tag"), "message")


def log_window_counts(logs: DataFrame, minutes: int = 1) -> DataFrame:
    """Records and message bytes per one-minute UTC window and source.

    Works on a batch or a stream; on a stream set a watermark first.
    """
    win = F.window("ts", f"{minutes} minute")
    return logs.groupBy(win.alias("_w"), "namespace", "pod", "container").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("message")).cast("bigint").alias("bytes")
    ).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "namespace", "pod", "container", "records", "bytes",
    )


# Alerts.


def _alert_fields(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "alert_id", "starts_at", "ends_at",
        label("alertname").alias("alertname"), label("severity").alias("severity"), label("namespace").alias("namespace"),
    )


def alert_durations(alerts: DataFrame) -> DataFrame:
    """Firings, still firing, resolved and durations per alert name and severity."""
    a = _alert_fields(alerts)
    dur = (F.unix_micros("ends_at") - F.unix_micros("starts_at")) / F.lit(1e6)
    return a.groupBy("alertname", "severity").agg(
        F.count(F.lit(1)).alias("firings"),
        F.count(F.when(F.col("ends_at").isNull(), F.lit(1))).alias("still_firing"),
        F.count("ends_at").alias("resolved"),
        F.avg(dur).alias("mean_duration_s"),
        F.max(dur).alias("max_duration_s"),
        F.min("starts_at").alias("first_start"),
        F.max("starts_at").alias("last_start"),
    )


def alert_logs(alerts: DataFrame, logs: DataFrame, piece_seconds: int = 3600) -> DataFrame:
    """Log records and errors that each alert's namespace wrote while it fired.

    Alerts and records are never paired.  The start and end of an alert are
    put between the records of its namespace in order of time, and learn how
    many records and errors come before them and which errors are next to them;
    the counts at both ends give the alert's own by subtraction.  No namespace is ordered
    whole: the order is taken inside pieces of ``piece_seconds``, and one
    summary row per piece carries counts and nearest errors across pieces.
    """
    a = _alert_fields(alerts)
    start, end = F.unix_micros("starts_at"), F.coalesce(F.unix_micros("ends_at"), F.lit(FAR_FUTURE_US))
    marks = a.where(F.col("namespace").isNotNull()).select(
        "namespace", "alert_id", F.explode(F.array(F.struct(start.alias("t"), F.lit(0).alias("side")), F.struct(end.alias("t"), F.lit(1).alias("side")))).alias("_m")
    ).select("namespace", "_m.t", "alert_id", "_m.side", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("errors"))
    written = logs.where(F.col("namespace").isNotNull()).groupBy("namespace", F.unix_micros("ts").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(label("level") == "error", F.lit(1))).alias("errors")
    ).select("namespace", "t", F.lit(None).cast("bigint").alias("alert_id"), F.lit(2).alias("side"), "n", "errors")
    rows = marks.union(written).withColumn("_piece", floor_div(F.col("t"), piece_seconds * 1_000_000))
    error_at = F.when(F.col("errors") > 0, F.col("t"))

    # At equal times marks come first: a record at the start counts, one at the end does not.
    inside = Window.partitionBy("namespace", "_piece").orderBy("t", F.col("side") == 2)
    before, after = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow), inside.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    placed = rows.select(
        "*", F.sum("n").over(before).alias("_n"), F.sum("errors").over(before).alias("_e"),
        F.max(error_at).over(before).alias("_last"), F.min(error_at).over(after).alias("_next"),
    ).where(F.col("side") < 2)
    pieces = rows.groupBy("namespace", "_piece").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"), F.min(error_at).alias("first"), F.max(error_at).alias("last")
    )
    order = Window.partitionBy("namespace").orderBy("_piece")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    pieces = pieces.select(
        "namespace", "_piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n0"), F.coalesce(F.sum("errors").over(earlier), F.lit(0)).alias("_e0"),
        F.max("last").over(earlier).alias("_last0"), F.min("first").over(later).alias("_next0"),
    )
    placed = placed.join(pieces, ["namespace", "_piece"])

    def at(side: int, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    n, e = F.col("_n") + F.col("_n0"), F.col("_e") + F.col("_e0")
    found = placed.groupBy("alert_id").agg(
        F.greatest(at(1, n) - at(0, n), F.lit(0)).alias("records"), F.greatest(at(1, e) - at(0, e), F.lit(0)).alias("error_records"),
        at(0, F.coalesce("_next", "_next0")).alias("_first"), at(1, F.coalesce("_last", "_last0")).alias("_last"),
    )
    has_errors = F.col("error_records") > 0
    return a.join(found, "alert_id", "left").select(
        "alert_id", "alertname", "severity", "namespace",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), F.coalesce("error_records", F.lit(0)).cast("bigint").alias("error_records"),
        F.timestamp_micros(F.when(has_errors, F.col("_first"))).alias("first_error_at"), F.timestamp_micros(F.when(has_errors, F.col("_last"))).alias("last_error_at"),
    )


INHIBITOR = "InfoInhibitor"


def inhibit_alerts(alerts: DataFrame, piece_days: int = 1) -> DataFrame:
    """Mark alerts muted by a more severe alert or by an info inhibitor.

    Rather than pairing every alert with every other alert of its group, each
    rule is an interval-stabbing sweep: sources and targets of a group are
    ordered by start time (sources first on ties), and a running maximum of
    the sources' end times tells whether any source is still active at a
    target's start.  No pairs are materialised.

    A group (say every ``Watchdog`` firing) can hold a large share of all
    alerts, so it is never swept in one piece: the running maximum runs inside
    (group, ``piece_days``) pieces of start time, and each piece also sees the
    largest source end of all earlier pieces -- a prefix maximum over one
    summary row per piece.
    """
    a = _alert_fields(alerts)
    piece_us = piece_days * 86_400_000_000
    end_us = F.coalesce(F.unix_micros("ends_at"), F.lit(FAR_FUTURE_US))
    start_us = F.unix_micros("starts_at")
    sev = F.col("severity")

    def swept(keys: list[str], source_end: Column, target: Column) -> DataFrame:
        # Sources sort before targets at the same start (kind 0 < 1).
        rows = a.select(
            "alert_id", *keys, start_us.alias("_s"),
            F.explode(F.array(
                F.struct(F.lit(0).alias("_kind"), source_end.alias("_src_end"), F.lit(False).alias("_tgt")),
                F.struct(F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_src_end"), target.alias("_tgt")),
            )).alias("_r"),
        ).select("alert_id", *keys, "_s", "_r.*").where(F.col("_src_end").isNotNull() | F.col("_tgt"))
        rows = rows.withColumn("_piece", F.floor(F.col("_s") / F.lit(piece_us)))
        w = Window.partitionBy(*keys, "_piece").orderBy("_s", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        flagged = rows.withColumn("_in_piece", F.max("_src_end").over(w)).where(F.col("_kind") == 1)
        earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
        carried = (
            rows.groupBy(*keys, "_piece").agg(F.max("_src_end").alias("_pm"))
            .select(*keys, "_piece", F.max("_pm").over(earlier).alias("_carried"))
        )
        flagged = join_on(flagged, carried, [*keys, "_piece"], "left")
        active_until = F.greatest(F.col("_in_piece"), F.col("_carried"))
        return flagged.where(active_until > F.col("_s")).select("alert_id")

    # Critical mutes warning and info; warning mutes info (same name and namespace).
    crit = swept(["alertname", "namespace"], F.when(sev == "critical", end_us), sev.isin("warning", "info"))
    warn = swept(["alertname", "namespace"], F.when(sev == "warning", end_us), sev == "info")
    # An info inhibitor mutes info alerts of its namespace.
    info = swept(["namespace"], F.when(F.col("alertname") == INHIBITOR, end_us), sev == "info")
    muted = crit.unionByName(warn).unionByName(info).distinct().withColumn("_m", F.lit(True))
    out = a.join(muted, "alert_id", "left")
    flag = F.coalesce(F.col("_m"), F.lit(False)) | F.coalesce(F.col("alertname") == INHIBITOR, F.lit(False))
    return out.select("alert_id", "alertname", "severity", "namespace", flag.alias("muted"))


# Alert names sent to the null receiver.
NULL_ROUTED = ("Watchdog", INHIBITOR)


def group_alerts(alerts: DataFrame, minutes: int = 5) -> DataFrame:
    """Route alerts to receivers and group them per namespace and five-minute window."""
    a = _alert_fields(alerts)
    receiver = F.when(F.coalesce(F.col("alertname").isin(*NULL_ROUTED), F.lit(False)), F.lit("null")).otherwise(F.lit("default"))
    g = a.select(
        receiver.alias("receiver"), F.coalesce(F.col("namespace"), F.lit("")).alias("group_namespace"),
        floor_instant(F.col("starts_at"), minutes * 60).alias("window_start"), "alertname",
    )
    return g.groupBy("receiver", "group_namespace", "window_start").agg(
        F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_set("alertname")).alias("alertnames")
    )


def _metric_safe(name: Column) -> Column:
    """Characters outside [a-zA-Z0-9:_] become '_', runs of '_' collapse."""
    return F.regexp_replace(F.regexp_replace(name, "[^a-zA-Z0-9:_]", "_"), "_+", "_")


def normalize_metrics(raw: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Turn ``(ts, bean, value)`` samples into ``(ts, name, labels, type, value)``.

    A bean reads ``domain<property=value, ...><>attribute``.  The metric's name is
    made of domain, ``type`` property and attribute, in lower case; the other
    properties become its labels.  An attribute followed by ``: text`` has no
    number: it becomes an ``_info`` metric of value 1 with the text as a label.
    Names that end in ``_total`` are counters, all others gauges.  Anything else
    is dropped.

    ``renames`` maps regular expressions to replacements (``$1`` for a group) and
    is applied to each name in the order given.
    """
    whole = r"^([^<>]+)<([^<>]*)><>([^:]+)(?:: (.*))?$"
    part = [F.regexp_extract("bean", whole, k) for k in range(5)]
    properties = F.str_to_map(part[2], F.lit(", *"), F.lit("="))
    is_text = part[4] != ""
    name = F.concat_ws("_", part[1], F.element_at(properties, "type"), part[3], F.when(is_text, F.lit("info")))
    name = F.lower(_metric_safe(name))
    for pattern, replacement in (renames or {}).items():
        name = F.regexp_replace(name, pattern, replacement)
    labels = F.map_filter(properties, lambda key, _: (key != "type") & (key != ""))
    labels = F.transform_keys(labels, lambda key, _: F.lower(_metric_safe(key)))
    text = F.when(is_text, F.create_map(F.lower(_metric_safe(part[3])), part[4])).otherwise(F.create_map().cast("map<string,string>"))
    return raw.where(F.col("bean").rlike(whole)).select(
        "ts", name.alias("name"), F.map_concat(labels, text).alias("labels"),
        F.when(name.endswith("_total"), F.lit("COUNTER")).otherwise(F.lit("GAUGE")).alias("type"),
        F.when(is_text, F.lit(1.0)).otherwise(F.col("value")).alias("value"),
    )
