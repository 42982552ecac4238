"""Batch jobs over object versions, capacity readings, file contents, logs,
metrics, alerts and landed audit requests: ``job(spark, folder)``."""

from __future__ import annotations

import datetime as dt

from tierscope.operators import audit as A
from tierscope.operators import capacity, chunking, templates
from tierscope.operators import lifecycle as L
from tierscope.operators import objects as B
from tierscope.operators import observability as O
from tierscope.operators import reduction as D
from tierscope.sources.tables import read_table

# Retention is measured back from the end of the landed log period.
RETENTION_AS_OF = "2024-11-07 00:00:00"
# Objects are brought back to their state at this moment, in UTC.
RESTORE_TO = "2024-10-01 00:00:00"


def mirror_plan(spark, folder):
    return L.mirror_plan(read_table(spark, folder, "object_versions"))


def replication_status(spark, folder):
    return L.replication_status(read_table(spark, folder, "object_versions"))


def expire_versions(spark, folder):
    return L.expire_versions(read_table(spark, folder, "object_versions"), "primary", days=1, keep=None)


def version_storage_summary(spark, folder):
    return L.version_storage_summary(read_table(spark, folder, "object_versions"))


def reduction_ratio(spark, folder):
    return D.reduction_ratio(read_table(spark, folder, "capacity_readings"))


def dedup_estimate(spark, folder):
    return D.dedup_estimate(read_table(spark, folder, "file_contents"))


def compression_estimate(spark, folder):
    return D.compression_estimate(read_table(spark, folder, "file_contents"))


def shifted_dedup_estimate(spark, folder):
    return chunking.shifted_dedup_estimate(read_table(spark, folder, "file_contents"))


def fleet_reduction(spark, folder):
    return capacity.fleet_reduction(read_table(spark, folder, "capacity_readings"))


def restore_plan(spark, folder, restore_to=RESTORE_TO):
    return L.restore_plan(read_table(spark, folder, "object_versions"), restore_to)


def log_templates(spark, folder):
    return templates.log_templates(read_table(spark, folder, "log_records"))


def relabel_metrics(spark, folder):
    return O.relabel_metrics(read_table(spark, folder, "metric_samples"))


def filter_metrics(spark, folder):
    return O.filter_metrics(read_table(spark, folder, "metric_samples"))


def counter_rates(spark, folder):
    return O.counter_rates(read_table(spark, folder, "metric_samples"))


def apply_retention(spark, folder):
    return O.apply_retention(read_table(spark, folder, "log_records"), "ts", RETENTION_AS_OF, dt.timedelta(hours=168))


def route_logs(spark, folder):
    return O.route_logs(read_table(spark, folder, "log_records"))


def alert_durations(spark, folder):
    return O.alert_durations(read_table(spark, folder, "alerts"))


def inhibit_alerts(spark, folder):
    return O.inhibit_alerts(read_table(spark, folder, "alerts"))


def group_alerts(spark, folder):
    return O.group_alerts(read_table(spark, folder, "alerts"))


def authorize_events(spark, folder):
    return A.authorize(read_table(spark, folder, "audit_landing"))


def audit_event_table(spark, folder):
    return A.audit_table(A.accepted_objects(read_table(spark, folder, "audit_landing")))


def version_age_report(spark, folder):
    return L.version_age_report(read_table(spark, folder, "object_versions"))


def object_coldness(spark, folder):
    return B.object_coldness(read_table(spark, folder, "bucket_events"))


def replication_delay(spark, folder):
    return B.replication_delay(read_table(spark, folder, "bucket_events"))


def copy_labels(spark, folder):
    return O.copy_labels(read_table(spark, folder, "metric_samples"))


def alert_logs(spark, folder):
    return O.alert_logs(read_table(spark, folder, "alerts"), read_table(spark, folder, "log_records"))
