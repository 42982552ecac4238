"""Operators that order events in pieces return the same for every piece size."""

from __future__ import annotations

from tests.compare import assert_same, duck
from tierscope.operators.observability import alert_logs
from tierscope.operators.objects import replication_delay
from tierscope.plans import event_sql as S
from tierscope.sources.tables import read_table


def test_small_pieces_give_the_same_delays(spark, sf001):
    assert_same(replication_delay(read_table(spark, sf001, "bucket_events"), piece=7), duck(sf001), S.REPLICATION_DELAY_SQL)


def test_long_pieces_give_the_same_alert_logs(spark, sf001):
    alerts, logs = read_table(spark, sf001, "alerts"), read_table(spark, sf001, "log_records")
    assert_same(alert_logs(alerts, logs, piece_seconds=30 * 86_400), duck(sf001), S.ALERT_LOGS_SQL)
