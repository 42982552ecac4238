"""Alert notifications against hand-worked times, a check-by-check simulation, and a stream that is stopped in between."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.compare import rows_of_spark
from tierscope.functions.time import MICROS_PER_SECOND
from tierscope.sources.tables import read_table
from tierscope.streaming import notifications
from tierscope.streaming.notifications import FIRING, Group, Timing

DAY = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
ALERTS = "alert_id bigint, starts_at timestamp, ends_at timestamp, labels map<string,string>"


def at(seconds: float) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


def land(spark, folder, rows):
    """Alerts made up for the test: id, start and end in seconds, namespace and name."""
    told = [(k, at(a), None if b is None else at(b), {"alertname": name} | ({} if space is None else {"namespace": space})) for k, a, b, space, name in rows]
    spark.createDataFrame(told, ALERTS).write.mode("append").parquet(f"{folder}/alerts.parquet")


def told(found):
    return sorted((r["group_namespace"], (r["sent_at"].astimezone(dt.timezone.utc) - DAY).total_seconds(), r["firing"], r["started"], r["ended"]) for r in found.collect())


HOUR = 3600
LANDED = [
    (1, 0, 100, "web", "Slow"), (2, 20, None, "web", "Down"),  # one burst
    (3, 0, 29, "db", "Blip"),  # over before the first check
    (4, 500, 630, None, "Odd"), (5, 629, 2000, None, "Odd"), (6, 0, None, "web", "Watchdog"),
]
LATER = [(7, 20 * HOUR, 20 * HOUR + 60, "db", "Slow"), (2, 20, 13 * HOUR, "web", "Down")]
#: Worked out by hand: checks of web at 30, 330, ...; 12 hours after 330 s it is repeated at 43,530 s.
FIRST = [("", 530, 1, 1, 0), ("", 830, 1, 1, 1), ("", 2030, 0, 0, 1), ("web", 30, 2, 2, 0), ("web", 330, 1, 0, 1), ("web", 43530, 1, 0, 0)]
SECOND = [("db", 72030, 1, 1, 0), ("db", 72330, 0, 0, 1), ("web", 46830, 0, 0, 1)]


def test_hand_worked_times_also_after_a_restart(spark, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    land(spark, folder, LANDED)
    assert told(notifications.alert_notifications(spark, folder, at(100), work)) == [("web", 30, 2, 2, 0)]
    # Nothing new has landed, but time goes on.
    assert told(notifications.alert_notifications(spark, folder, at(43_600), work)) == FIRST
    land(spark, folder, LATER)
    assert told(notifications.alert_notifications(spark, folder, at(30 * HOUR), work)) == sorted(FIRST + SECOND)
    assert told(notifications.alert_notifications(spark, folder, at(30 * HOUR), work)) == sorted(FIRST + SECOND)


def by_single_checks(alerts, until, timing):
    """Every check of one group, with whole sets of alerts."""
    sent, quiet_since = [], -FIRING
    while opening := [a for _, a, _ in alerts if quiet_since < a <= until]:
        now, last, last_at = min(opening) + timing.wait, set(), None
        while now <= until:
            firing = {k for k, a, b in alerts if a <= now < b}
            if firing != last or (firing and now - last_at >= timing.repeat):
                sent.append((now, len(firing), len(firing - last), len(last - firing)))
                last, last_at = firing, now
            if not firing:
                break
            now += timing.interval
        quiet_since = now
    return sent


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_table_equals_check_by_check_simulation(spark, sf001, folder):
    folder = sf001.replace("sf0.01", folder)
    until = int(dt.datetime(2024, 11, 7, tzinfo=dt.timezone.utc).timestamp()) * MICROS_PER_SECOND
    rows = read_table(spark, folder, "alerts").selectExpr("alert_id", "unix_micros(starts_at) a", "unix_micros(ends_at) b", "coalesce(labels['namespace'], '') space", "labels['alertname'] name").collect()
    groups = {}
    for r in rows:
        if r["name"] not in ("Watchdog", "InfoInhibitor"):
            groups.setdefault(r["space"], []).append((r["alert_id"], r["a"], FIRING if r["b"] is None else r["b"]))
    wanted = [(space, *row) for space, alerts in groups.items() for row in by_single_checks(alerts, until, Timing())]
    found = notifications.alert_notifications(spark, folder).selectExpr("group_namespace", "unix_micros(sent_at)", "firing", "started", "ended")
    assert rows_of_spark(found) == sorted(wanted)


def test_checks_in_parts_equal_one_pass():
    alerts = pd.DataFrame({"alert_id": range(6), "start": [0, 5, 40, 41, 300, 300], "end": [10, 200, 41, 41, FIRING, 310]})
    timing = Timing(3, 7, 50)
    whole = list(Group().notify(alerts, 500, timing))
    parts = Group()
    assert [row for until in range(0, 501, 9) for row in parts.notify(alerts, until, timing)] + list(parts.notify(alerts, 500, timing)) == whole
    assert whole == by_single_checks(list(alerts.itertuples(index=False)), 500, timing)
