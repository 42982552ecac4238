"""Notifications about alerts, one group at a time and not more often than people can read them.

An alert that starts while its group is quiet opens the group.  The group waits
a little, so that a burst gives one message, and is then checked at a fixed
interval.  A check notifies if other alerts fire than at the last notification,
or if that was long ago and some still fire; if none fire, the group is quiet again.

Each group is keyed stream state with a timer for its next check.  Timers follow
the clock of ``with_clock``, so a group that hears nothing new is still checked,
and a job that was stopped goes on where it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from tierscope.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from tierscope.operators.observability import NULL_ROUTED
from tierscope.sources.tables import stream_table
from tierscope.streaming.runner import advance_clock, append_to_files, with_clock, work_dirs

#: End of an alert that still fires: in the year 2255, and exact as a double, which pandas makes of numbers beside NULLs.
FIRING = (1 << 53) - 1
#: State key of alerts that earlier checks have seen; all others lie under the day on which they start.
SEEN = -1
COLUMNS = ["alert_id", "start", "end"]


@dataclass(frozen=True)
class Timing:
    """Microseconds from a group's first alert to its first check, between checks, and until an unchanged group is repeated."""

    wait: int = 30 * MICROS_PER_SECOND
    interval: int = 300 * MICROS_PER_SECOND
    repeat: int = 43_200 * MICROS_PER_SECOND


@dataclass
class Group:
    """When a group is checked next (None: quiet), the last notification since it opened, and the time up to which its alerts are told."""

    check: int | None = None
    notified: int | None = None
    told: int = -FIRING

    def notify(self, alerts: pd.DataFrame, until: int, timing: Timing) -> Iterator[tuple[int, int, int, int]]:
        """Hold all checks up to `until`; yield (time, firing, started, ended) of each notification.

        `alerts` are those that start or end after `told`.  Checks between which
        nothing can change are passed over.
        """
        alerts = alerts.sort_values("start")
        starts, end_of = alerts["start"].to_numpy(), np.maximum(alerts["end"], alerts["start"]).to_numpy()
        ends = np.sort(end_of)
        while True:
            if self.check is None:
                at = np.searchsorted(starts, self.told, side="right")
                if at == len(starts) or starts[at] > until:
                    return
                self.check, self.notified = int(starts[at]) + timing.wait, None
            if self.check > until:
                return
            now = self.check
            (first, last), (gone_before, gone) = (np.searchsorted(x, [self.told, now], side="right") for x in (starts, ends))
            firing, over = int(last - gone), int(np.count_nonzero(end_of[first:last] <= now))
            started, ended = int(last - first) - over, int(gone - gone_before) - over
            if started or ended or (firing and self.notified is not None and now - self.notified >= timing.repeat):
                yield now, firing, started, ended
                self.notified = self.told = now
            if not firing:
                self.check, self.told = None, now
                continue
            changes = [int(x[k]) for x, k in ((starts, last), (ends, gone)) if k < len(x)]
            # What lands later can change any check after `until`.
            ahead = min([*changes, self.notified + timing.repeat, until + 1]) - now
            self.check = now + max(-(-ahead // timing.interval), 1) * timing.interval


class Notifier(StatefulProcessor):
    """Keeps the alerts of each group by day, so that a check holds one day's alerts and those that still fire."""

    def __init__(self, timing: Timing) -> None:
        self.timing = timing

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.alerts = handle.getMapState("alerts", "day bigint", "alert_id array<bigint>, start array<bigint>, end array<bigint>")
        self.group = handle.getValueState("group", "check bigint, notified bigint, told bigint")

    def _stored(self, day: int) -> pd.DataFrame:
        values = self.alerts.getValue((day,)) if self.alerts.containsKey((day,)) else ([], [], [])
        return pd.DataFrame(dict(zip(COLUMNS, values, strict=True)), dtype="int64")

    def _store(self, day: int, alerts: pd.DataFrame) -> None:
        if len(alerts):
            self.alerts.updateValue((day,), tuple(alerts[c].tolist() for c in COLUMNS))
        elif self.alerts.containsKey((day,)):
            self.alerts.removeKey((day,))

    def _wake(self, time: int) -> None:
        self.handle.registerTimer(-(-time // 1000))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        clock = timerValues.getCurrentWatermarkInMs() * 1000
        for landed in rows:
            landed = landed[COLUMNS].dropna().astype("int64")
            if not len(landed):
                continue
            seen = self._stored(SEEN)
            again = seen["alert_id"].isin(landed["alert_id"])
            if again.any():
                seen.loc[again, "end"] = seen.loc[again, "alert_id"].map(landed.drop_duplicates("alert_id", keep="last").set_index("alert_id")["end"])
                self._store(SEEN, seen)
            new = landed[~landed["alert_id"].isin(seen["alert_id"])]
            for day, alerts in new.groupby(new["start"] // MICROS_PER_DAY):
                # An alert that lands late can't change what was sent: it starts now.
                alerts = alerts.assign(start=np.maximum(alerts["start"], clock + 1)) if clock > 0 else alerts
                self._store(int(day), pd.concat([self._stored(int(day)), alerts]).drop_duplicates("alert_id", keep="last"))
                self._wake(int(alerts["start"].min()))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs() * 1000
        group = Group(*self.group.get()) if self.group.exists() else Group()
        days = sorted(day for (day,) in self.alerts.keys() if day != SEEN and day * MICROS_PER_DAY <= until)
        alerts, sent = self._stored(SEEN), []
        for day, following in zip([SEEN, *days], [*days, None], strict=True):
            if day != SEEN:
                alerts = pd.concat([alerts, self._stored(day)])
                self.alerts.removeKey((day,))
            sent += group.notify(alerts, until if following is None else min(until, following * MICROS_PER_DAY - 1), self.timing)
            alerts = alerts[np.maximum(alerts["end"], alerts["start"]) > group.told]
        self._store(SEEN, alerts)
        self.group.update((group.check, group.notified, group.told))
        later = [day * MICROS_PER_DAY for (day,) in self.alerts.keys() if day != SEEN] + alerts.loc[alerts["start"] > until, "start"].tolist()
        if group.check is not None or later:
            self._wake(group.check if group.check is not None else min(later))
        if sent:
            yield pd.DataFrame(sent, columns=["sent_at", "firing", "started", "ended"]).assign(group_namespace=key[0])[["group_namespace", "sent_at", "firing", "started", "ended"]]

    def close(self) -> None:
        pass


def notifications_stream(alerts: DataFrame, clock: DataFrame, timing: Timing = Timing(), muted: tuple[str, ...] = NULL_ROUTED) -> DataFrame:
    """Notifications per namespace, for alerts whose name is not in `muted`.

    An alert may land again with its end; until then it fires.  Alerts without
    a namespace are one group.
    """
    heard = alerts.where(~F.coalesce(F.element_at("labels", "alertname").isin(*muted), F.lit(False))).select(
        F.coalesce(F.element_at("labels", "namespace"), F.lit("")).alias("group_namespace"), "alert_id",
        F.unix_micros("starts_at").alias("start"), F.coalesce(F.unix_micros("ends_at"), F.lit(FIRING)).alias("end"),
    )
    sent = with_clock(heard, clock).groupBy("group_namespace").transformWithStateInPandas(
        Notifier(timing), "group_namespace string, sent_at bigint, firing bigint, started bigint, ended bigint", "append", "eventTime"
    )
    return sent.withColumn("sent_at", F.timestamp_micros("sent_at"))


def alert_notifications(spark: SparkSession, folder: str, until: dt.datetime = dt.datetime(2024, 11, 7, tzinfo=dt.timezone.utc), work: str | None = None) -> DataFrame:
    """All notifications up to `until`, by which time every alert up to then should have landed."""
    out, ckpt = work_dirs(spark, "notifications", work)
    clock = advance_clock(spark, f"{out}-clock", until)
    append_to_files(notifications_stream(stream_table(spark, folder, "alerts"), clock), out, ckpt)
    return spark.read.schema("group_namespace string, sent_at timestamp, firing bigint, started bigint, ended bigint").parquet(out)
