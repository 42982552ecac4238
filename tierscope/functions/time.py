"""Time arithmetic that does not depend on the session time zone.

Inventory times are wall-clock ``timestamp_ntz`` values; stream and request
times are UTC instants.  Every helper here works on whole microseconds so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The listing's reference date: reports are computed "as of" this wall-clock time.
DEFAULT_AS_OF = "2024-11-07 00:00:00"


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of))


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; casting text to NTZ ignores the session zone."""
    text = parse_as_of(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def utc_literal(value: str | dt.datetime) -> Column:
    """A UTC instant literal built from epoch microseconds (zone independent)."""
    moment = parse_as_of(value).replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward minus infinity, exact for bigint input."""
    d = F.lit(denominator)
    return ((numerator - F.pmod(numerator, d)) / d).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds between two wall-clock times, as if every day had 24 hours.

    Subtraction of ``timestamp_ntz`` values knows no time zone; its fields all
    carry the sign of the whole.
    """
    apart = end - start
    days, hours, minutes = (F.extract(F.lit(unit), apart).cast("bigint") for unit in ("DAY", "HOUR", "MINUTE"))
    seconds = F.extract(F.lit("SECOND"), apart)
    return ((days * 24 + hours) * 60 + minutes) * (60 * MICROS_PER_SECOND) + (seconds * MICROS_PER_SECOND).cast("bigint")


def days_since(time_col: Column, as_of: str | dt.datetime) -> Column:
    """Whole days elapsed from ``time_col`` to ``as_of``, floored.

    Twelve hours before ``as_of`` is day 0, one second after it is day -1.
    """
    return floor_div(micros_between(time_col, ntz_literal(as_of)), MICROS_PER_DAY)


def days_between(start: Column, end: Column) -> Column:
    """Floored whole days from ``start`` to ``end`` (NULL if either is NULL)."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds between two instants with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def floor_instant(ts: Column, seconds: int) -> Column:
    """Floor a UTC instant to a multiple of ``seconds`` since the epoch.

    Unlike ``date_trunc`` this ignores the session time zone, so hour and day
    buckets are UTC hours and days everywhere.
    """
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), step) * F.lit(step))


def age_cutoff(as_of: str | dt.datetime, days: int) -> Column:
    """The latest access time whose floored age exceeds ``days``.

    ``days_since(t) > d`` holds exactly when ``t <= as_of - (d + 1) days``.  Tier
    filters are written against this literal so they reach the Parquet scan as
    plain comparisons on the stored column.
    """
    return ntz_literal(parse_as_of(as_of) - dt.timedelta(days=days + 1))
