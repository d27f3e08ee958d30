"""Calendar arithmetic on zone-less timestamps.

Differences count the unit boundaries crossed between two instants, so 10:59 to 11:00 three days
later is 73 hours. Both ends are truncated to the unit before Spark's elapsed-unit difference is
taken. Truncation keeps wall-clock values, so results do not depend on the session time zone for
whole-hour offsets; sessions are expected to run in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(unit: str, ts) -> Column:
    """Wall-clock truncation of a zone-less timestamp, staying zone-less."""
    return F.date_trunc(unit, _col(ts)).cast("timestamp_ntz")


def boundary_diff(unit: str, start, end) -> Column:
    """Number of ``unit`` boundaries (second, minute, hour, day) crossed from start to end."""
    unit = unit.upper()
    if unit == "DAY":
        return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")
    if unit == "YEAR":
        return (F.year(_col(end)) - F.year(_col(start))).cast("long")
    return F.timestamp_diff(unit, truncate(unit, start), truncate(unit, end))


def midnight_days_before(as_of: str, days: int) -> Column:
    """Zone-less timestamp literal of the midnight that starts the day ``days`` before ``as_of``."""
    day = _dt.date.fromisoformat(str(as_of)) - _dt.timedelta(days=days)
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def timestamp_literal(value: str) -> Column:
    """Zone-less timestamp literal; a bare date means its midnight."""
    text = str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def shift_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def age_at_signup(created="created", birthday="birthday") -> Column:
    """Signup year minus birth year: a calendar-year count, NULL when either is missing."""
    return (F.year(_col(created)) - F.year(_col(birthday))).cast("int")


def age_bucket(age, width: int = 5) -> Column:
    """Floor of the age to a multiple of ``width``, rounding toward minus infinity."""
    a = _col(age)
    return (F.floor(a / F.lit(width)) * F.lit(width)).cast("int")
