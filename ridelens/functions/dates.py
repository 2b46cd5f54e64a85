"""Column expressions for calendar days.

All trip times are ``TIMESTAMP_NTZ`` (local wall-clock time), so taking the
date of a time never shifts it by a session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import HORIZONS

DateLike = "dt.date | str"


def as_date(value) -> dt.date:
    """Parse ``yyyy-MM-dd`` text (or pass a ``date`` through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_label(value) -> str:
    """ISO ``yyyy-MM-dd`` text of a day, zero padded."""
    return as_date(value).isoformat()


def shift(value, days: int) -> dt.date:
    """The calendar day ``days`` after ``value`` (negative for earlier)."""
    return as_date(value) + dt.timedelta(days=days)


def date_range(first, last) -> list[dt.date]:
    """Every day from ``first`` to ``last``, inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def check_horizon(horizon: int) -> int:
    """Reject a horizon the retention stages do not support."""
    if horizon not in HORIZONS:
        raise ValueError(f"horizon must be one of {HORIZONS}, got {horizon!r}")
    return horizon


def calendar_age(first_time: Column, later_time: Column) -> Column:
    """Whole calendar days from the date of ``first_time`` to that of ``later_time``.

    ``23:59:59`` on one day to ``00:00:01`` on the next is one day. Null when
    either time is null.
    """
    return F.datediff(F.to_date(later_time), F.to_date(first_time))


def cohort_day(activity_day: Column, horizon) -> Column:
    """The cohort day a horizon's activity day completes: ``activity_day - horizon``."""
    return F.date_sub(activity_day, horizon)


def iso_label(day: Column) -> Column:
    """``yyyy-MM-dd`` text of a date column."""
    return F.date_format(day, "yyyy-MM-dd")


def clock_micros(time: Column) -> Column:
    """Microseconds on the wall clock since 1970, the same in every session time zone."""
    days = F.datediff(F.to_date(time), F.lit(dt.date(1970, 1, 1))).cast("long")
    minutes = (days * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
