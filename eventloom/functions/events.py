"""Event classification and UTC day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.schemas import APP_ONLY_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def is_app(*cols: str) -> Column:
    """True when any app-only column is set (an empty string counts as set).

    No column records the source of a stored event; app events are the ones
    that carry device_type, platform or event_properties.
    """
    names = cols or APP_ONLY_COLUMNS
    out = F.col(names[0]).isNotNull()
    for c in names[1:]:
        out = out | F.col(c).isNotNull()
    return out


def is_web(*cols: str) -> Column:
    """True when all app-only columns are null."""
    return ~is_app(*cols)


def event_kind(*cols: str) -> Column:
    """'app' or 'web' by the null-based rule of :func:`is_app`."""
    return F.when(is_app(*cols), F.lit("app")).otherwise(F.lit("web"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def day_start(day: Column | str | dt.date) -> Column:
    """Timestamp of 00:00:00 UTC on ``day`` (a date column or a Python date)."""
    if isinstance(day, dt.date):
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def in_day(ts: Column | str, day: Column | str | dt.date, *, strict_start: bool = False) -> Column:
    """``day 00:00 UTC <= ts < next day 00:00 UTC``.

    With ``strict_start`` an event at exactly midnight is excluded, which
    reproduces the legacy extraction filter (both bounds strict).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(day)
    if isinstance(day, dt.date):
        end = day_start(day + dt.timedelta(days=1))
    else:
        end = day_start(F.date_add(F.col(day) if isinstance(day, str) else day, 1))
    lower = ts > start if strict_start else ts >= start
    return lower & (ts < end)
