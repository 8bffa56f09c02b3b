"""Instants and look-back cutoffs.

Time-based jobs take an explicit ``as_of`` instead of the wall clock, so a
report over old data is reproducible.  Cutoffs are computed once on the
driver and enter the plan as timestamp literals, which lets Parquet scans
push the range down and skip row groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOWED_LOOKBACK_HOURS = (1, 3, 6, 12, 24)
RETENTION_HOURS = 24


def to_instant(as_of: str | datetime | None) -> datetime:
    """``as_of`` as an aware UTC datetime; naive values and text are read as UTC."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        text = as_of.strip().replace(" ", "T", 1)
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def end_of_day(instant: datetime) -> datetime:
    """The UTC midnight that closes the day of ``instant`` (``instant`` itself if it is midnight)."""
    instant = to_instant(instant)
    midnight = instant.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight if midnight == instant else midnight + timedelta(days=1)


def cutoff(as_of: str | datetime | None, hours: int) -> datetime:
    """``as_of`` minus ``hours``."""
    return to_instant(as_of) - timedelta(hours=hours)


def ts_lit(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(instant).cast("timestamp")


def within_lookback(ts: Column, as_of, hours: int) -> Column:
    """``ts >= as_of - hours``: boundary included, no upper bound, NULL excluded."""
    return ts >= ts_lit(cutoff(as_of, hours))


def retained(ts: Column, as_of, hours: int = RETENTION_HOURS) -> Column:
    """Rows kept by retention: NULL timestamps, and ``ts >= as_of - hours``."""
    return ts.isNull() | (ts >= ts_lit(cutoff(as_of, hours)))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
