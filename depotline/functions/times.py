"""Time handling: wall-clock source times and look-back windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.functions.text import col_of

# The day the scheduled jobs treat as "today" unless told otherwise.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
# Backfill range of the full marts: rows created on or after this date.
DEFAULT_CUTOFF = dt.date(2023, 3, 1)


def as_date(value: str | dt.date | None, default: dt.date | None) -> dt.date | None:
    if value is None:
        return default
    if isinstance(value, dt.date):
        return value
    if str(value).lower() == "none":
        return None
    return dt.date.fromisoformat(str(value))


def utc_instant(c: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` read as a UTC instant (session time zone is UTC)."""
    return col_of(c).cast("timestamp")


def window_start(as_of: dt.date, days: int = 1) -> dt.datetime:
    """Start of the look-back window: midnight UTC ``days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day)


def synced_since(as_of: dt.date, column: str = "_fivetran_synced", days: int = 1) -> Column:
    """Rows replicated since the start of the day ``days`` before ``as_of``; no upper bound.

    Written as a comparison on the instant so that the filter reaches the Parquet scan.
    """
    start = window_start(as_of, days)
    return F.col(column) >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def synced_before(as_of: dt.date, column: str = "_fivetran_synced", days: int = 1) -> Column:
    """The complement of ``synced_since`` for a non-NULL sync time."""
    start = window_start(as_of, days)
    return F.col(column) < F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def synced_from(mark: str | None, column: str = "_fivetran_synced") -> Column:
    """Rows replicated at or after ``mark``, a UTC time as text; every row when it is None."""
    return F.lit(True) if mark is None else F.col(column) >= F.lit(mark).cast("timestamp")


def created_since(cutoff: dt.date | None, column: str = "created_at") -> Column:
    """Rows created on or after ``cutoff`` (inclusive); every row when ``cutoff`` is None."""
    if cutoff is None:
        return F.lit(True)
    return F.col(column) >= F.lit(cutoff.isoformat() + " 00:00:00").cast("timestamp_ntz")


def month_of(c: Column | str) -> Column:
    """Partition value ``yyyy-MM`` of a date or timestamp (UTC)."""
    return F.date_format(col_of(c), "yyyy-MM")
