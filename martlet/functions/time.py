"""Zone-free dates and timestamps.

All times in the tables are ``timestamp_ntz`` and a day is a calendar day, so
every bound is built as a ``timestamp_ntz`` or ``date`` literal. Nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "dt.date | str"


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value) -> dt.datetime:
    """A naive ``datetime.datetime`` from a datetime, a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal; Catalyst folds it, so it reaches the Parquet scan."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day) -> Column:
    """Midnight at the start of ``day`` as ``timestamp_ntz``."""
    return ntz(as_date(day))


def next_day_start(day) -> Column:
    """Midnight at the end of ``day`` (the start of the next day)."""
    return ntz(as_date(day) + dt.timedelta(days=1))


def prune_days(df, day_column: str, first=None, last=None):
    """Bound ``day_column`` (a stored partition column) to ``[first, last]`` when the frame has it.

    The day column of a day-clustered table equals the date of its time
    column, so the bound changes no result; it lets Spark skip day folders
    that a bound on the time column alone cannot.
    """
    if day_column not in df.columns:
        return df
    if first is not None:
        df = df.filter(F.col(day_column) >= F.lit(as_date(first)))
    if last is not None:
        df = df.filter(F.col(day_column) <= F.lit(as_date(last)))
    return df


def day_of(ts: Column) -> Column:
    """Calendar day of a ``timestamp_ntz`` column."""
    return F.to_date(ts)


def days_between(start, end) -> int:
    """Number of days from ``start`` to ``end`` inclusive; 0 when ``start > end``."""
    return max((as_date(end) - as_date(start)).days + 1, 0)


def run_timestamp(run_ts=None) -> dt.datetime:
    """The run's timestamp: the given one, or the current UTC time, resolved once per job."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return as_datetime(run_ts)


_EPOCH = "1970-01-01 00:00:00"


def instant(ts: Column) -> Column:
    """A ``timestamp`` whose UTC value is the wall-clock time of a ``timestamp_ntz`` column.

    Event-time features of Structured Streaming (watermarks) need a
    ``timestamp``; this mapping keeps days and windows on the zoneless clock,
    whatever the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(_EPOCH), ts))


def instant_day(ts: Column) -> Column:
    """The calendar day of an :func:`instant` (inverse of the mapping, at day grain)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
