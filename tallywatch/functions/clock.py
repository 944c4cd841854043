"""Time expressions for ``timestamp_ntz`` columns that hold UTC values.

Built-ins such as ``date_trunc``, ``date_format`` and ``unix_timestamp`` use the session time zone
and shift timestamps around daylight-saving transitions. These helpers are independent of it.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    hour,
    lit,
    minute,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    window,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
BUCKETS_PER_DAY = DAY // BUCKET

# Earlier timestamps come from devices whose clock was never set.
MIN_VALID_EVENT_TIME = datetime(2000, 1, 1)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def time_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Build a date literal that is correct for any year, including before the Gregorian cutover."""
    return lit(value.isoformat()).cast("date")


def has_valid_event_time() -> Column:
    """Return whether an event's ``time`` is at or after ``MIN_VALID_EVENT_TIME``."""
    return col("time") >= time_literal(MIN_VALID_EVENT_TIME)


def ingested_between(after: datetime | None, until: datetime) -> Column:
    """Return whether ``ingested_at`` is in ``(after, until]``, with no lower bound if ``after`` is None."""
    is_ingested = col("ingested_at") <= time_literal(until)
    return (
        is_ingested
        if after is None
        else is_ingested & (col("ingested_at") > time_literal(after))
    )


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


def bucket_start(time_col: Column | str, width: timedelta = BUCKET) -> Column:
    """Return the start of the tumbling window that contains ``time_col``.

    Spark allows one time window per projection and drops rows with a null timestamp.
    """
    return window(time_col, format_duration(width))["start"]


def week_start(time_col: Column | str) -> Column:
    """Return the Monday on or before ``time_col``."""
    return trunc(to_date(time_col), "week")


def bucket_of_day(time_col: Column | str) -> Column:
    """Return the zero-based index of the 15-minute bucket within the day."""
    minutes = hour(time_col) * 60 + minute(time_col)
    return (minutes / (BUCKET // timedelta(minutes=1))).cast("int")


def hour_minute(time_col: Column | str) -> Column:
    """Format ``time_col`` as 24-hour ``HH:MM``."""
    return format_string("%02d:%02d", hour(time_col), minute(time_col))


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return _exact_seconds(start, end).cast("double")


def to_instant(time_col: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware timestamp that watermarks require."""
    return timestamp_seconds(_exact_seconds(time_literal(EPOCH), time_col))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return time_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)
