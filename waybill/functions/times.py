"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from waybill.functions.columns import ColumnOrName

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def now() -> datetime:
    """Return the current UTC time. Jobs call this once so retried tasks write the same value."""
    return datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Convert microseconds to whole units, rounding down with exact integer arithmetic."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from start to end in microseconds."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from start to end in fractional units."""
    return micros_between(start, end) / to_micros(unit)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration. Unlike interval addition, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor_to_units(unix_micros(timestamp), length)


def period_start(period_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index.cast("bigint") * to_micros(length))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_day(timestamp), "week")


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))
