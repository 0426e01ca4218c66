"""UTC date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of periods of the given length since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Monday to 7 for Sunday."""
    return weekday(utc_date(timestamp)) + 1


def is_weekend(timestamp: Column | str) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday in UTC."""
    return utc_weekday(timestamp) > 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
