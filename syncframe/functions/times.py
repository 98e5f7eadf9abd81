"""Exact timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    return lit(in_utc(moment))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(moment: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Interval arithmetic would be affected by DST."""
    return timestamp_micros(unix_micros(moment) + to_micros(duration))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity without casting to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of units between `start` and `end`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(unit))


def period_number(moment: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return floor_div(unix_micros(moment), to_micros(duration))


def truncate_to_utc_hour(moment: Column | str) -> Column:
    return timestamp_micros(period_number(moment, HOUR) * to_micros(HOUR))


def to_utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(period_number(moment, DAY).cast("int"))
