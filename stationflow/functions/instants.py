"""UTC timestamp arithmetic. Uses epoch time, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SLOT = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_DAY = DAY // SLOT


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration``. Adding an interval would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def floor_timestamp(timestamp: Column | str, unit: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(unit)))


def ceil_timestamp(timestamp: Column | str, unit: timedelta) -> Column:
    return floor_timestamp(
        add_duration(timestamp, unit - timedelta(microseconds=1)), unit
    )


def hour_start(timestamp: Column | str) -> Column:
    return floor_timestamp(timestamp, HOUR)


def slot_start(timestamp: Column | str) -> Column:
    return floor_timestamp(timestamp, SLOT)


def hour_bucket(timestamp: Column | str = "observed_at") -> Column:
    """Truncate the timestamp to the hour, aliased to the column name used by hourly tables."""
    return hour_start(timestamp).alias("hour_bucket")


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert to a ``TIMESTAMP_NTZ`` in UTC, for calendar-month arithmetic and formatting."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def day_fraction(timestamp: Column | str) -> Column:
    """Return the fraction of the UTC day elapsed at the timestamp, in [0, 1)."""
    return pmod(unix_micros(timestamp), to_micros(DAY)) / to_micros(DAY)
