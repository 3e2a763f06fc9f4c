"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_seconds(ts: Column, step: int = 1) -> Column:
    """Return the timestamp as Unix seconds, rounded down to a multiple of ``step``."""
    seconds = unix_seconds(ts)
    return seconds - pmod(seconds, lit(step))


def ceil_seconds(ts: Column, step: int) -> Column:
    """Return the timestamp as Unix seconds, rounded up to a multiple of ``step``."""
    return floor_seconds(timestamp_micros(unix_micros(ts) - 1), step) + step


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(ts: Column) -> Column:
    """Format the timestamp in UTC as ``yyyyMMdd_HHmmss``."""
    return to_csv(struct(ts), {"timestampFormat": "yyyyMMdd_HHmmss", "timeZone": "UTC"})
