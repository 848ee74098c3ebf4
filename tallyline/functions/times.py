"""Arithmetic on ``timestamp_ntz`` columns that hold UTC values.

``date_trunc``, ``timestampdiff`` and the ``unix_*`` functions convert these values using the session
time zone, which shifts them around DST transitions. These helpers use interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_sub,
    expr,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    weekday,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Time buckets are indexed from the minimum timestamp, so offsets are non-negative and division rounds down.
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr(f"INTERVAL {count} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the sequential index of the fixed-width time bucket containing ``timestamp``."""
    return call_function(
        "div", timestamp - expr(_MIN_TIMESTAMP), seconds(bucket_seconds)
    )


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return expr(_MIN_TIMESTAMP) + seconds(bucket_seconds) * bucket_index


def timestamp_at_offset(day: Column, offset: Column, unit_seconds: int) -> Column:
    """Return the timestamp ``offset * unit_seconds`` seconds after the start of ``day``."""
    return day.cast("timestamp_ntz") + seconds(unit_seconds) * offset


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))


def to_local_time(timestamp: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return (
        timestamp
        if time_zone == "UTC"
        else convert_timezone(lit("UTC"), lit(time_zone), timestamp)
    )


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    return from_epoch_micros(unix_micros(instant))
