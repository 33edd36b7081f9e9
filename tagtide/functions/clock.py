"""Time arithmetic in microseconds since the Unix epoch.

Results are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def slot(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the index of the epoch-aligned interval containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), interval_micros)


def floor_to_interval(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval."""
    return timestamp_micros(slot(timestamp, interval_micros) * interval_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
