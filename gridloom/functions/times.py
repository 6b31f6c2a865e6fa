"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

All arithmetic uses day-time intervals. Casting to ``timestamp`` would apply the session time
zone and shift simulated times around daylight-saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The origin for the offsets in a result file's Time column.
DEFAULT_START_DATE = "2019-01-01 00:00:00"

# Offsets of this many seconds (about 220 years) or more are invalid.
MAX_OFFSET_SECONDS = 7e9

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "1970-01-01 00:00:00"


def to_micros(ts: Column, origin: str = _EPOCH) -> Column:
    """Return the number of microseconds from ``origin`` to ``ts``."""
    elapsed = ts - F.lit(origin).cast("timestamp_ntz")
    whole_seconds = elapsed.cast("long")
    fraction = elapsed - F.expr("INTERVAL '1' SECOND") * whole_seconds
    return whole_seconds * SECOND + (fraction * SECOND).cast("long")


def from_micros(micros: Column, origin: str = _EPOCH) -> Column:
    """Return the timestamp ``micros`` microseconds after ``origin``."""
    return (
        F.lit(origin).cast("timestamp_ntz")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def is_time_offset(seconds: Column) -> Column:
    """Return whether ``seconds`` is within the valid range for a Time column."""
    return F.abs(seconds) < MAX_OFFSET_SECONDS


def seconds_to_timestamp(
    seconds: Column, start_date: str = DEFAULT_START_DATE
) -> Column:
    """Add an offset to ``start_date``, rounded to the nearest microsecond. Return null for an invalid offset."""
    micros = F.when(is_time_offset(seconds), F.round(seconds * SECOND).cast("long"))
    return from_micros(micros, start_date)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, rounded towards negative infinity. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, rounded towards positive infinity. The divisor must be positive."""
    return -floor_div(-dividend, divisor)


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    return from_micros(floor_div(to_micros(ts), HOUR) * HOUR)
