"""Daily profiles: vectors with one value for each hour of the day."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = range(24)


def hourly_profile(value: str) -> Column:
    """Aggregate rows that have distinct ``hour`` into a profile of ``value``."""
    return F.array(
        *[F.max(F.when(F.col("hour") == hour, F.col(value))) for hour in HOURS]
    )


def distance(left: Column, right: Column) -> Column:
    """The Euclidean distance of two profiles, spelled out so that it compiles to straight code."""
    return F.sqrt(reduce(add, (F.pow(left[hour] - right[hour], 2) for hour in HOURS)))
