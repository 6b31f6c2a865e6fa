"""Expressions and aggregates over measured values."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LANE_BITS = 21


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def evaluate_once(*columns: Column) -> Column:
    """Project expensive, aliased ``columns`` so that downstream filters do not recompute them.

    Predicate pushdown copies projected expressions into the filter. Spark cannot push a filter
    below a generator, so the columns are wrapped in a generator that yields a single row.
    """
    return F.inline(F.array(F.struct(*columns)))


def value_aggregates() -> list[Column]:
    """Return aggregates over ``val``: row count, non-null count, and min and max of the finite values."""
    return [
        F.count("*").alias("row_count"),
        F.count("val").alias("val_count"),
        F.min(finite_or_null(F.col("val"))).alias("min_val"),
        F.max(finite_or_null(F.col("val"))).alias("max_val"),
    ]


def series_signature(*hashes: Column) -> Column:
    """Aggregate 64-bit row hashes into an order-independent fingerprint of the group.

    Sums combine map-side, so two series are compared without shuffling their values. Each hash is
    summed in three 21-bit lanes, which keeps 63 of its bits and cannot overflow below four
    trillion rows. Pass hashes with different seeds for a wider fingerprint. Null hashes are skipped.
    """
    lanes = [
        F.shiftrightunsigned(row_hash, lane * _LANE_BITS).bitwiseAND(2**_LANE_BITS - 1)
        for row_hash in hashes
        for lane in range(3)
    ]
    return F.array(*[F.coalesce(F.sum(lane), F.lit(0)) for lane in lanes])


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single expression; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
