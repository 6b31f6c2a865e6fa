"""Value distributions within a series, across scenarios, and over the whole warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import get_points
from gridloom.functions.values import is_finite
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.quantiles import order_statistics
from gridloom.schemas import SERIES_KEY, SERIES_LABELS

# Limits the rank error of an approximate quantile to 1/10,000 of the group's row count.
_QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give a distinct count with a standard error below 1 percent.
_SKETCH_BITS = 14


def duration_curves(readings: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute each series' duration curve: the value reached or exceeded by 0 to 100 percent of its points."""
    percentiles = range(0, 101, step_pct)
    curves = order_statistics(
        get_points(readings), SERIES_KEY, -F.col("val"), percentiles
    )
    return curves.select(*SERIES_KEY, "group_size", F.posexplode("picks")).select(
        *SERIES_KEY,
        (F.col("pos") * step_pct).alias("share_pct"),
        (0.0 - F.col("col")).alias("val"),
        F.col("group_size").alias("point_count"),
    )


def ensemble_bands(scenarios: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute exact percentile bands per signal and timestamp across all scenarios with the same duration."""
    bands = {"min_val": 0, "p10": 10, "p50": 50, "p90": 90, "max_val": 100}
    group_keys = ["duration", *SERIES_LABELS, "ts"]
    durations = scenarios.select("scenario_id", "duration")
    key_counts = readings.groupBy("scenario_id").count()
    points_with_duration = lookup_join(
        get_points(readings),
        durations,
        ["scenario_id"],
        key_counts=key_counts,
        tasks=estimate_fact_tasks(readings),
    )
    return order_statistics(
        points_with_duration, group_keys, F.col("val"), list(bands.values())
    ).select(
        *group_keys,
        F.col("group_size").alias("scenario_count"),
        *[F.col("picks")[idx].alias(name) for idx, name in enumerate(bands)],
    )


def approx_value_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of all finite readings per component and parameter."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx("val", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        readings.filter(is_finite(F.col("val")))
        .groupBy("component", "parameter_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("val").alias("min_val"),
            *[estimates[idx].alias(name) for idx, name in enumerate(quantiles)],
            F.max("val").alias("max_val"),
        )
    )


def approx_warehouse_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of series, readings and values per component and overall (null component).

    The overall row merges the per-component sketches, so the table is scanned only once.
    """
    val = F.col("val")
    hash_exprs = {
        "series_estimate": F.xxhash64(*SERIES_KEY),
        "reading_estimate": F.xxhash64(*SERIES_KEY, "ts"),
        "value_estimate": F.when(is_finite(val), F.xxhash64(val)),
    }
    component_sketches = readings.groupBy("component").agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in hash_exprs.items()
        ],
    )
    overall_sketches = component_sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name, True).alias(name) for name in hash_exprs],
    )
    sketches = component_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in hash_exprs}
    )
