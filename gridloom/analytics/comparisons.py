"""Compare series across scenarios to measure deviation from a baseline and find exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import FLOW, PRICE, week_block, get_points_by_week
from gridloom.functions.values import is_finite, series_signature
from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.components import connected_components
from gridloom.scaling.joins import block_lookup_join, lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import BLOCK
from gridloom.schemas import SERIES_KEY, SERIES_LABELS


def series_vs_baseline(readings: DataFrame, baseline_id: int | None) -> DataFrame:
    """Compute difference metrics between each non-baseline series and its baseline at matching timestamps."""
    is_baseline = F.col("scenario_id").eqNullSafe(baseline_id)
    block_keys = [*SERIES_LABELS, BLOCK]
    baseline = get_points_by_week(readings.filter(is_baseline)).select(
        *block_keys, "ts", F.col("val").alias("base_val")
    )
    # Compact into few files so that the size on disk shows whether the baseline can be broadcast.
    baseline = materialize(baseline.hint("rebalance"), "baseline")
    abs_diff = F.abs(F.col("val") - F.col("base_val"))
    non_baseline = readings.filter(~is_baseline)
    key_counts = non_baseline.groupBy(*SERIES_LABELS, week_block().alias(BLOCK)).count()
    return (
        block_lookup_join(
            get_points_by_week(non_baseline),
            baseline,
            block_keys,
            "ts",
            key_counts=key_counts,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("point_count"),
            F.count("base_val").alias("matched_points"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
            F.sqrt(F.avg(abs_diff * abs_diff)).alias("rms_diff"),
        )
    )


def find_shared_series(readings: DataFrame) -> DataFrame:
    """Find series that also appear in another scenario with identical labels, timestamps and values."""
    return _find_duplicate_series(_compute_series_signatures(readings)).select(
        *SERIES_KEY, "first_scenario_id", "scenario_count", "pair_count"
    )


def cluster_scenarios(
    scenarios: DataFrame, readings: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Cluster scenarios that share a non-constant price or flow series, directly or transitively."""
    input_readings = readings.filter(
        F.col("parameter_name").isin(PRICE, FLOW) & is_finite(F.col("val"))
    )
    # Linking each scenario to the first one with the same series connects the group with one edge per member.
    edges = _find_duplicate_series(
        _compute_series_signatures(input_readings).filter("varies")
    ).select("scenario_id", "first_scenario_id")
    roots = connected_components(edges).toDF("scenario_id", "root")
    members = scenarios.join(roots, "scenario_id", "left").select(
        "scenario_id", F.coalesce("root", "scenario_id").alias("family_id")
    )
    cluster_sizes = materialize(members.groupBy("family_id").count(), "families")
    members_with_size = lookup_join(
        members,
        cluster_sizes,
        ["family_id"],
        rows_per_task=rows_per_task,
        key_counts=cluster_sizes,
    )
    return members_with_size.select(
        "scenario_id", "family_id", F.col("count").alias("family_size")
    )


def _compute_series_signatures(readings: DataFrame) -> DataFrame:
    """Compute a 126-bit ``signature`` of the distinct ``(ts, val)`` pairs in each series."""
    hashes = [F.xxhash64(F.lit(seed), "ts", "val") for seed in (1, 2)]
    return (
        readings.select(*SERIES_KEY, "ts", "val")
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            series_signature(*hashes).alias("signature"),
            (F.min("val") < F.max("val")).alias("varies"),
        )
    )


def _find_duplicate_series(signatures: DataFrame) -> DataFrame:
    match_keys = [*SERIES_LABELS, "pair_count", "signature"]
    signatures = materialize(signatures, "contents")
    groups = signatures.groupBy(*match_keys).agg(
        F.min("scenario_id").alias("first_scenario_id"),
        F.count("*").alias("scenario_count"),
    )
    return lookup_join(
        signatures, groups.filter(F.col("scenario_count") > 1), match_keys
    )
