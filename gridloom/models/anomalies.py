"""Anomaly detection for runs, based on peer group baselines.

Every series and plan figure yields a few *measures*. A measure's peer group is the same measure for the
same component type across all runs. The group's normal range is its 10th to 90th percentile, which is
robust to a small share of faulty runs. Only some figures scale with installed size, so each is also
normalized by size and scored in whichever form varies less within its peer group.

A measure with too few peers falls back to a peer group pooled across all component types. If that is
also too small, the measure is left unscored and counted in ``unjudged``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import (
    CENTRAL,
    INSTALLED_SIZE,
    SYSTEM,
    get_latest_plan_entries,
    get_latest_readings,
)
from gridloom.functions.values import finite_or_null, is_finite
from gridloom.operators.stacking import union_by_name
from gridloom.scaling.joins import lookup_join, estimate_task_count
from gridloom.scaling.scratch import materialize
from gridloom.schemas import INSTALLATION_KEY, RUN_KEY, SERIES_KEY

# Minimum peer group size for a meaningful baseline.
MIN_PEERS = 10

# Joined to both peer groups and their baselines, a measure expands to over 100 times its stored size.
_MEASURE_BYTES_PER_TASK = 1024 * 1024

_PEAK = "peak"
_MEASURE_KEYS = ["scenario_id", "component", "zone_name", "subject", "measure"]


def suspect_runs(
    scenarios: DataFrame,
    readings: DataFrame,
    figures: DataFrame,
    threshold: float = 4.0,
) -> DataFrame:
    """Return each scenario's maximum ``score``, count of ``findings`` above ``threshold`` and top finding's ``reason``.

    A score is a measure's distance from its normal range, in multiples of the range width. It is infinite
    for a non-finite value or one outside a zero-width range. ``checks`` counts the scored measures and
    ``unjudged`` the unscored ones. ``is_suspect`` is false only if there are measures and all were scored
    as normal; it is null if there are no findings but measures are missing or unscored.
    """
    is_anomalous = F.col("score") > threshold
    reason = F.format_string(
        "%s of %s_%s.%s%s is %.4g; normal is %.4g to %.4g",
        "measure",
        "component",
        "zone_name",
        "subject",
        F.when(F.col("per_size"), " per installed size").otherwise(""),
        "value",
        "low",
        "high",
    )
    score_summary = (
        score_measures(readings, figures)
        .groupBy("scenario_id")
        .agg(
            F.count("score").alias("checks"),
            F.count_if(F.col("score").isNull()).alias("unjudged"),
            F.count_if(is_anomalous).alias("findings"),
            F.max(
                F.struct("score", F.when(is_anomalous, reason).alias("reason"))
            ).alias("worst"),
        )
    )
    is_fully_scored = (F.col("checks") > 0) & (F.col("unjudged") == 0)
    return (
        scenarios.join(score_summary, "scenario_id", "left")
        .select("scenario_id", *RUN_KEY, "checks", "unjudged", "findings", "worst.*")
        .fillna(0, ["checks", "unjudged", "findings"])
        .withColumn(
            "is_suspect",
            F.when(F.col("findings") > 0, True).when(is_fully_scored, False),
        )
    )


def score_measures(readings: DataFrame, figures: DataFrame) -> DataFrame:
    """Return each measure's ``value``, peer range (``low``, ``high``) and anomaly ``score``, null if unscored."""
    measures = materialize(
        _build_raw_and_scaled_measures(readings, figures), "measures"
    )
    deciles = F.percentile_approx(finite_or_null(F.col("value")), [0.1, 0.9])
    baselines = (
        _with_peer_groups(measures)
        .groupBy("peers")
        .agg(
            F.count(finite_or_null(F.col("value"))).alias("peer_count"),
            deciles[0].alias("low"),
            deciles[1].alias("high"),
        )
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    magnitude = F.greatest(F.abs(low), F.abs(high))
    width = high - low + 0.05 * magnitude + F.col("tolerance")
    # Ignore low peaks: an underutilized unit indicates a poor design, not faulty results.
    shortfall = F.when(F.col("measure") != _PEAK, low - value)
    deviation = F.greatest(shortfall, value - high, F.lit(0.0))
    too_few_peers = F.col("peer_count") < MIN_PEERS
    score = (
        F.when(~is_finite(value), math.inf)
        .when(too_few_peers, None)
        .when(deviation == 0, 0.0)
        .otherwise(F.coalesce(F.try_divide(deviation, width), F.lit(math.inf)))
    )
    relative_spread = F.coalesce(F.try_divide(high - low, magnitude), F.lit(0.0))
    scored = F.struct("per_size", "value", "low", "high", score.alias("score"))
    baselines = materialize(baselines, "norms")
    num_partitions = estimate_task_count(measures, _MEASURE_BYTES_PER_TASK)
    peer_counts = baselines.select("peers", F.col("peer_count").alias("count"))
    repartitioned = _with_peer_groups(
        measures.repartition(num_partitions, *INSTALLATION_KEY)
    )
    return (
        lookup_join(
            repartitioned,
            baselines,
            ["peers"],
            key_counts=peer_counts,
            tasks=num_partitions,
        )
        .repartition(num_partitions, *INSTALLATION_KEY)
        .groupBy(*_MEASURE_KEYS)
        .agg(
            F.min_by(
                scored, F.struct(too_few_peers, "any_unit", relative_spread, "per_size")
            ).alias("judged")
        )
        .select(*_MEASURE_KEYS, "judged.*")
    )


def _with_peer_groups(measures: DataFrame) -> DataFrame:
    """Emit each measure twice: with a ``peers`` key for its own component type, and one pooled across all types."""
    component = F.when(~F.col("any_unit"), F.col("component")).alias("component")
    peer_key = F.struct("any_unit", component, "subject", "unit", "measure", "per_size")
    return measures.withColumn("any_unit", F.explode(F.lit([False, True]))).withColumn(
        "peers", peer_key
    )


def _build_raw_and_scaled_measures(
    readings: DataFrame, figures: DataFrame
) -> DataFrame:
    plan_measures = (
        get_latest_plan_entries(figures)
        .filter(F.col("indicator_name") != INSTALLED_SIZE)
        .select(
            *INSTALLATION_KEY,
            F.col("indicator_name").alias("subject"),
            "unit",
            F.inline(F.array(_measure_struct("value", F.col("val")))),
        )
    )
    measures = union_by_name(
        [_compute_series_measures(readings), plan_measures]
    ).filter(F.col("value").isNotNull())
    can_scale = F.col("size").isNotNull() & (F.col("tolerance") == 0)
    return (
        measures.join(_sizes(figures), INSTALLATION_KEY, "left")
        .withColumn(
            "per_size", F.explode(F.array_distinct(F.array(F.lit(False), can_scale)))
        )
        .select(
            *_MEASURE_KEYS,
            "unit",
            "per_size",
            "tolerance",
            (
                F.col("value") / F.when(F.col("per_size"), F.col("size")).otherwise(1)
            ).alias("value"),
        )
    )


def _compute_series_measures(readings: DataFrame) -> DataFrame:
    val = F.col("val")
    series_stats = (
        get_latest_readings(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("times"),
            F.count(val).alias("values"),
            F.count_if(val < 0).alias("negatives"),
            F.max(F.abs(val)).alias("peak"),
        )
    )
    max_lengths = series_stats.groupBy("scenario_id").agg(
        F.max("times").alias("longest")
    )
    series_length = F.col("times")
    measures = F.array(
        _measure_struct(_PEAK, F.col("peak")),
        _measure_struct(
            "share of empty values", 1 - F.col("values") / series_length, tolerance=0.1
        ),
        _measure_struct(
            "share of negative values",
            F.col("negatives") / series_length,
            tolerance=0.1,
        ),
        _measure_struct(
            "share of the run's times", series_length / F.col("longest"), tolerance=0.05
        ),
    )
    return series_stats.join(max_lengths, "scenario_id").select(
        *INSTALLATION_KEY, F.col("parameter_name").alias("subject"), F.inline(measures)
    )


def _measure_struct(name: str, value: Column, tolerance: float = 0.0) -> Column:
    """Build a measure struct. Ratios set a ``tolerance`` as their peers are often identical; it also disables scaling."""
    return F.struct(
        F.lit(name).alias("measure"),
        value.alias("value"),
        F.lit(tolerance).alias("tolerance"),
    )


def _sizes(figures: DataFrame) -> DataFrame:
    """Return each installation's size, using the installation count as the size of the whole system."""
    installed_sizes = (
        get_latest_plan_entries(figures, INSTALLED_SIZE)
        .filter(
            is_finite(F.col("val"))
            & (F.col("val") > 0)
            & (F.col("component") != SYSTEM)
        )
        .select(*INSTALLATION_KEY, F.col("val").alias("size"))
    )
    system_sizes = installed_sizes.groupBy(
        "scenario_id",
        F.lit(SYSTEM).alias("component"),
        F.lit(CENTRAL).alias("zone_name"),
    ).agg(F.count("*").cast("double").alias("size"))
    return installed_sizes.unionByName(system_sizes)
