"""Analytical queries over the stored plans and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.analytics import (
    comparisons,
    correlation,
    distributions,
    over_time,
    pareto,
    plan_figures,
)
from gridloom.operators.scenarios import find_scenario_id
from gridloom.queries.inputs import BASELINE, figures, read_timeseries_facts, scenarios
from gridloom.scaling.scratch import scratch_path, write_table


def plan_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plan indicators that are stored in more than one unit."""
    return plan_figures.find_plan_unit_conflicts(figures(spark, data_dir))


def plan_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's plan metrics with the baseline."""
    baseline_id = find_scenario_id(scenarios(spark, data_dir), *BASELINE)
    return plan_figures.compare_plan_to_baseline(figures(spark, data_dir), baseline_id)


def plan_indicator_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main plan indicators into columns, with one row per installation."""
    return plan_figures.pivot_plan_indicators(figures(spark, data_dir))


def plan_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each scenario's costs by component and by zone, with totals and shares."""
    return plan_figures.rollup_plan_costs(figures(spark, data_dir))


def cheapest_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest solved scenarios of each duration."""
    return plan_figures.find_cheapest_scenarios(
        scenarios(spark, data_dir), figures(spark, data_dir)
    )


def pareto_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each duration's scenarios into successive Pareto fronts by cost and emissions."""
    return pareto.compute_pareto_layers(
        scenarios(spark, data_dir), figures(spark, data_dir)
    )


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilisation of each installed capacity and whether it is ever exceeded."""
    return plan_figures.compute_capacity_utilisation(
        read_timeseries_facts(spark, data_dir), figures(spark, data_dir)
    )


def series_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily, monthly and overall aggregates for each series."""
    summary = over_time.series_calendar_rollup(read_timeseries_facts(spark, data_dir))
    return write_table(summary, scratch_path(spark, "calendar-rollup"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a common hourly grid, regardless of sampling interval, jitter or gaps."""
    return over_time.hourly_resample(read_timeseries_facts(spark, data_dir))


def energy_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy of each power series and its cost at the zone's point-in-time price."""
    return over_time.compute_energy_and_cost(read_timeseries_facts(spark, data_dir))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's trailing 24-hour mean and peak, and its ramp rate."""
    return over_time.rolling_day_stats(read_timeseries_facts(spark, data_dir))


def operating_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unit's continuous operating periods."""
    return over_time.find_operating_periods(read_timeseries_facts(spark, data_dir))


def duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value that each series reaches or exceeds in a given fraction of its readings."""
    return distributions.duration_curves(read_timeseries_facts(spark, data_dir))


def ensemble_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's spread across scenarios, per duration and timestamp."""
    return distributions.ensemble_bands(
        scenarios(spark, data_dir), read_timeseries_facts(spark, data_dir)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles for each signal type, for use as plausibility ranges."""
    return distributions.approx_value_quantiles(read_timeseries_facts(spark, data_dir))


def approx_warehouse_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of series, readings and values to measure warehouse size and redundancy."""
    return distributions.approx_warehouse_cardinality(
        read_timeseries_facts(spark, data_dir)
    )


def series_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each scenario's series from the same signal in the baseline."""
    baseline_id = find_scenario_id(scenarios(spark, data_dir), *BASELINE)
    return comparisons.series_vs_baseline(
        read_timeseries_facts(spark, data_dir), baseline_id
    )


def shared_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are identical across multiple scenarios."""
    return comparisons.find_shared_series(read_timeseries_facts(spark, data_dir))


def scenario_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scenarios that share input series, directly or transitively."""
    return comparisons.cluster_scenarios(
        scenarios(spark, data_dir), read_timeseries_facts(spark, data_dir)
    )


def correlated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of series within a zone, which exact deduplication misses."""
    return correlation.correlated_series(read_timeseries_facts(spark, data_dir))
