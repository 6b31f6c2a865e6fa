"""Queries that fit machine learning models to warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.models import anomalies, conversion, designs, neighbours
from gridloom.models import typical_days as day_clusters
from gridloom.queries.inputs import figures, read_timeseries_facts, scenarios
from gridloom.scaling.scratch import scratch_path


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each power series, find the five nearest neighbours in other scenarios by daily profile."""
    return neighbours.find_similar_profiles(
        neighbours.compute_daily_profiles(read_timeseries_facts(spark, data_dir))
    )


def typical_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily power profiles into eight clusters and write each cluster's typical profile to a table."""
    return day_clusters.typical_days(
        read_timeseries_facts(spark, data_dir), scratch_path(spark, "typical-shapes")
    )


def cost_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scenario's total cost from its installed capacities."""
    return designs.cost_surrogate(figures(spark, data_dir))


def feasibility_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each design's risk of infeasibility from its installed capacities."""
    return designs.feasibility_classifier(figures(spark, data_dir))


def conversion_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of output against power for each unit and scenario."""
    return conversion.fit_conversion_curves(read_timeseries_facts(spark, data_dir))


def suspect_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each scenario, based on its series and plan metrics."""
    return anomalies.suspect_runs(
        scenarios(spark, data_dir),
        read_timeseries_facts(spark, data_dir),
        figures(spark, data_dir),
    )
