"""Deduplicate readings and plan entries for analysis, keeping the most recently loaded row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import floor_div
from gridloom.functions.values import finite_or_null, is_finite
from gridloom.scaling.joins import estimate_fact_tasks, fits_single_task
from gridloom.scaling.windows import BLOCK
from gridloom.schemas import PLAN_ENTRY_KEY, SERIES_KEY

# Label values that the analyses filter on.
POWER = "Power"
OUTPUT = "Output"
PRICE = "Price"
FLOW = "Flow"
GRID = "Grid"
SYSTEM = "System"
CENTRAL = "Central"
INSTALLED_SIZE = "Installed size"
TOTAL_COST = "Total cost"
EMISSIONS = "Emissions"
CAPITAL_COST = "Capital cost"
OPERATING_COST = "Operating cost"
RUNNING_TIME = "Running time"


def get_points(readings: DataFrame, parameter: str | None = None) -> DataFrame:
    """Return the last loaded ``val`` per series and timestamp if it is finite, optionally for one ``parameter``."""
    if parameter is not None:
        readings = readings.filter(F.col("parameter_name") == parameter)
    return get_latest_readings(readings).filter(is_finite(F.col("val")))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last loaded ``val`` per series and timestamp.

    Inputs too large for a single task go through ``repartition_by_week`` first.
    """
    return (
        _deduplicate_readings(readings)
        if fits_single_task(readings)
        else _deduplicate_readings(repartition_by_week(readings), BLOCK).drop(BLOCK)
    )


def repartition_by_week(readings: DataFrame, week: Column | None = None) -> DataFrame:
    """Repartition readings by series and ``week``, which is added as the ``BLOCK`` column.

    ``estimate_fact_tasks`` sets the partition count. Duplicates are rare, so map-side aggregation would
    consume memory without shrinking the shuffle. Any number of operations within a week can follow
    without another shuffle.
    """
    with_block = readings.withColumn(BLOCK, week_block() if week is None else week)
    return with_block.repartition(estimate_fact_tasks(readings), *SERIES_KEY, BLOCK)


def get_points_by_week(readings: DataFrame, week: Column | None = None) -> DataFrame:
    """Return points like ``get_points``, but with the ``BLOCK`` column and partitioning of ``repartition_by_week``."""
    return _deduplicate_readings(repartition_by_week(readings, week), BLOCK).filter(
        is_finite(F.col("val"))
    )


def point_where(condition: Column) -> Column:
    """Aggregate one timestamp's readings to the last loaded ``val`` matching ``condition``, or null if not finite."""
    return finite_or_null(F.max_by("val", F.when(condition, F.col("reading_id"))))


def get_latest_plan_entries(figures: DataFrame, *indicators: str) -> DataFrame:
    """Return the last loaded ``val`` and ``unit`` per plan entry, optionally filtered to ``indicators``."""
    if indicators:
        figures = figures.filter(F.col("indicator_name").isin(*indicators))
    return figures.groupBy(*PLAN_ENTRY_KEY).agg(
        F.max_by("val", "plan_id").alias("val"),
        F.max_by("unit", "plan_id").alias("unit"),
    )


def get_system_figure(figures: DataFrame, indicator: str, output_col: str) -> DataFrame:
    """Return ``scenario_id`` and the system-wide ``indicator`` as ``output_col``, for scenarios that have it."""
    system_figures = figures.filter(
        (F.col("component") == SYSTEM) & (F.col("zone_name") == CENTRAL)
    )
    return get_latest_plan_entries(system_figures, indicator).select(
        "scenario_id", F.col("val").alias(output_col)
    )


def week_block(ts_col: str = "ts", days_later: int = 0) -> Column:
    """Return the week index since the Unix epoch, for partitioning windows that must not hold a whole series."""
    return floor_div(F.unix_date(F.col(ts_col).cast("date")) + days_later, 7)


def _deduplicate_readings(readings: DataFrame, *block_cols: str) -> DataFrame:
    return readings.groupBy(*SERIES_KEY, *block_cols, "ts").agg(
        F.max_by("val", "reading_id").alias("val")
    )
