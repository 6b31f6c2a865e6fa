"""Comparisons and aggregations of plan figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.analytics.points import (
    CAPITAL_COST,
    INSTALLED_SIZE,
    OPERATING_COST,
    POWER,
    RUNNING_TIME,
    TOTAL_COST,
    get_latest_plan_entries,
    get_points,
    get_system_figure,
)
from gridloom.functions.values import is_finite
from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.joins import lookup_join
from gridloom.schemas import PLAN_ENTRY_KEY, INSTALLATION_KEY, PLAN_LABELS

MAIN_INDICATORS = {
    "installed_size": INSTALLED_SIZE,
    "capital_cost": CAPITAL_COST,
    "operating_cost": OPERATING_COST,
    "running_time": RUNNING_TIME,
}


def find_plan_unit_conflicts(figures: DataFrame) -> DataFrame:
    """List the units of each indicator stored in multiple units, flagging the most common with ``is_usual``."""
    unit_counts = (
        figures.groupBy("component", "indicator_name", "unit")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("scenario_id").alias("scenario_count"),
        )
        .withColumn("indicator", F.struct("component", "indicator_name"))
    )
    priority = F.struct(-F.col("row_count"), F.col("unit").isNull(), "unit")
    conflicts = (
        unit_counts.groupBy("indicator")
        .agg(F.count("*").alias("units"), F.min_by("unit", priority).alias("usual"))
        .filter(F.col("units") > 1)
    )
    return unit_counts.join(conflicts, "indicator").select(
        "component",
        "indicator_name",
        "unit",
        "row_count",
        "scenario_count",
        F.col("unit").eqNullSafe(F.col("usual")).alias("is_usual"),
    )


def compare_plan_to_baseline(
    figures: DataFrame, baseline_id: int | None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Join non-baseline plan entries to the baseline, comparing them where units match and both values are finite."""
    is_baseline = F.col("scenario_id").eqNullSafe(baseline_id)
    # Wrap the labels in a struct to make the join null-safe.
    join_key = F.struct(*PLAN_LABELS).alias("labels")
    baseline = get_latest_plan_entries(figures.filter(is_baseline)).select(
        join_key, F.struct("val", "unit").alias("base")
    )
    val, base_val = F.col("val"), F.col("base.val")
    status = (
        F.when(F.col("base").isNull(), "no_baseline")
        .when(~F.col("unit").eqNullSafe(F.col("base.unit")), "unit_differs")
        .when(is_finite(val) & is_finite(base_val), "compared")
        .otherwise("no_value")
    )
    non_baseline = get_latest_plan_entries(figures.filter(~is_baseline)).select(
        "*", join_key
    )
    key_counts = figures.groupBy(join_key).count()
    return lookup_join(
        non_baseline, baseline, ["labels"], "left", rows_per_task, key_counts
    ).select(
        *PLAN_ENTRY_KEY,
        "val",
        "unit",
        base_val.alias("base_val"),
        status.alias("status"),
        F.when(status == "compared", val - base_val).alias("delta"),
        F.when(status == "compared", F.try_divide(val, base_val)).alias("ratio"),
    )


def pivot_plan_indicators(figures: DataFrame) -> DataFrame:
    """Pivot the main indicators into columns, with one row per installation."""
    indicator = F.col("indicator_name")
    pivot_cols = [
        F.max(F.when(indicator == name, F.col("val"))).alias(column)
        for column, name in MAIN_INDICATORS.items()
    ]
    other_count = F.count_if(~indicator.isin(*MAIN_INDICATORS.values())).alias(
        "other_indicators"
    )
    return (
        get_latest_plan_entries(figures)
        .groupBy(*INSTALLATION_KEY)
        .agg(*pivot_cols, other_count)
    )


def rollup_plan_costs(figures: DataFrame) -> DataFrame:
    """Sum each scenario's capital and operating costs in euros by component, by zone and in total."""
    euros_per_unit = F.when(F.col("unit") == "EUR", 1.0).when(
        F.col("unit") == "kEUR", 1000.0
    )
    costs = get_latest_plan_entries(figures, CAPITAL_COST, OPERATING_COST).filter(
        is_finite(F.col("val")) & euros_per_unit.isNotNull()
    )
    grain = (
        F.when(F.grouping("component") == 0, "component")
        .when(F.grouping("zone_name") == 0, "zone")
        .otherwise("total")
    )
    grouping_sets = [
        ["scenario_id", "component"],
        ["scenario_id", "zone_name"],
        ["scenario_id"],
    ]
    cost_eur = F.sum(F.col("val") * euros_per_unit)
    subtotals = costs.groupingSets(grouping_sets, *INSTALLATION_KEY).agg(
        grain.alias("grain"),
        F.count("*").alias("entry_count"),
        cost_eur.alias("cost_eur"),
    )
    totals = costs.groupBy("scenario_id").agg(cost_eur.alias("total"))
    return subtotals.join(totals, "scenario_id").select(
        "scenario_id",
        "grain",
        F.coalesce("component", "zone_name").alias("member_name"),
        "entry_count",
        "cost_eur",
        F.try_divide("cost_eur", "total").alias("cost_share"),
    )


def find_cheapest_scenarios(
    scenarios: DataFrame, figures: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` solved scenarios with the lowest total cost for each duration."""
    costs = get_system_figure(figures, TOTAL_COST, "total_cost").filter(
        is_finite(F.col("total_cost"))
    )
    cost_window = Window.partitionBy("duration").orderBy("total_cost", "scenario_id")
    # Spark pushes the row_number limit down into each task, ahead of the shuffle.
    cheapest = (
        costs.join(scenarios, "scenario_id")
        .withColumn("rank_no", F.row_number().over(cost_window))
        .filter(F.col("rank_no") <= top_n)
    )
    extra_cost = F.col("total_cost") - F.first("total_cost").over(cost_window)
    return cheapest.select(
        "duration",
        "rank_no",
        "scenario_id",
        "scenario",
        "total_cost",
        extra_cost.alias("extra_cost"),
    )


def compute_capacity_utilisation(readings: DataFrame, figures: DataFrame) -> DataFrame:
    """Compute mean and peak utilisation of each capacity planned in MW, and count the power points exceeding it."""
    val, capacity = F.col("val"), F.col("size_mw")
    capacities = (
        get_latest_plan_entries(figures, INSTALLED_SIZE)
        .filter((F.col("unit") == "MW") & is_finite(val) & (val > 0))
        .select(*INSTALLATION_KEY, val.alias("size_mw"))
    )
    utilisation = (
        lookup_join(
            get_points(readings, POWER),
            capacities,
            INSTALLATION_KEY,
            key_counts=readings.groupBy(*INSTALLATION_KEY).count(),
        )
        .groupBy(*INSTALLATION_KEY)
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(val > capacity).alias("points_over"),
            (F.avg(val) / F.max(capacity)).alias("mean_use"),
            (F.max(val) / F.max(capacity)).alias("peak_use"),
        )
    )
    return capacities.join(utilisation, INSTALLATION_KEY, "left").fillna(
        0, ["point_count", "points_over"]
    )
