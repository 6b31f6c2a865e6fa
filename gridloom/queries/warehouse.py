"""Queries that read, validate and repair the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans import repair
from gridloom.queries import inputs
from gridloom.reports import runs, stored, time_axes
from gridloom.scaling.scratch import scratch_path, write_table
from gridloom.schemas import FACT_TABLES
from gridloom.storage.store import DataFolder


def facts_with_run_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored facts with their run keys as one denormalized table."""
    return stored.facts_with_run_key(DataFolder(spark, data_dir))


def scenario_extract(
    spark: SparkSession, data_dir: str, run_key: tuple[str, str] = inputs.BASELINE
) -> DataFrame:
    """Extract all stored data for one run key, defaulting to the baseline."""
    return stored.scenario_extract(DataFolder(spark, data_dir), *run_key)


def scenario_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fact tables contain data for each scenario."""
    return stored.scenario_load_status(DataFolder(spark, data_dir))


def incomplete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are missing timestamps present elsewhere in their scenario."""
    return time_axes.incomplete_series(inputs.read_timeseries_facts(spark, data_dir))


def time_axis_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series relative to its own sampling interval."""
    return time_axes.time_axis_holes(inputs.read_timeseries_facts(spark, data_dir))


def dedupe_timeseries_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated readings, with conflicting values flagged."""
    deduped = repair.dedupe_readings(inputs.read_timeseries_facts(spark, data_dir))
    return write_table(deduped, scratch_path(spark, "cleaned-readings"))


def merge_duplicate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate run keys in the scenario dimension, and report how many facts were remapped."""
    return repair.merge_duplicate_scenarios(
        inputs.copy_warehouse(spark, data_dir, *FACT_TABLES)
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with a duplicate id, no matching scenario, or a constraint violation."""
    return stored.integrity_violations(DataFolder(spark, data_dir))


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the facts sorted by scenario for faster reads, and return counts from the compacted files."""
    warehouse = inputs.copy_warehouse(spark, data_dir, *FACT_TABLES)
    warehouse.compact()
    return runs.stored_figures(warehouse)
