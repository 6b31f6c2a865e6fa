"""Convert result files to tables and export tables back to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import plan_files, timeseries
from gridloom.operators.options import ALIGNED, DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.scan import report_rejects
from gridloom.queries import inputs
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import scratch_path
from gridloom.schemas import PLAN, PLAN_LABELS, RUN_KEY, TIMESERIES
from gridloom.sinks import csv_export, wide_files
from gridloom.sources.folder import file_id


def timeseries_to_long(
    spark: SparkSession, data_dir: str, options: ReadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Unpivot all wide time-series files into one pruned long table, tagged with each file's run key."""
    return _read_long_rows(spark, data_dir, options).drop("series_name")


def timeseries_to_long_unpruned(
    spark: SparkSession, data_dir: str, start_date: str = "2030-01-01 00:00:00"
) -> DataFrame:
    """Unpivot all series without pruning, computing timestamps as offsets from ``start_date``."""
    options = ReadOptions(
        start_date=start_date, remove_duplicates=False, remove_zeros=False
    )
    return _read_long_rows(spark, data_dir, options).drop("val")


def timeseries_to_long_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned long table, treating series as duplicates only if they match row by row."""
    return _read_long_rows(spark, data_dir, ReadOptions(match=ALIGNED)).drop("raw_val")


def drop_constant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table without constant series (all 0 or all 1), keeping duplicate series."""
    return _read_long_rows(spark, data_dir, ReadOptions(remove_duplicates=False))


def drop_duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long table without duplicate series, keeping all-0 and all-1 series even if identical."""
    return _read_long_rows(spark, data_dir, ReadOptions(remove_zeros=False))


def plan_to_table(
    spark: SparkSession, data_dir: str, sep: str = DEFAULT_OPTIONS.sep
) -> DataFrame:
    """Combine all plan files into one table, listing cells of non-standard columns as ``name=cell``."""
    plans = plan_files.plan_to_table(
        inputs.scan_restored_files(spark, data_dir, PLAN, ReadOptions(sep))
    )
    extras = F.transform(
        "extra_cells", lambda cell: F.concat(cell["name"], F.lit("="), cell["text"])
    )
    return plans.select(
        *PLAN_LABELS,
        "raw_val",
        "val",
        "unit",
        "alias_name",
        F.sort_array(extras).alias("extras"),
        *RUN_KEY,
    )


def export_timeseries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long-format time series as CSV, and return the exported data."""
    path = scratch_path(spark, "timeseries-export")
    csv_export.export_timeseries(inputs.scan_archive(spark, data_dir, TIMESERIES), path)
    return csv_export.read_timeseries_export(spark, path)


def export_plan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all plans as one CSV table, and return its non-empty cells."""
    path = scratch_path(spark, "plan-export")
    csv_export.export_plan(inputs.scan_archive(spark, data_dir, PLAN), path)
    return csv_export.read_plan_export(spark, path)


def prune_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the time-series files without constant and duplicate series; return their lines."""
    scan = inputs.scan_archive(spark, data_dir, TIMESERIES)
    report_rejects(scan, scratch_path(spark, "rejects"))
    _, folder = inputs.create_results_folder(spark)
    wide_files.write_pruned_files(scan, folder)
    id_mapping = scan.files.select(
        file_id(F.col("file_name")).alias("written_id"), "file_id"
    )
    written_lines = wide_files.read_wide_files(spark, folder).withColumnRenamed(
        "file_id", "written_id"
    )
    return lookup_join(written_lines, id_mapping, ["written_id"]).select(
        "file_id", "row_no", "cells"
    )


def warehouse_to_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored time series as one wide file per scenario, and return the files' rows."""
    folder = scratch_path(spark, "wide-files")
    return wide_files.write_scenario_files(
        inputs.read_timeseries_facts(spark, data_dir), folder
    )


def _read_long_rows(
    spark: SparkSession, data_dir: str, options: ReadOptions
) -> DataFrame:
    scan = inputs.scan_restored_files(spark, data_dir, TIMESERIES, options)
    return timeseries.timeseries_to_long(scan).drop("file_id")
