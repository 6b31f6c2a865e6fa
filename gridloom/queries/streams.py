"""Streaming queries that replay the data folder in chunks, restarting between chunks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.queries import inputs
from gridloom.reports.runs import stored_figures
from gridloom.reports.stored import table_with_run_key
from gridloom.schemas import PLAN, RUN_KEY, TIMESERIES
from gridloom.sources.folder import file_id
from gridloom.sources.tables import read_table
from gridloom.streaming import monitors, rows
from gridloom.streaming.folder import watch_folder
from gridloom.streaming.replay import replay_archive, replay_tables


def stream_ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each result file once as it arrives, and count the facts stored per kind and run key."""
    (root, folder), warehouse = inputs.create_results_folder(
        spark
    ), inputs.create_empty_warehouse(spark)
    replay_archive(
        *inputs.read_archive(spark, data_dir),
        root,
        partial(watch_folder, folder, warehouse),
    )
    return stored_figures(warehouse)


def stream_newest_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest file for each run regardless of arrival order, and return the retained files."""
    (root, folder), warehouse = inputs.create_results_folder(
        spark
    ), inputs.create_empty_warehouse(spark)
    manifest = inputs.read_manifest(spark, data_dir)
    start_stream = partial(
        watch_folder, folder, warehouse, newest_wins=True, catalog=manifest
    )
    replay_archive(*inputs.read_archive(spark, data_dir), root, start_stream)
    id_mapping = manifest.select(
        file_id(F.col("file_name")).alias("source_id"), "file_id"
    )
    latest_files = stored_figures(warehouse, "source_id").join(id_mapping, "source_id")
    return latest_files.select("kind", *RUN_KEY, "file_id", "row_count", "val_count")


def stream_append_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of long-format rows into an empty fact table exactly once, and return that table."""
    warehouse = inputs.copy_warehouse(spark, data_dir)
    replay_tables(
        _read_staged_series(spark, data_dir),
        partial(rows.append_timeseries, warehouse=warehouse),
    )
    return table_with_run_key(warehouse, TIMESERIES)


def stream_replace_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's current plan from a stream in which later batches replace earlier ones."""
    warehouse = inputs.create_empty_warehouse(spark)
    batches = read_table(spark, data_dir, "load_batches")
    start_stream = partial(rows.replace_plans, batches=batches, warehouse=warehouse)
    replay_tables(_read_staged_plans(spark, data_dir), start_stream)
    return warehouse.keyed_facts(PLAN).select(
        *RUN_KEY, F.col("source_id").alias("batch_id"), *PLAN.columns
    )


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of readings, regardless of how late the duplicates arrive."""
    warehouse = inputs.create_empty_warehouse(spark)
    replay_tables(
        _read_staged_series(spark, data_dir),
        partial(rows.drop_redeliveries, warehouse=warehouse),
    )
    return rows.read_distinct_readings(warehouse)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate a stream of readings into daily metrics per run and signal."""
    warehouse = inputs.create_empty_warehouse(spark)
    replay_tables(
        _read_staged_series(spark, data_dir),
        partial(monitors.track_daily_figures, warehouse=warehouse),
    )
    return monitors.DAILY_METRICS.current(warehouse)


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly ingestion metrics: volume, late rows, rejected rows and values lost in coercion."""
    warehouse = inputs.create_empty_warehouse(spark)
    batches = read_table(spark, data_dir, "load_batches")
    tables = {
        **_read_staged_series(spark, data_dir),
        **_read_staged_plans(spark, data_dir),
    }
    replay_tables(
        tables, partial(monitors.track_intake, batches=batches, warehouse=warehouse)
    )
    return monitors.HOURLY_INTAKE.current(warehouse)


def _read_staged_series(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"series": read_table(spark, data_dir, "staged_series")}


def _read_staged_plans(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"plans": read_table(spark, data_dir, "staged_plans")}
