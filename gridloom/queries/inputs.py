"""Read the tables in a data folder and prepare them as job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.filesystem import SharedFolder
from gridloom.functions.names import file_kind
from gridloom.operators.options import DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.scan import (
    Scan,
    report_rejects,
    scan_files,
    scan_folder,
    validate_files,
)
from gridloom.scaling.scratch import scratch_path
from gridloom.schemas import PLAN, TIMESERIES, FactTable
from gridloom.sinks.folder import restore_archive
from gridloom.sources.folder import discover_files
from gridloom.sources.manifest import RESULTS_FOLDER, archived_manifest
from gridloom.sources.tables import read_table, table_path
from gridloom.storage.warehouse import Warehouse

# Run key (duration, scenario) of the baseline that other scenarios are compared with.
BASELINE = ("1y", "base")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_manifest(read_table(spark, data_dir, "result_files"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_lines")


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "result_files"), lines(spark, data_dir)


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operator's ``reply`` for each ``file_name``."""
    replies = read_table(spark, data_dir, "operator_replies")
    return replies.join(read_manifest(spark, data_dir), "file_id").select(
        "file_name", "reply"
    )


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def read_timeseries_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TIMESERIES.name)


def figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAN.name)


def read_staged_tables(
    spark: SparkSession, data_dir: str
) -> dict[FactTable, DataFrame]:
    return {
        TIMESERIES: read_table(spark, data_dir, "staged_series"),
        PLAN: read_table(spark, data_dir, "staged_plans"),
    }


def scan_archive(
    spark: SparkSession, data_dir: str, table: FactTable | None = None
) -> Scan:
    """Scan the archived result files from the lines table, optionally filtered to one kind."""
    files = read_manifest(spark, data_dir)
    return scan_files(
        files.filter(files["kind"] == table.kind) if table else files,
        lines(spark, data_dir),
    )


def validate_archive(spark: SparkSession, data_dir: str) -> Scan:
    return validate_files(read_manifest(spark, data_dir), lines(spark, data_dir))


def create_results_folder(spark: SparkSession) -> tuple[str, str]:
    """Create a root for restoring an archive and an empty results folder inside it; return both paths."""
    root = scratch_path(spark, "archive")
    return root, SharedFolder(spark, f"{root}/{RESULTS_FOLDER}").create()


def restore_results_folder(
    spark: SparkSession, data_dir: str, table: FactTable | None = None
) -> str:
    """Restore archived files to the filesystem, optionally filtered to one kind; return the results folder path."""
    root, folder = create_results_folder(spark)
    files, all_lines = read_archive(spark, data_dir)
    selected_files = (
        files.filter(file_kind(files["file_path"]) == table.kind) if table else files
    )
    restore_archive(selected_files, all_lines, root, add=True)
    return folder


def scan_restored_files(
    spark: SparkSession,
    data_dir: str,
    table: FactTable,
    options: ReadOptions = DEFAULT_OPTIONS,
) -> Scan:
    """Restore and scan the files of one kind, and report any rejected files."""
    folder = restore_results_folder(spark, data_dir, table)
    files = discover_files(spark, folder)
    scan = scan_folder(folder, files.filter(files["kind"] == table.kind), options)
    report_rejects(scan, scratch_path(spark, "rejects"))
    return scan


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, data_dir: str, *tables: FactTable) -> Warehouse:
    """Copy the scenario dimension and the given fact tables to a scratch warehouse."""
    names = ["scenarios", *[table.name for table in tables]]
    paths = {name: table_path(data_dir, name) for name in names}
    return Warehouse.copy_of(spark, scratch_path(spark, "warehouse"), paths)
