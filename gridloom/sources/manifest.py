"""The manifest of a results folder: one row per CSV file, with its kind and run key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import file_kind, parse_run_key
from gridloom.functions.reuse import reusable
from gridloom.schemas import IGNORED

# The archive folder that runs write their result files to.
RESULTS_FOLDER = "data"


def classify_files(files: DataFrame) -> DataFrame:
    """Filter to top-level, non-hidden ``*.csv`` files and add ``kind``, ``duration`` and ``scenario``."""
    name = F.col("file_name")
    csv_files = files.filter(
        name.endswith(".csv") & ~name.startswith(".") & ~name.contains("/")
    )
    return csv_files.select("*", *_kind_and_run_key())


def archived_manifest(
    result_files: DataFrame, folder: str = RESULTS_FOLDER
) -> DataFrame:
    """Build the manifest for one ``folder`` of an archive table that lists files by relative path."""
    prefix = f"{folder}/"
    name = F.substr("file_path", F.lit(len(prefix) + 1))
    folder_files = result_files.filter(F.col("file_path").startswith(prefix))
    return classify_files(
        folder_files.select("file_id", name.alias("file_name"), "modified_at")
    )


def filter_result_files(manifest: DataFrame) -> DataFrame:
    """Filter a manifest to its time-series and plan files."""
    return manifest.filter(F.col("kind") != IGNORED)


@reusable
def _kind_and_run_key() -> tuple[Column, ...]:
    name = F.col("file_name")
    return file_kind(name).alias("kind"), *parse_run_key(name)
