"""Prune and reshape results supplied as a wide DataFrame instead of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cells import join_fields
from gridloom.operators.headers import TIME
from gridloom.operators.options import DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.scan import Scan, scan_files
from gridloom.scaling.scratch import materialize
from gridloom.schemas import TIMESERIES, FactTable


def scan_frame(
    wide_df: DataFrame,
    duration: str,
    scenario: str,
    table: FactTable = TIMESERIES,
    options: ReadOptions = DEFAULT_OPTIONS,
) -> Scan:
    """Scan a DataFrame as the result file of a single run, so that all file operators apply to it."""
    spark = wide_df.sparkSession
    cells = F.array(
        *[
            F.col(_positional_name(index)).cast("string")
            for index in range(len(wide_df.columns))
        ]
    )
    data_lines = _with_positional_names(wide_df).select(
        F.monotonically_increasing_id() + 1, join_fields(cells, options.sep)
    )
    header = spark.range(1, numPartitions=1).select(
        "id", join_fields(F.lit(wide_df.columns), options.sep)
    )
    lines = (
        header.union(data_lines)
        .toDF("line_no", "line_text")
        .withColumn("file_id", F.lit(0).cast("long"))
    )
    manifest = spark.createDataFrame(
        [(0, "frame", table.kind, duration, scenario)],
        "file_id bigint, file_name string, kind string, duration string, scenario string",
    )
    return scan_files(manifest, materialize(lines, "lines"), options)


def prune_series(
    wide_df: DataFrame, options: ReadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Select ``Time`` and the series retained after pruning, preserving their order and types."""
    scan = scan_frame(wide_df, "", "", TIMESERIES, options)
    fault, series_indices = scan.files.select(
        "fault", scan.surviving_series()["column_no"]
    ).first()
    if fault:
        raise ValueError(f"the frame is no time series: {fault}")
    retained_indices = [wide_df.columns.index(TIME), *series_indices]
    return _with_positional_names(wide_df).select(
        *[
            F.col(_positional_name(index)).alias(wide_df.columns[index])
            for index in retained_indices
        ]
    )


def _with_positional_names(wide_df: DataFrame) -> DataFrame:
    """Rename columns by position, because series names contain dots and may not be unique."""
    return wide_df.toDF(*map(_positional_name, range(len(wide_df.columns))))


def _positional_name(place: int) -> str:
    return f"column_{place}"
