"""Scan any number of result files together for headers, faults, column types and pruning status."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.functions.cells import cell_text
from gridloom.functions.names import split_series_name
from gridloom.functions.reuse import reusable
from gridloom.operators.faults import file_verdict
from gridloom.operators.headers import TIME, find_headers, name_columns, split_records
from gridloom.operators.line_breaks import merge_multiline_records
from gridloom.operators.options import DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.pruning import (
    classify_columns,
    component_groups,
    profile_columns,
    build_pruning_report,
    is_retained,
)
from gridloom.scaling.joins import repartition_if_small, estimate_task_count
from gridloom.scaling.scratch import materialize, write_table
from gridloom.schemas import PLAN, RUN_KEY, TIMESERIES, FactTable
from gridloom.sources.folder import line_bucket, read_lines
from gridloom.sources.manifest import filter_result_files

log = logging.getLogger(__name__)

# Exploding a header into one row per column takes about 100 times its stored size.
_HEADER_BYTES_PER_TASK = 1024 * 1024

# Per-column metadata recorded by a scan, derived from the header and from the cells respectively.
_HEADER_FIELDS = ("column_no", "name", "is_series", "group_key", "group_size")
_PROFILE_FIELDS = (
    "type_class",
    "gap_count",
    "text_count",
    "min_val",
    "max_val",
    "signature",
    "status",
    "original",
)


@dataclass(frozen=True)
class Scan:
    """Metadata for a set of result files, together with their raw lines.

    ``files`` has one row per time-series or plan file: its manifest columns, ``data_lines``,
    ``fault`` (null if valid), ``bad_lines``, ``filler`` (its unnamed placeholder columns), and
    ``columns``, which describes all other columns from left to right.
    """

    files: DataFrame
    lines: DataFrame
    options: ReadOptions

    def only(self, condition: Column) -> Scan:
        """Return a scan filtered to the files that match ``condition``."""
        return replace(self, files=self.files.filter(condition))

    def sound(self, table: FactTable | None = None) -> DataFrame:
        """Return the valid files, optionally restricted to those for ``table``."""
        valid_files = self.files.filter(F.col("fault").isNull())
        return (
            valid_files
            if table is None
            else valid_files.filter(F.col("kind") == table.kind)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected files. They produce no rows, even if some of their lines are valid."""
        rejected_files = self.files.filter(F.col("fault").isNotNull())
        return rejected_files.select(
            "file_id", "file_name", "kind", "fault", "data_lines", "bad_lines"
        )

    def series(self) -> DataFrame:
        """Return one row per series in the valid time-series files, before pruning."""
        columns = self.sound(TIMESERIES).select(
            "file_id", *RUN_KEY, "data_lines", F.inline("columns")
        )
        return columns.filter("is_series").withColumnRenamed("name", "series_name")

    def surviving_series(self) -> Column:
        """Filter a file's ``columns`` array to the series retained after pruning."""
        return surviving_series(self.options)

    def records(self, table: FactTable, *file_columns: Column | str) -> DataFrame:
        """Return the split data lines of the valid files for ``table``, with ``file_columns`` attached."""
        lines = self.lines
        if "kind" in lines.columns:
            lines = lines.filter(F.col("kind") == table.kind)
        files = self.sound(table).select(
            "file_id", "header_no", "data_lines", *file_columns
        )
        return split_records(lines, files, self.options.sep)

    def has_rows(self, table: FactTable) -> bool:
        """Return whether the files for ``table`` produce any rows."""
        return (
            not self.only(F.col("kind") == table.kind)
            .outcomes()
            .filter("rows_out > 0")
            .isEmpty()
        )

    def outcomes(self) -> DataFrame:
        """Return each file's fault and output row count (``rows_out``) without rereading its lines."""
        rows_per_line = F.when(F.col("kind") == PLAN.kind, 1).otherwise(
            F.size(self.surviving_series())
        )
        rows_out = F.when(
            F.col("fault").isNull(), F.col("data_lines") * rows_per_line
        ).otherwise(0)
        return self.files.withColumn("rows_out", rows_out).drop(
            "header_no", "line_count", "columns", "filler"
        )


@reusable
def surviving_series(options: ReadOptions) -> Column:
    """Filter a file's ``columns`` array to the series retained after pruning with ``options``."""
    return F.filter(
        "columns",
        lambda column: column["is_series"] & is_retained(column["status"], options),
    )


@reusable
def column_named(name: Column | str) -> Column:
    """Return the element of a file's ``columns`` array with this name, or null."""
    return F.get(F.filter("columns", lambda column: column["name"] == name), 0)


@reusable
def cell_at(column_no: Column | str) -> Column:
    """Return a record's cell at ``column_no``; null for a missing value, short line or absent column."""
    return cell_text(F.get("fields", column_no))


def scan_folder(
    folder: str, manifest: DataFrame, options: ReadOptions = DEFAULT_OPTIONS
) -> Scan:
    """Scan the files in ``folder`` that are listed in ``manifest``.

    The reader has already partitioned the lines across all cores, so no repartition is needed.
    """
    return _scan_cells(
        *_read_headers(manifest, read_lines(folder, manifest), options), options
    )


def scan_files(
    manifest: DataFrame, lines: DataFrame, options: ReadOptions = DEFAULT_OPTIONS
) -> Scan:
    """Scan the manifest's result files: read their headers, then profile all cells.

    Cell hashing and duplicate detection run only if ``options.remove_duplicates`` is set.
    """
    headers, lines = _read_headers(manifest, lines, options)
    return _scan_cells(headers, _repartition_lines(lines), options)


def validate_files(
    manifest: DataFrame, lines: DataFrame, options: ReadOptions = DEFAULT_OPTIONS
) -> Scan:
    """Run a cheaper scan for faults and column names. Parses only Time; skips type inference and pruning."""
    headers, lines = _read_headers(manifest, lines, options)
    lines = _repartition_lines(lines)
    validation_cells = [
        F.struct(F.col(index_column).alias("place"), F.get("fields", index_column))
        for index_column in ("time_no", "width")
    ]
    columns = _profiled_columns(
        headers, lines, F.inline(F.array(*validation_cells)), options
    )
    return Scan(
        _aggregate_per_file(headers, columns, _HEADER_FIELDS, ()), lines, options
    )


def report_rejects(scan: Scan, path: str) -> DataFrame:
    """Write the rejected files and their faults to ``path``, and log a warning if there are any."""
    observation = Observation()
    rejects = write_table(
        scan.rejects().observe(observation, F.count("*").alias("files")), path
    )
    if reject_count := observation.get["files"]:
        log.warning(
            "%d result file(s) rejected; names and faults are in %s", reject_count, path
        )
    return rejects


def _read_headers(
    manifest: DataFrame, lines: DataFrame, options: ReadOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and the lines, with multiline records merged if enabled."""
    if options.multi_line:
        lines = merge_multiline_records(lines)
    headers = materialize(
        find_headers(filter_result_files(manifest), lines, options.sep), "headers"
    )
    return headers, lines


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition small inputs to parallelize the expensive cell-level passes."""
    return repartition_if_small(lines, "file_id", line_bucket())


def _scan_cells(headers: DataFrame, lines: DataFrame, options: ReadOptions) -> Scan:
    all_cells = F.posexplode(F.slice("fields", 1, F.col("width") + 1))
    columns = classify_columns(_profiled_columns(headers, lines, all_cells, options))
    columns = build_pruning_report(columns, options.remove_duplicates)
    return Scan(
        _aggregate_per_file(
            headers, columns, _HEADER_FIELDS + _PROFILE_FIELDS, ("filled",)
        ),
        lines,
        options,
    )


def _profiled_columns(
    headers: DataFrame, lines: DataFrame, cells: Column, options: ReadOptions
) -> DataFrame:
    """Return every file's columns plus one overflow column, each with the profile of its ``cells``."""
    layouts = headers.select(
        "file_id",
        "header_no",
        "data_lines",
        (F.col("kind") == TIMESERIES.kind).alias("has_series"),
        F.size("header").alias("width"),
        (F.array_position("header", TIME) - 1).cast("int").alias("time_no"),
    )
    cell_texts = (
        split_records(lines, layouts, options.sep)
        .select("file_id", "line_no", "has_series", cells.alias("column_no", "field"))
        .filter(F.col("field").isNotNull())
        .withColumn("text", cell_text(F.col("field")))
    )
    profiles = profile_columns(
        cell_texts,
        options.match,
        F.lit(options.remove_duplicates) & F.col("has_series"),
    )
    header_with_overflow = F.concat("header", F.array(F.lit(None).cast("string")))
    return (
        headers.select(
            "*", F.posexplode(header_with_overflow).alias("column_no", "heading")
        )
        .join(profiles, ["file_id", "column_no"], "left")
        .repartition(estimate_task_count(headers, _HEADER_BYTES_PER_TASK), "file_id")
        .transform(name_columns)
        .transform(component_groups)
    )


def _aggregate_per_file(
    headers: DataFrame,
    columns: DataFrame,
    column_facts: tuple[str, ...],
    filler_facts: tuple[str, ...],
) -> DataFrame:
    """Aggregate column metadata into one row per file, with the file's validation result."""
    file_columns = [name for name in headers.columns if name != "header"]
    files = columns.groupBy(*file_columns).agg(
        *_file_aggregates(column_facts, filler_facts)
    )
    return materialize(
        files.select(*file_columns, "verdict.*", "columns", "filler"), "files"
    )


@reusable
def _file_aggregates(
    column_facts: tuple[str, ...], filler_facts: tuple[str, ...]
) -> tuple[Column, ...]:
    column_struct = F.struct(*column_facts, *split_series_name(F.col("name")))
    placeholder_struct = F.struct("column_no", "heading", *filler_facts)
    is_placeholder = F.col("is_filler")
    return (
        file_verdict().alias("verdict"),
        F.sort_array(F.collect_list(F.when(~is_placeholder, column_struct))).alias(
            "columns"
        ),
        F.collect_list(
            F.when(is_placeholder & F.col("heading").isNotNull(), placeholder_struct)
        ).alias("filler"),
    )
