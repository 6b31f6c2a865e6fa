"""Detect each file's header and derive its column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.cells import BYTE_ORDER_MARK, is_blank, split_fields, unquote
from gridloom.functions.names import is_placeholder_header
from gridloom.functions.reuse import reusable
from gridloom.operators.stacking import union_by_name
from gridloom.scaling.joins import fits_broadcast, lookup_join, sparse_lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.schemas import PLAN, TIMESERIES

TIME, MODEL = "Time", "Model"

# Each line contains tens to hundreds of cells, so this is lower than the usual number of rows per task.
_LINES_PER_TASK = 20_000


def find_headers(manifest: DataFrame, lines: DataFrame, sep: str) -> DataFrame:
    """Add each file's ``header`` fields, ``header_no`` line number, ``data_lines`` and ``line_count``.

    The header is the first non-blank line; files without one get an empty ``header``. To avoid a sort,
    its line number is found by aggregation and the line is then fetched with a lookup join.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    is_non_blank = ~is_blank(text)
    is_bom_only = text.startswith(BYTE_ORDER_MARK) & is_blank(_strip_bom(text))
    if fits_broadcast(file_ids := manifest.select("file_id")):
        candidate_lines = lines.join(F.broadcast(file_ids), "file_id", "left_semi")
    else:
        candidate_lines = lines
    line_stats = candidate_lines.groupBy("file_id").agg(
        F.min(line_no).alias("first_no"),
        (F.max(line_no) + 1).alias("line_count"),
        F.min(F.when(is_non_blank, line_no)).alias("first_filled"),
        F.min(F.when(is_bom_only, line_no)).alias("first_mark"),
        F.min(F.when(is_non_blank & ~is_bom_only, line_no)).alias("first_text"),
        F.count_if(is_non_blank).alias("filled_lines"),
    )

    # A byte-order mark (BOM) is treated as data unless it is at the very start of the file.
    first_line_is_bom_only = F.col("first_mark").eqNullSafe(F.col("first_no"))
    files = manifest.join(line_stats, "file_id", "left").select(
        *manifest.columns,
        F.when(first_line_is_bom_only, F.col("first_text"))
        .otherwise(F.col("first_filled"))
        .alias("line_no"),
        F.greatest(
            F.col("filled_lines") - first_line_is_bom_only.cast("long") - 1, F.lit(0)
        ).alias("data_lines"),
        "line_count",
        "first_no",
    )
    files = materialize(files, "extents")
    header_lines = sparse_lookup_join(
        lines.select("file_id", "line_no", "line_text"), files, ["file_id", "line_no"]
    )
    header = F.when(line_no == F.col("first_no"), _strip_bom(text)).otherwise(text)
    return union_by_name(
        [header_lines.dropDuplicates(["file_id"]), files.filter(line_no.isNull())]
    ).select(
        *manifest.columns,
        line_no.alias("header_no"),
        F.coalesce(F.transform(split_fields(header, sep), unquote), F.array()).alias(
            "header"
        ),
        "data_lines",
        "line_count",
    )


def split_records(lines: DataFrame, files: DataFrame, sep: str) -> DataFrame:
    """Join each data line to its row in ``files`` and split it into ``fields``.

    ``files`` must have ``file_id``, ``header_no`` and ``data_lines``. Lines from other files are dropped.
    """
    line_counts = files.select("file_id", F.col("data_lines").alias("count"))
    return (
        lookup_join(
            lines,
            files,
            ["file_id"],
            rows_per_task=_LINES_PER_TASK,
            key_counts=line_counts,
        )
        .filter((F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line_text")))
        .withColumn("fields", _line_fields(sep))
        .drop("line_text", "header_no")
    )


def line_block() -> Column:
    """Group consecutive lines into blocks, so a window partition need not hold an entire file."""
    return F.shiftright("line_no", 14)


def name_columns(columns: DataFrame) -> DataFrame:
    """Derive ``name``, ``is_filler`` and ``is_series`` from each column's ``heading``.

    The nth duplicate of a heading within a file gets the suffix ``.n``.
    """
    heading = F.col("heading")
    duplicate_index = (
        F.row_number().over(
            Window.partitionBy("file_id", "heading").orderBy("column_no")
        )
        - 1
    )
    named_columns = columns.withColumns(
        {
            "name": F.when(
                duplicate_index > 0, F.concat(heading, F.lit("."), duplicate_index)
            ).otherwise(heading),
            "is_filler": heading.isNull()
            | is_placeholder_header(heading, F.col("kind") == PLAN.kind),
        }
    )
    is_series = (
        (F.col("kind") == TIMESERIES.kind)
        & ~F.col("is_filler")
        & (F.col("name") != TIME)
    )
    return named_columns.withColumn("is_series", is_series)


@reusable
def _line_fields(sep: str) -> Column:
    return split_fields(F.col("line_text"), sep)


def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
