"""Detect constant and duplicate series in wide files.

Pruning removes whole columns, so it operates on *profiles*: one aggregate row per file and column.
Cells are aggregated map-side, and only profiles are shuffled. Each window partition below is bounded
by the columns of one file, all of which fit in a single line of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.cells import coerce_numeric, is_integer_literal, parse_boolean
from gridloom.functions.names import component_key
from gridloom.functions.reuse import reusable
from gridloom.functions.times import is_time_offset
from gridloom.functions.values import finite_or_null, series_signature
from gridloom.operators.options import ALIGNED, ReadOptions

KEPT = "kept"
CONSTANT = "constant"
DUPLICATE = "duplicate"

_COUNT_COLUMNS = ["present", "filled", "numbers", "integers", "truths", "time_offsets"]


def profile_columns(
    cells: DataFrame, match_mode: str, should_hash: Column
) -> DataFrame:
    """Aggregate ``(file_id, line_no, column_no, text)`` cells per column; null text is a missing value.

    Whether a column is compared as text or by value is known only after reading all of it, so both
    signatures are computed over the cells where ``should_hash`` is true. Missing values can be excluded
    from the signatures because all series in a file have the same length.
    """
    text = F.col("text")
    number = F.col("number")
    value = F.col("value")
    parsed = cells.withColumn("number", coerce_numeric(text)).withColumn(
        "value", F.coalesce(number, parse_boolean(text))
    )
    position_columns = ["line_no"] if match_mode == ALIGNED else []
    hashed = parsed.withColumns(
        {
            "value_hash": F.when(
                should_hash & value.isNotNull(), F.xxhash64(*position_columns, value)
            ),
            "text_hash": F.when(
                should_hash & text.isNotNull(), F.xxhash64(*position_columns, text)
            ),
        }
    )
    return hashed.groupBy("file_id", "column_no").agg(*_profile_aggregates())


@reusable
def _profile_aggregates() -> tuple[Column, ...]:
    text = F.col("text")
    number = F.col("number")
    value = F.col("value")
    return (
        F.count("*").alias("present"),
        F.count(text).alias("filled"),
        F.count(number).alias("numbers"),
        F.count_if(is_integer_literal(text)).alias("integers"),
        (F.count(value) - F.count(number)).alias("truths"),
        F.count_if(is_time_offset(number)).alias("time_offsets"),
        F.min(finite_or_null(number)).alias("min_number"),
        F.max(finite_or_null(number)).alias("max_number"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        series_signature(F.col("value_hash")).alias("value_signature"),
        series_signature(F.col("text_hash")).alias("text_signature"),
    )


def classify_columns(columns: DataFrame) -> DataFrame:
    """Derive type class, null count, range and signature from each profile and its file's ``data_lines``.

    A column absent from every data line has a null profile and is treated as all missing values.
    """
    non_null_count = F.col("filled")
    classified = columns.fillna(0, _COUNT_COLUMNS).withColumn(
        "type_class",
        F.when(F.col("integers") == F.col("data_lines"), "integer")
        .when(F.col("numbers") == non_null_count, "float")
        .when(F.col("truths") == non_null_count, "boolean")
        .otherwise("text"),
    )
    is_text = F.col("type_class") == "text"
    is_boolean = F.col("type_class") == "boolean"
    return classified.withColumns(
        {
            "gap_count": F.col("data_lines") - non_null_count,
            "text_count": F.when(is_text, non_null_count - F.col("numbers")).otherwise(
                0
            ),
            "min_val": F.when(is_boolean, F.col("min_value")).otherwise(
                F.col("min_number")
            ),
            "max_val": F.when(is_boolean, F.col("max_value")).otherwise(
                F.col("max_number")
            ),
            "signature": F.when(is_text, F.col("text_signature")).otherwise(
                F.col("value_signature")
            ),
        }
    )


def component_groups(columns: DataFrame) -> DataFrame:
    """Add each series' pruning group ``group_key`` and the ``group_size`` within its file."""
    with_group_key = columns.withColumn(
        "group_key", F.when(F.col("is_series"), component_key(F.col("name")))
    )
    group_size = F.count("group_key").over(Window.partitionBy("file_id", "group_key"))
    return with_group_key.withColumn("group_size", group_size.cast("int"))


@reusable
def match_class() -> Column:
    """Return the type class duplicates must share. Booleans count as integers; floats are separate."""
    return F.when(F.col("type_class") == "boolean", "integer").otherwise(
        F.col("type_class")
    )


def build_pruning_report(columns: DataFrame, find_duplicates: bool = True) -> DataFrame:
    """Add a ``status`` to each classified and grouped column, and the ``original`` series to each duplicate.

    The only series in a group is always kept. Otherwise, a series that is all 0 or all 1 is constant.
    The rest are deduplicated by type class and signature, keeping the leftmost. If ``find_duplicates``
    is false, they are all kept.
    """
    is_prunable = (F.col("group_size") > 1) & (F.col("data_lines") > 0)
    is_constant = (
        (F.col("type_class") != "text")
        & (F.col("gap_count") == 0)
        & (F.col("min_value") == F.col("max_value"))
        & F.col("min_value").isin(0.0, 1.0)
    )
    dedup_window = Window.partitionBy(
        "file_id", "group_key", match_class(), "signature"
    ).orderBy("column_no")
    matched = columns.withColumn(
        "leftmost",
        F.first(F.struct("column_no", "name", "type_class")).over(dedup_window),
    )
    status = (
        F.when(is_prunable & is_constant, CONSTANT)
        .when(
            is_prunable
            & (F.col("leftmost.column_no") < F.col("column_no"))
            & F.lit(find_duplicates),
            DUPLICATE,
        )
        .otherwise(KEPT)
    )
    original = F.when(F.col("status") == DUPLICATE, F.col("leftmost"))
    return (
        matched.withColumn("status", status)
        .withColumn("original", original)
        .drop("leftmost")
    )


def is_retained(status: Column, options: ReadOptions) -> Column:
    """Return whether a series with this status is retained. The two removal options apply independently."""
    retain_by_status = {
        KEPT: True,
        CONSTANT: not options.remove_zeros,
        DUPLICATE: not options.remove_duplicates,
    }
    return status.isin([name for name, retain in retain_by_status.items() if retain])
