"""Unpivot wide time-series files to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cells import coerce_numeric, parse_numeric
from gridloom.functions.reuse import reusable
from gridloom.functions.times import seconds_to_timestamp
from gridloom.functions.values import evaluate_once
from gridloom.operators.headers import TIME
from gridloom.operators.options import ReadOptions
from gridloom.operators.scan import Scan, cell_at, column_named, surviving_series
from gridloom.schemas import RUN_KEY, SERIES_LABELS, TIMESERIES


def get_timestamped_records(scan: Scan, *per_file: Column | str) -> DataFrame:
    """Return the data lines of valid time-series files with a ``ts`` column (null if the time is missing)."""
    records = scan.records(
        TIMESERIES, column_named(TIME)["column_no"].alias("time_no"), *per_file
    )
    return (
        records.withColumn("time_cell", cell_at("time_no"))
        .withColumn("seconds", coerce_numeric(F.col("time_cell")))
        .select("*", _timestamp(scan.options.start_date))
        .drop("time_no", "time_cell", "seconds")
    )


@reusable
def series_layout(options: ReadOptions, *further: str) -> Column:
    """Build the ``layout`` column: unpivot metadata plus ``further`` fields for each retained series in a file."""
    field_names = ["column_no", "name", "type_class", *SERIES_LABELS, *further]
    layout = F.transform(
        surviving_series(options),
        lambda series: F.struct(*[series[n].alias(n) for n in field_names]),
    )
    return layout.alias("layout")


def unpivot_series(records: DataFrame) -> DataFrame:
    """Explode each record into one row per series in its ``layout``, with a zero-based ``series_no``."""
    return (
        records.select("*", F.posexplode("layout").alias("series_no", "series"))
        .select("*", "series.*")
        .withColumn("raw_val", cell_at("column_no"))
        .withColumn("val", parse_numeric(F.col("raw_val"), F.col("type_class")))
        .withColumnRenamed("name", "series_name")
        .drop("fields", "layout", "series", "type_class")
    )


def timeseries_to_long(
    scan: Scan, *per_file: str, per_series: Sequence[str] = (), ts_as_text: bool = False
) -> DataFrame:
    """Return one row per data line and retained series for every valid time-series file.

    Missing values, duplicate timestamps and series whose names have no labels are preserved. Labels are
    already parsed once per header, and cells of pruned series are skipped. ``per_file`` passes through extra
    columns of ``scan.files``, and ``per_series`` passes through extra fields of their ``columns``.
    ``ts_as_text`` casts the timestamp to a string once per line, which is far cheaper than once per output row.
    """
    records = get_timestamped_records(
        scan, *RUN_KEY, *per_file, series_layout(scan.options, *per_series)
    )
    if ts_as_text:
        ts_string = evaluate_once(F.col("ts").cast("string").alias("ts"))
        records = records.select(
            *[name for name in records.columns if name != "ts"], ts_string
        )
    return unpivot_series(records).select(
        "file_id",
        "ts",
        "series_name",
        *SERIES_LABELS,
        "raw_val",
        "val",
        *RUN_KEY,
        *per_file,
        *per_series,
    )


def summarize_long_rows(scan: Scan) -> DataFrame:
    """Compute the long table's ``row_count`` per file and series using only scan metadata.

    Rows with and without a timestamp are counted separately; ``ts`` only distinguishes the two groups.
    """
    null_ts_count = column_named(TIME)["gap_count"]
    start_ts = F.lit(scan.options.start_date).cast("timestamp_ntz")
    counts = F.array(
        F.struct(
            start_ts.alias("ts"),
            (F.col("data_lines") - null_ts_count).alias("row_count"),
        ),
        F.struct(F.lit(None).alias("ts"), null_ts_count.alias("row_count")),
    )
    return (
        scan.sound(TIMESERIES)
        .select("file_id", *RUN_KEY, series_layout(scan.options), F.inline(counts))
        .filter(F.col("row_count") > 0)
        .select("file_id", *RUN_KEY, "ts", "row_count", F.inline("layout"))
    )


@reusable
def _timestamp(start_date: str) -> Column:
    return evaluate_once(seconds_to_timestamp(F.col("seconds"), start_date).alias("ts"))
