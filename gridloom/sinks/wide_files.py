"""Write time series as wide-format files, each with its own header, matching the source file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.cells import (
    cell_text,
    join_fields,
    quote,
    split_fields,
    unquote,
)
from gridloom.functions.names import TIMESERIES_SUFFIX, join_series_name
from gridloom.functions.times import (
    DEFAULT_START_DATE,
    SECOND,
    WEEK,
    ceil_div,
    floor_div,
    to_micros,
)
from gridloom.operators.headers import TIME
from gridloom.operators.scan import Scan, cell_at, column_named
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_position
from gridloom.schemas import SERIES_KEY, SERIES_LABELS, TIMESERIES
from gridloom.sinks.folder import write_folder
from gridloom.sources.folder import discover_files, read_lines

_BEFORE_ALL_TIMES = -(2**62)

# A chunk holds one week of data for 100 series; wider files get a shorter time range per chunk.
_SERIES_TIME_PER_CHUNK = 100 * WEEK


def write_pruned_files(scan: Scan, folder: str) -> None:
    """Rewrite each valid time-series file under the same name, with Time and the series left after pruning."""
    sep = scan.options.sep
    columns = F.array_prepend(scan.surviving_series(), column_named(TIME))
    headers = scan.sound(TIMESERIES).select(
        "file_name", "header_no", join_fields(columns["name"], sep)
    )
    records = scan.records(
        TIMESERIES, "file_name", columns["column_no"].alias("places")
    )
    data_lines = records.select(
        "file_name", "line_no", join_fields(F.transform("places", cell_at), sep)
    )
    write_folder(
        headers.union(data_lines).toDF("file_path", "line_no", "line_text"), folder
    )


def read_wide_files(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """Read wide files as ``(file_id, row_no, cells)``, with the header as row 0."""
    lines = read_lines(folder, discover_files(spark, folder)).withColumnRenamed(
        "line_no", "row_no"
    )
    fields = split_fields(F.col("line_text"), sep)
    cells = F.when(F.col("row_no") == 0, F.transform(fields, unquote)).otherwise(
        F.transform(fields, cell_text)
    )
    return lines.select("file_id", "row_no", cells.alias("cells"))


def write_scenario_files(
    readings: DataFrame,
    folder: str,
    sep: str = ";",
    start_date: str = DEFAULT_START_DATE,
) -> DataFrame:
    """Write stored ``readings`` as one wide file per scenario id, sorted by time.

    Only the latest reading per series and timestamp is kept. Files are named ``scenario_<id>_...``, so
    ingestion parses their run key as ``("scenario", "<id>")``. Returns the written rows as
    ``(scenario_id, ts, time_seconds, vals)``.
    """
    series_counts = materialize(readings.groupBy(*SERIES_KEY).count(), "series")
    series_columns = materialize(
        with_position(series_counts, ["scenario_id"], SERIES_LABELS, "place"), "columns"
    )
    wide_rows = materialize(_pivot_readings(readings, series_columns), "wide-rows")

    path = F.concat(F.lit("scenario_"), "scenario_id", F.lit(TIMESERIES_SUFFIX)).alias(
        "file_path"
    )
    column_name = quote(join_series_name(), sep).alias("name")
    column_names = F.sort_array(F.collect_list(F.struct("place", column_name)))["name"]
    headers = series_columns.groupBy(path).agg(
        F.concat_ws(sep, F.lit(TIME), column_names).alias("line_text")
    )
    headers = headers.withColumns(
        dict.fromkeys(["line_no", "chunk_no"], F.lit(_BEFORE_ALL_TIMES))
    )

    micros = to_micros(F.col("ts"), start_date)
    seconds = (
        (micros.cast("decimal(20,0)") / SECOND).cast("decimal(20,6)").cast("string")
    )
    values = F.array_join(F.col("vals").cast("array<string>"), sep, "")
    text = F.concat_ws(sep, F.regexp_replace(seconds, r"\.?0*$", ""), values)
    chunk_no = floor_div(
        micros, ceil_div(F.lit(_SERIES_TIME_PER_CHUNK), F.size("vals"))
    )
    data_lines = wide_rows.select(
        path,
        micros.alias("line_no"),
        chunk_no.alias("chunk_no"),
        text.alias("line_text"),
    )
    write_folder(headers.unionByName(data_lines), folder)
    return wide_rows.select(
        "scenario_id", "ts", (micros / SECOND).alias("time_seconds"), "vals"
    )


def _pivot_readings(readings: DataFrame, series_columns: DataFrame) -> DataFrame:
    num_tasks = estimate_fact_tasks(readings)
    positions = series_columns.select(*SERIES_KEY, F.col("place").cast("int"))
    cells = (
        lookup_join(
            readings, positions, SERIES_KEY, key_counts=series_columns, tasks=num_tasks
        )
        .repartition(num_tasks, "scenario_id", "ts")
        .groupBy("scenario_id", "ts", "place")
        .agg(F.max_by("val", "reading_id").alias("val"))
    )
    sparse_rows = cells.groupBy("scenario_id", "ts").agg(
        F.sort_array(F.collect_list(F.struct("place", "val"))).alias("cells")
    )
    widths = series_columns.groupBy("scenario_id").agg(
        F.count("*").cast("int").alias("width"), F.sum("count").alias("count")
    )

    def nulls_between(left: Column, right: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), right - left - 1)

    def left_pad_with_nulls(cell: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get("cells", index - 1)["place"], F.lit(-1))
        return F.concat(
            nulls_between(prev_position, cell["place"]), F.array(cell["val"])
        )

    padded = F.concat(
        F.flatten(F.transform("cells", left_pad_with_nulls)),
        nulls_between(F.element_at("cells", -1)["place"], F.col("width")),
    )
    vals = F.when(F.size("cells") == F.col("width"), F.col("cells.val")).otherwise(
        padded
    )
    with_width = lookup_join(
        sparse_rows,
        widths.drop("count"),
        ["scenario_id"],
        key_counts=widths,
        tasks=num_tasks,
    )
    return with_width.select("scenario_id", "ts", vals.alias("vals"))
