"""Read a folder of result files into a manifest and a table of lines.

Every file has its own header, so a multi-file ``read.csv`` would apply one file's column names to all
the others. Files are therefore read as plain lines, and headers are treated as data.

The files to read are determined by a join, but Spark's file sources need that list on the driver and
skip names that start with ``_``. The manifest therefore stays a DataFrame: its files are split into
byte ranges, and each task reads the ranges assigned to it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.filesystem import SharedFolder
from gridloom.functions.times import from_micros
from gridloom.scaling.scratch import materialize
from gridloom.sources import direct_io
from gridloom.sources.manifest import classify_files, filter_result_files

_RANGE_BYTES = 16 * 1024 * 1024
_RANGES_PER_TASK = 8

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 1024


def file_id(file_name: Column) -> Column:
    """Hash a file name into an id that is stable across runs."""
    return F.xxhash64(file_name)


def line_bucket() -> Column:
    """Assign lines to buckets of 512 consecutive lines, used to repartition small inputs evenly."""
    return F.shiftright("line_no", 9)


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of the top-level CSV files in ``folder``, including empty ones, without opening them.

    A single task streams the listing into a scratch table, so later changes to the folder do not affect it.
    """
    source = SharedFolder(spark, folder)
    if not source.exists():
        raise FileNotFoundError(folder)
    list_files = partial(direct_io.list_files, source.uri())
    listing = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, file_size long, micros long"
    )
    files = listing.select(
        file_id(F.col("file_name")).alias("file_id"),
        "file_name",
        "file_size",
        from_micros(F.col("micros")).alias("modified_at"),
    )
    return materialize(classify_files(files), "manifest")


def read_lines(
    folder: str, manifest: DataFrame, range_bytes: int = _RANGE_BYTES
) -> DataFrame:
    """Read the result files in ``manifest`` as ``(file_id, line_no, line_text, kind)``.

    Other files in the folder are not opened. Lines end in LF, CRLF or CR and are numbered from 0, which
    requires an extra counting pass for files that span multiple ranges. The lines are materialized once,
    in a scratch table partitioned by kind. Later passes then read compressed data of only the kind
    they need, and are unaffected by changes to the folder.
    """
    spark = manifest.sparkSession
    uri = SharedFolder(spark, folder).uri()
    file_size = F.col("file_size")
    files = filter_result_files(manifest).filter(file_size > 0)
    total_bytes, max_file_size = (
        files.agg(F.sum(file_size + _OPEN_COST_BYTES), F.max(file_size))
        .fillna(0)
        .collect()[0]
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(parallelism, total_bytes // (_RANGES_PER_TASK * _RANGE_BYTES))

    start = F.explode(F.sequence(F.lit(0), file_size - 1, F.lit(range_bytes))).alias(
        "start"
    )
    ranges = files.select(
        "file_id", "file_name", "file_size", "kind", start, F.lit(0).alias("first_no")
    )
    ranges = ranges.withColumn("stop", F.least(F.col("start") + range_bytes, file_size))
    if max_file_size > range_bytes:
        count_lines = partial(direct_io.count_lines, uri)
        line_counts = ranges.repartition(num_tasks).mapInArrow(
            count_lines, ranges.schema[:].add("lines", "long")
        )
        preceding_window = (
            Window.partitionBy("file_id")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ranges = line_counts.withColumn(
            "first_no", F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
        )

    read_ranges = partial(direct_io.read_ranges, uri)
    partitioned_ranges = ranges.repartition(num_tasks, "file_id", "start")
    lines = partitioned_ranges.mapInArrow(
        read_ranges, "file_id long, line_no long, line_text binary, kind string"
    )
    if num_tasks == parallelism:
        # Repartition to avoid skew: with few ranges, the largest file would be a straggler in every later pass.
        lines = lines.repartition(parallelism, "file_id", line_bucket())
    text = F.make_valid_utf8(F.col("line_text").cast("string"))
    return materialize(lines.withColumn("line_text", text), "lines", "kind")
