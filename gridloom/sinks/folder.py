"""Write a DataFrame of lines to a folder of individually named text files."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.filesystem import ManagedFolder, SharedFolder
from gridloom.functions.times import floor_div
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import BLOCK, with_preceding_total
from gridloom.session import is_local
from gridloom.sources import direct_io

_LINES_PER_CHUNK = 1_024
_CHUNKS_PER_BLOCK = 16
_PART_BYTES = 256 * 1024 * 1024

_WRITE_RESULT_SCHEMA = "bytes_written long"


def write_folder(
    lines: DataFrame,
    folder: str,
    add: bool = False,
    sequential: bool = False,
    part_bytes: int | None = _PART_BYTES,
) -> int:
    """Write ``(file_path, line_no, line_text)`` rows as new files and return the number of bytes written.

    The folder must be empty unless ``add`` is set, in which case the files must not already exist.
    A row with null text creates its file without adding content.

    Lines are concatenated into chunks in parallel. Input with sparse line numbers should supply its own
    ``chunk_no``, which must be non-decreasing in ``line_no``. On a mounted file system each chunk is
    written at its own offset, so several tasks can write one large file. Other stores support only
    ``sequential`` writes, so tasks write a large file in parts of ``part_bytes`` for the store to concatenate.
    If the store cannot concatenate (e.g. S3) or ``part_bytes`` is unset, each file is streamed by a single task.
    """
    target = SharedFolder(lines.sparkSession, folder)
    if not add and target.names():
        raise FileExistsError(f"{folder} is not empty")
    if "chunk_no" not in lines.columns:
        lines = lines.withColumn(
            "chunk_no", floor_div(F.col("line_no"), _LINES_PER_CHUNK)
        )

    terminated_line = F.concat("line_text", F.lit("\n")).alias("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", terminated_line)))[
        "text"
    ]
    # Co-locate each block's lines so that computing offsets does not shuffle the text again.
    tasks = estimate_fact_tasks(lines)
    chunks = (
        lines.withColumn(BLOCK, _chunk_block())
        .repartition(tasks, "file_path", BLOCK)
        .groupBy("file_path", BLOCK, "chunk_no")
        .agg(F.array_join(sorted_lines, "").cast("binary").alias("content"))
    )
    uri = target.uri()
    # On a cluster, a local path may point to each executor's own disk rather than a shared mount.
    needs_size_check = direct_io.is_mounted(uri) and not is_local(lines.sparkSession)
    size_before = direct_io.get_folder_size(uri) if needs_size_check else 0
    if direct_io.is_mounted(uri) and not sequential:
        chunks_with_offsets = _with_offsets(chunks, F.col(BLOCK), tasks)
        bytes_written = _total(
            chunks_with_offsets.mapInArrow(
                partial(direct_io.write_at_offsets, uri), _WRITE_RESULT_SCHEMA
            )
        )
    elif part_bytes and target.can_concatenate():
        bytes_written = _write_in_parts(chunks, target, part_bytes)
    else:
        bytes_written = _total(
            _write_sequentially(
                chunks.withColumn("part_path", F.lit("")).repartition("file_path"), uri
            )
        )
    if (
        needs_size_check
        and direct_io.get_folder_size(uri) != size_before + bytes_written
    ):
        raise OSError(
            f"{folder} is not shared by all machines: what the executors wrote did not arrive"
        )
    return bytes_written


def restore_archive(
    result_files: DataFrame, result_lines: DataFrame, folder: str, add: bool = False
) -> int:
    """Restore archived files to their original paths under ``folder``."""
    paths = result_files.select("file_id", "file_path")
    placeholders = paths.withColumn("line_no", F.lit(0))
    lines = lookup_join(result_lines, paths, ["file_id"])
    return write_folder(
        lines.unionByName(placeholders, allowMissingColumns=True), folder, add=add
    )


def assign_file_parts(
    chunks: DataFrame, parts_folder: str, part_bytes: int
) -> DataFrame:
    """Assign each file's chunks to parts of about ``part_bytes``. Smaller files get a null ``part_path``."""
    numbered = _with_offsets(chunks, _chunk_block()).withColumn(
        "part_no", floor_div(F.col("offset"), part_bytes)
    )
    part_end = F.max(F.col("offset") + F.length("content")).over(
        Window.partitionBy("file_path", "part_no")
    )
    part_path = F.format_string(
        "%s/%s/%012d", F.lit(parts_folder), F.sha2("file_path", 256), "part_no"
    )
    return numbered.select(
        *chunks.columns, F.when(part_end >= part_bytes, part_path).alias("part_path")
    )


def _write_in_parts(chunks: DataFrame, target: SharedFolder, part_bytes: int) -> int:
    """Write part files on the executors. The driver only requests one concatenation per large file."""
    parts_folder = ManagedFolder(chunks.sparkSession, target.path, "_parts")
    try:
        assigned_chunks = assign_file_parts(
            chunks, posixpath.basename(parts_folder.path), part_bytes
        )
        task_results = materialize(
            _write_sequentially(assigned_chunks, target.uri()), "written"
        )
        multipart_files = task_results.select(
            F.explode("in_parts").alias("file_path")
        ).distinct()
        for file_path, subfolder in multipart_files.select(
            "file_path", F.sha2("file_path", 256)
        ).toLocalIterator():
            parts_folder.concatenate(subfolder, f"{target.path}/{file_path}")
        return _total(task_results)
    finally:
        parts_folder.remove()


def _chunk_block() -> Column:
    return floor_div(F.col("chunk_no"), _CHUNKS_PER_BLOCK)


def _with_offsets(
    chunks: DataFrame, block: Column, tasks: int | None = None
) -> DataFrame:
    return with_preceding_total(
        chunks, ["file_path"], ["chunk_no"], block, tasks, offset=F.length("content")
    )


def _write_sequentially(chunks: DataFrame, uri: str) -> DataFrame:
    sorted_chunks = chunks.sortWithinPartitions("file_path", "chunk_no")
    return sorted_chunks.mapInArrow(
        partial(direct_io.write_in_sequence, uri),
        f"{_WRITE_RESULT_SCHEMA}, in_parts array<string>",
    )


def _total(task_results: DataFrame) -> int:
    return task_results.agg(F.coalesce(F.sum("bytes_written"), F.lit(0))).first()[0]
