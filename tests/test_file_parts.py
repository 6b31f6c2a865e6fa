"""Test writing large files to storage that supports only sequential writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridloom.sinks.folder import assign_file_parts, write_folder
from tests.support.samples import make_df

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("part_bytes", [1, 2_048, 30_000, None])
def test_file_contents_are_preserved_for_any_part_size(
    static_spark, tmp_path, part_bytes
):
    files = {
        "data/large 50%+é.csv": [f"{number};é" for number in range(20_000)],
        "data/exact.csv": ["x"] * 1_024,
        "small.csv": ["a", "", "b"],
        "data/empty.csv": [],
    }
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate([*lines, None])
    ]
    bytes_written = write_folder(
        make_df(static_spark, LINES_SCHEMA, rows),
        str(tmp_path),
        sequential=True,
        part_bytes=part_bytes,
    )
    expected = {
        path: "".join(f"{text}\n" for text in lines).encode()
        for path, lines in files.items()
    }
    assert read_folder_contents(tmp_path) == expected and bytes_written == sum(
        map(len, expected.values())
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["data", "small.csv"]


def test_large_file_is_split_across_partitions(static_spark):
    chunks_df = static_spark.range(1_000).select(
        F.lit("large.csv").alias("file_path"),
        F.col("id").alias("chunk_no"),
        F.lit(b"x" * 100).alias("content"),
    )
    assigned_df = assign_file_parts(chunks_df, "parts", part_bytes=1_000).select(
        "part_path", F.spark_partition_id().alias("task")
    )
    parts = assigned_df.toPandas().drop_duplicates()
    assert (
        len(parts) == 100
        and parts.part_path.is_unique
        and parts.task.value_counts().max() < 25
    )


def test_multipart_write_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(spark, LINES_SCHEMA, [("../outside.csv", 0, "text")])
    with pytest.raises(Exception, match="points outside"):
        write_folder(lines_df, str(tmp_path / "target"), sequential=True, part_bytes=1)
    assert read_folder_contents(tmp_path) == {}
