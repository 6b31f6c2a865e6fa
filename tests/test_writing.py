"""Tests for exporting data and writing output folders to disk."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from gridloom.operators.options import ReadOptions
from gridloom.operators.timeseries import timeseries_to_long
from gridloom.sinks.folder import write_folder
from gridloom.sinks.wide_files import write_pruned_files, write_scenario_files
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.samples import (
    FANS,
    PUMPS,
    make_df,
    make_readings,
    write_and_scan,
    series_file,
)

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


def read_exported_rows(export_dir):
    parts = [
        part_file.read_text().splitlines()
        for part_file in Path(export_dir).glob("*.csv")
    ]
    return [row for lines in parts for row in csv.DictReader(lines)]


@pytest.mark.parametrize("sequential", [False, True])
def test_write_folder_writes_exact_bytes(spark, tmp_path, sequential):
    long_file_lines = [f"{i};{'é' * (i % 5)}" for i in range(40_000)]
    rows = [("a/long 50%.csv", i - 7, text) for i, text in enumerate(long_file_lines)]
    rows += [("_short.csv", 9, ""), ("_short.csv", 2, "x"), ("empty.csv", 0, None)]
    bytes_written = write_folder(
        make_df(spark, LINES_SCHEMA, rows).repartition(5),
        str(tmp_path),
        sequential=sequential,
    )

    contents_by_path = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.csv")
    }
    assert contents_by_path == {
        "a/long 50%.csv": "\n".join(long_file_lines) + "\n",
        "_short.csv": "x\n\n",
        "empty.csv": "",
    }
    assert bytes_written == sum(
        len(text.encode()) for text in contents_by_path.values()
    )


def test_write_folder_rejects_overwrite_and_path_traversal(spark, tmp_path):
    (tmp_path / "precious.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        write_folder(
            make_df(spark, LINES_SCHEMA, [("precious.csv", 1, "x")]), str(tmp_path)
        )
    with pytest.raises(Exception, match="outside the target folder"):
        write_folder(
            make_df(spark, LINES_SCHEMA, [("../precious.csv", 1, "x")]),
            str(tmp_path / "inner"),
        )
    assert (tmp_path / "precious.csv").read_text() == "keep"


def test_pruning_preserves_rows_and_is_idempotent(spark, tmp_path):
    original_scan = write_and_scan(
        spark,
        tmp_path / "data",
        {series_file("1y_base"): PUMPS, series_file("1y_high"): FANS},
    )
    write_pruned_files(original_scan, str(tmp_path / "pruned"))
    assert (tmp_path / "pruned" / series_file("1y_high")).read_text() == (
        "Time;Fan_A.Speed;Fan_B.Speed;unnamed_X.p\n0;2;2.0;4\n60;3;3.0;5\n"
    )
    pruned_scan = write_and_scan(spark, tmp_path / "pruned", {})
    assert collect_sorted_rows(pruned_scan.series().select("status").distinct()) == [
        ("kept",)
    ]
    assert_same_rows(
        collect_sorted_rows(timeseries_to_long(pruned_scan)),
        collect_sorted_rows(timeseries_to_long(original_scan)),
    )


def test_exported_scenario_files_can_be_reingested(spark, tmp_path):
    readings_df = make_readings(
        spark,
        {
            (7, "Wind", "A;B", "Power"): [
                (100, 1.0),
                (-0.5 / 3600, float("inf")),
                (100, 2.0),
            ],
            (7, "Grid", "North", "Price"): [(0, 1e-9), (100, None)],
        },
    )
    write_scenario_files(readings_df, str(tmp_path))
    assert (tmp_path / series_file("scenario_7")).read_text() == (
        'Time;Grid_North.Price;"Wind_A;B.Power"\n-0.5;;Infinity\n0;1.0E-9;\n360000;;2.0\n'
    )
    reingested_df = timeseries_to_long(
        write_and_scan(spark, tmp_path, {}, ReadOptions(match="aligned"))
    )
    assert_same_rows(
        collect_sorted_rows(
            reingested_df.dropna(subset="val"), "ts", "zone_name", "val"
        ),
        collect_sorted_rows(readings_df.filter("val <> 1"), "ts", "zone_name", "val"),
    )
