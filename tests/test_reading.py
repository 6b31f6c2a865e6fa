"""Tests for reading result files from disk into long-format and plan rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridloom.operators.frames import prune_series, scan_frame
from gridloom.operators.options import ReadOptions
from gridloom.operators.scan import report_rejects
from gridloom.operators.timeseries import timeseries_to_long
from gridloom.sources.folder import discover_files, read_lines
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.samples import (
    BAD_TIME,
    BASE_PLAN,
    FANS,
    HIGH_PLAN,
    PUMPS,
    at_hour,
    plan_file,
    write_and_scan,
    series_file,
    write_files,
)


@pytest.fixture(scope="module")
def scan(spark, tmp_path_factory):
    files = {
        series_file("1y_base"): PUMPS,
        series_file("1y_high_v2"): FANS.replace("\n", "\r\n"),
        series_file("1y_notime"): "time;Pump_North.Flow\n0;1.5\n",
        series_file("1y_badtime"): BAD_TIME,
        series_file("1y_ragged"): "Time;Pump_North.Flow\n0;1.5\n60;2.5;9\n",
        series_file("1y_bare"): "Time;Pump_North.Flow\n",
        series_file("1y_void"): "",
        plan_file("1y_nomodel"): "Indicator;Value\nCapacity;1\n",
        plan_file("1y_base"): BASE_PLAN,
        plan_file("1y_high"): HIGH_PLAN,
    }
    return write_and_scan(
        spark, tmp_path_factory.mktemp("reading") / "runs [2019] 50%+", files
    )


def test_reads_files_with_different_headers_in_one_scan(scan):
    df = timeseries_to_long(scan).filter("scenario = 'high'")
    assert collect_sorted_rows(df, "series_name", "raw_val") == [
        ("Fan_A.Speed", "2"),
        ("Fan_A.Speed", "3"),
        ("Fan_B.Speed", "2.0"),
        ("Fan_B.Speed", "3.0"),
        ("unnamed_X.p", "4"),
        ("unnamed_X.p", "5"),
    ]


def test_keeps_rows_with_non_numeric_values(scan):
    df = timeseries_to_long(scan).filter("parameter_name = 'Level.max'")
    assert collect_sorted_rows(df, "ts", "zone_name", "raw_val", "val") == [
        (at_hour(0), "East_2", "10", 10.0),
        (at_hour(1), "East_2", "fault", None),
        (at_hour(7200.5 / 3600), "East_2", "30", 30.0),
    ]


def test_malformed_files_are_reported_and_produce_no_rows(scan, tmp_path, caplog):
    assert collect_sorted_rows(
        report_rejects(scan, str(tmp_path / "rejects")),
        "file_name",
        "fault",
        "bad_lines",
    ) == [
        (series_file("1y_badtime"), "bad_time", 1),
        (plan_file("1y_nomodel"), "no_model", 0),
        (series_file("1y_notime"), "no_time", 0),
        (series_file("1y_ragged"), "ragged", 1),
        (series_file("1y_void"), "empty", 0),
    ]
    assert "5 result file(s) rejected" in caplog.text
    assert collect_sorted_rows(
        timeseries_to_long(scan).groupBy("scenario").count()
    ) == [("base", 21), ("high", 6)]


@pytest.mark.parametrize(
    ("options", "series"),
    [
        (ReadOptions(remove_zeros=False), 10),
        (ReadOptions(remove_duplicates=False), 9),
        (ReadOptions(remove_duplicates=False, remove_zeros=False), 12),
        (ReadOptions(match="aligned"), 8),
        (ReadOptions(sep="|"), 7),
    ],
)
def test_read_options_control_series_pruning(spark, tmp_path, options, series):
    scan = write_and_scan(
        spark,
        tmp_path,
        {series_file("1y_base"): PUMPS.replace(";", options.sep)},
        options,
    )
    assert (
        timeseries_to_long(scan).count()
        == scan.outcomes().first().rows_out
        == 3 * series
    )


@pytest.mark.parametrize("options", [{"sep": ";;"}, {"sep": '"'}, {"match": "sorted"}])
def test_rejects_invalid_read_options(options):
    with pytest.raises(ValueError):
        ReadOptions(**options)


@pytest.mark.parametrize("range_bytes", [1, 97, 1_000_000])
def test_read_lines_is_independent_of_file_name_line_ending_and_split_size(
    spark, tmp_path, range_bytes
):
    source_lines = [
        "",
        "Time;A_B.c",
        "",
        *[f"{number};{'é' * (number % 7)}" for number in range(60)],
    ]
    contents = [
        eol.join(source_lines) + suffix
        for eol in ("\n", "\r\n", "\r")
        for suffix in ("", eol)
    ]
    files = {
        series_file(f"{prefix}{i}"): text
        for prefix in ("1y_", "_", "a:b_")
        for i, text in enumerate(contents)
    }
    folder = write_files(tmp_path, files)
    lines = read_lines(folder, discover_files(spark, folder), range_bytes)
    assert len(lines.inputFiles()) > 1
    expected = [
        (line_no, text, len(files)) for line_no, text in enumerate(source_lines)
    ]
    assert_same_rows(
        collect_sorted_rows(lines.groupBy("line_no", "line_text").count()), expected
    )


def test_line_spanning_multiple_byte_ranges_is_not_truncated(spark, tmp_path):
    folder = write_files(
        tmp_path, {series_file("1y_long"): "a\n" + "x" * 300_000 + "\r\nb"}
    )
    lines = read_lines(folder, discover_files(spark, folder), range_bytes=50_000)
    assert collect_sorted_rows(lines.select("line_no", F.length("line_text"))) == [
        (0, 1),
        (1, 300_000),
        (2, 1),
    ]


def test_read_lines_opens_only_files_in_manifest(spark, tmp_path):
    listed_dir = write_files(
        tmp_path / "listed",
        {series_file("1y_base"): PUMPS, series_file("1y_high"): FANS},
    )
    # One file in the manifest is missing from the input folder, so any attempt to open it fails.
    folder = write_files(tmp_path / "read", {series_file("1y_base"): PUMPS})
    manifest = discover_files(spark, listed_dir)
    assert read_lines(folder, manifest.filter("scenario = 'base'")).count() == 4
    with pytest.raises(Exception, match="1y_high"):
        read_lines(folder, manifest)


def test_wide_dataframe_is_pruned_and_unpivoted_like_a_file(spark):
    columns = ["Pump_A.Flow", "Time", "Pump_B.Flow", "Pump_A.On", "Pump_A.State"]
    wide_df = spark.createDataFrame(
        [(1.5, 0, 2.5, True, 'a;"b"'), (2.5, 3600, 1.5, True, None)], columns
    )
    assert prune_series(wide_df).dtypes == [
        ("Time", "bigint"),
        ("Pump_A.Flow", "double"),
        ("Pump_A.State", "string"),
    ]
    assert "Pump_B.Flow" in prune_series(wide_df, ReadOptions(match="aligned")).columns
    assert collect_sorted_rows(
        timeseries_to_long(scan_frame(wide_df, "1y", "base")),
        "parameter_name",
        "ts",
        "raw_val",
    ) == [
        ("Flow", at_hour(0), "1.5"),
        ("Flow", at_hour(1), "2.5"),
        ("State", at_hour(0), 'a;"b"'),
        ("State", at_hour(1), None),
    ]
    with pytest.raises(ValueError, match="no_time"):
        prune_series(wide_df.drop("Time"))
