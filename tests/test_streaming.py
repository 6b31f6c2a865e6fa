"""Tests for streaming restarts, replays and out-of-order arrivals."""

from __future__ import annotations

import os
import time
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from gridloom.queries import sql
from gridloom.queries.streams import stream_append_timeseries
from gridloom.reports.stored import table_with_run_key
from gridloom.schemas import PLAN, SCHEMAS, TIMESERIES
from gridloom.sources.folder import discover_files
from gridloom.streaming import monitors, replay, rows
from gridloom.streaming.folder import watch_folder
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import (
    BAD_TIME,
    START,
    at_hour,
    make_df,
    series_file,
    write_files,
)


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests append rows to."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.path = str(folder / "inbox")
        self.table = table

    def drop(self, *staged_rows):
        make_df(self.spark, self.table, staged_rows).write.parquet(
            self.path, mode="append"
        )

    def run(self, start_query):
        start_query(
            self.spark.readStream.schema(SCHEMAS[self.table]).parquet(self.path)
        ).awaitTermination()


def make_reading(scenario, raw_val):
    return (1, START, "Wind", "North", "Power", raw_val, "1y", scenario, START)


def crash_once(monkeypatch, warehouse, after_commit):
    """Make the next micro-batch fail just before or just after its commit to the warehouse."""
    original_commit = warehouse.commit

    def failing_commit(changes, side_tables, stream_batch=None):
        if stream_batch is None or after_commit:
            original_commit(changes, side_tables, stream_batch)
        if stream_batch is not None:
            monkeypatch.undo()
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(warehouse, "commit", failing_commit)


@pytest.mark.parametrize("after_commit", [False, True])
def test_micro_batch_replay_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, after_commit
):
    source = FileStreamSource(spark, tmp_path, "staged_series")
    start_query = partial(rows.append_timeseries, warehouse=warehouse)
    source.drop(make_reading("b", "1"), make_reading("b", "1"))
    crash_once(monkeypatch, warehouse, after_commit)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        source.run(start_query)
    source.run(start_query)
    source.drop(make_reading("a", "2"), make_reading("b", "3"))
    source.run(start_query)
    assert collect_sorted_rows(
        table_with_run_key(warehouse, TIMESERIES), "scenario_id", "scenario", "val"
    ) == [
        (1, "b", 1.0),
        (1, "b", 1.0),
        (1, "b", 3.0),
        (2, "a", 2.0),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_daily_metrics_recover_after_crash(
    spark, warehouse, tmp_path, monkeypatch, after_commit
):
    source = FileStreamSource(spark, tmp_path, "staged_series")
    start_query = partial(monitors.track_daily_figures, warehouse=warehouse)
    source.drop(make_reading("a", "1"), make_reading("a", "inf"))
    crash_once(monkeypatch, warehouse, after_commit)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        source.run(start_query)
    source.run(start_query)
    source.drop(make_reading("a", "5"))
    source.run(start_query)
    assert collect_sorted_rows(
        monitors.DAILY_METRICS.current(warehouse), *monitors.DAILY_METRICS.figures
    ) == [(3, 2, 3.0, 1.0, 5.0)]


def test_late_plan_rows_are_appended_only_for_current_batch(spark, warehouse, tmp_path):
    batches_df = make_df(
        spark,
        "load_batches",
        [(9, None, at_hour(0)), (2, "upload", at_hour(1)), (3, None, at_hour(1))],
    )
    source = FileStreamSource(spark, tmp_path, "staged_plans")
    for batch_id, raw_val, expected_values in [
        (2, "1", [1.0]),
        (9, "2", [1.0]),
        (2, "3", [1.0, 3.0]),
        (3, "4", [4.0]),
    ]:
        source.drop(
            (batch_id, "Wind", "North", "Cost", raw_val, None, None, "1y", "a", START)
        )
        source.run(partial(rows.replace_plans, batches=batches_df, warehouse=warehouse))
        assert collect_sorted_rows(warehouse.facts(PLAN), "scenario_id", "val") == [
            (1, val) for val in expected_values
        ]


def test_keeps_latest_valid_file_regardless_of_arrival_order(warehouse, tmp_path):
    arrivals = [
        ("v2", 200, "Time;A_B.c\n0;2\n", 2.0),
        ("v1", 100, "Time;A_B.c\n0;1\n", 2.0),
    ]
    arrivals += [("v4", 400, BAD_TIME, 2.0), ("v3", 300, "Time;A_B.c\n0;3\n", 3.0)]
    for version, mtime_days, content, expected_value in arrivals:
        file_name = series_file(f"1y_a_{version}")
        folder = write_files(tmp_path / "data", {file_name: content})
        os.utime(f"{folder}/{file_name}", (mtime_days * 86_400, mtime_days * 86_400))
        watch_folder(folder, warehouse, newest_wins=True).awaitTermination()
        assert collect_sorted_rows(
            warehouse.facts(TIMESERIES), "scenario_id", "val"
        ) == [(1, expected_value)]


def test_multi_batch_backlog_lists_folder_once(warehouse, tmp_path, monkeypatch):
    listed_folders = []

    def spy_discover_files(spark, folder):
        listed_folders.append(folder)
        return discover_files(spark, folder)

    monkeypatch.setattr("gridloom.streaming.folder.discover_files", spy_discover_files)
    folder = write_files(
        tmp_path / "data",
        {series_file(f"1y_{n}"): f"Time;A_B.c\n0;{n}\n" for n in (2, 3)},
    )
    query = watch_folder(folder, warehouse, files_per_batch=1)
    query.awaitTermination()
    assert listed_folders == [folder] and query.lastProgress.batchId == 1
    assert collect_sorted_rows(
        table_with_run_key(warehouse, TIMESERIES), "scenario", "val"
    ) == [("2", 2.0), ("3", 3.0)]


def test_file_redelivered_after_crash_is_loaded_once(warehouse, tmp_path, monkeypatch):
    folder = write_files(tmp_path / "data", {series_file("1y_a"): "Time;A_B.c\n0;2\n"})
    crash_once(monkeypatch, warehouse, after_commit=False)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        watch_folder(folder, warehouse).awaitTermination()
    watch_folder(folder, warehouse).awaitTermination()
    assert collect_sorted_rows(
        table_with_run_key(warehouse, TIMESERIES), "scenario", "val"
    ) == [("a", 2.0)]


def test_archive_chunk_contains_only_lines_from_its_files(spark, tmp_path, monkeypatch):
    chunks = []

    def fake_restore_archive(files, lines, *_, **__):
        chunks.append(
            (
                collect_sorted_rows(files, "file_id"),
                collect_sorted_rows(lines, "file_id"),
            )
        )

    monkeypatch.setattr(replay, "restore_archive", fake_restore_archive)
    files_df = make_df(
        spark, "result_files", [(n, f"data/{n}.csv", START) for n in range(12)]
    )
    lines_df = make_df(spark, "result_lines", [(n, 0, "Time") for n in range(12)])
    replay.replay_archive(files_df, lines_df, str(tmp_path), Mock())
    assert all(file_ids == line_file_ids for file_ids, line_file_ids in chunks)
    assert sorted(row for _, line_file_ids in chunks for row in line_file_ids) == [
        (n,) for n in range(12)
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_deduplicates_readings_across_redeliveries_and_crashes(
    spark, warehouse, tmp_path, monkeypatch, after_commit
):
    source = FileStreamSource(spark, tmp_path, "staged_series")
    start_query = partial(rows.drop_redeliveries, warehouse=warehouse)
    source.drop(make_reading("a", "1"), make_reading("a", "1"), make_reading("a", None))
    crash_once(monkeypatch, warehouse, after_commit)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        source.run(start_query)
    source.drop(
        make_reading("a", "1"), make_reading("a", "1.0"), make_reading("a", None)
    )
    source.run(start_query)
    source.run(start_query)
    assert collect_sorted_rows(rows.read_distinct_readings(warehouse), "raw_val") == [
        (None,),
        ("1",),
        ("1.0",),
    ]


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_table_replay_stores_all_rows_with_one_id_per_run_key(
    spark, data_root, awkward, tables
):
    """New scenario IDs depend on arrival order, so check that they map one-to-one to run keys."""
    data_dir = awkward if tables == "awkward" else f"{data_root}/sf0.1"
    stored_df = stream_append_timeseries(spark, data_dir)
    max_existing_id = run_sql("SELECT max(scenario_id) FROM scenarios", data_dir)[1][0][
        0
    ]
    expected_sql = """
        SELECT key_id, duration, scenario, ts, component, zone_name, measure_name, val
        FROM staged_facts WHERE kind = 'timeseries'
    """
    existing_id = F.when(F.col("scenario_id") <= max_existing_id, F.col("scenario_id"))
    assert_same_rows(
        collect_sorted_rows(stored_df.withColumn("scenario_id", existing_id)),
        run_sql(sql.with_shared_ctes(expected_sql), data_dir)[1],
    )
    id_mappings = collect_sorted_rows(
        stored_df.select("scenario_id", "duration", "scenario").distinct()
    )
    assert (
        len(id_mappings)
        == len({row[0] for row in id_mappings})
        == len({row[1:] for row in id_mappings})
    )
