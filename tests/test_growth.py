"""Tests that jobs over all readings use few shuffles and scale their partition counts with input size."""

from __future__ import annotations

import re

import pytest

from gridloom.models import neighbours
from gridloom.models.typical_days import normalize_daily_profiles
from gridloom.queries import inputs
from gridloom.queries.catalog import all_queries
from gridloom.scaling import joins, scratch
from gridloom.sinks import folder as folder_sink
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.samples import (
    BASE_PLAN,
    START,
    at_hour,
    plan_file,
    series_file,
    write_data_folder,
)

SESSION_TASKS = 3

_EXCHANGE = re.compile(
    r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), (\d+)\), "
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic series spanning over two weeks, with nulls, gaps, duplicates and corrections."""
    readings = [
        (
            at_hour(hours),
            component,
            "North",
            "Power",
            None if hours == 30 else (hours * run) % 11 + 0.5,
            run,
        )
        for run in (1, 2, 3)
        for component, num_hours in (("Wind", 400), ("Pump", 100 * run))
        for hours in [*range(num_hours), 47.25, 900]
        if hours != 70 * run + len(component)
    ]
    readings += [
        (*row[:4], row[4] if n % 2 else 99.0, row[5])
        for n, row in enumerate(readings[::37])
    ]
    csv_body = "".join(f"{3600 * n};{n % 11 + 0.5};{n % 2 == 0}\n\n" for n in range(30))
    files = {
        series_file(
            "1y_base"
        ): f"\ufeff\n\nTime;Wind_North.Power;Pump_North.On\n{csv_body}",
        series_file(
            "1y_high"
        ): "Time;Wind_North.Power;Odd;Odder\n;7;1;x\n3600;2.5;4;4\n0;inf;2;4\n",
        series_file("1y_high_v2"): "Time;Wind_North.Power\n7200;7\n0;0.5\n",
        series_file("2y_new"): "Time;Wind_North.Power\n0;\n",
        plan_file("1y_base"): BASE_PLAN + BASE_PLAN.partition("\n")[2] * 2,
    }
    tables = {
        "result_files": [(n, f"data/{name}", START) for n, name in enumerate(files)],
        "result_lines": [
            (n, *line)
            for n, text in enumerate(files.values())
            for line in enumerate(text.splitlines())
        ],
        "scenarios": [(1, "1y", "base"), (2, "1y", "high"), (3, "1y", "high")],
        "timeseries_facts": [
            (reading_id, *row) for reading_id, row in enumerate(readings)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("growth"), tables)


@pytest.fixture
def traced(strict_spark, data_dir, monkeypatch, capsys):
    """Provide a query runner that simulates large tables and returns the result and all captured physical plans."""
    monkeypatch.setattr(joins, "_FACT_BYTES_PER_TASK", 1_500, raising=False)
    write_table = scratch.write_table

    def explain_and_write(df, *args):
        df.explain("formatted")
        return write_table(df, *args)

    def run_query(name, folder=data_dir):
        result = all_queries()[name](strict_spark, folder)
        result.explain("formatted")
        return result, capsys.readouterr().out

    for module in ("scaling.scratch", "queries.analyses", "queries.warehouse"):
        monkeypatch.setattr(f"gridloom.{module}.write_table", explain_and_write)
    return run_query


def find_shuffles(plans, *column_patterns):
    """Return the distinct ``(keys, num_partitions)`` of hash shuffles whose input matches all ``column_patterns``."""
    return {
        (tuple(re.findall(r"(\w+)#", keys)), int(num_partitions))
        for columns, keys, num_partitions in _EXCHANGE.findall(plans)
        if all(re.search(rf"\b({pattern})#", columns) for pattern in column_patterns)
    }


def find_sorts(plans, *column_patterns):
    """Return the input columns of each sort whose input matches all ``column_patterns``."""
    sort_inputs = re.findall(r"\) Sort\nInput \[\d+\]: \[(.*)\]", plans)
    assert sort_inputs
    return [
        cols
        for cols in sort_inputs
        if all(re.search(rf"\b({pattern})#", cols) for pattern in column_patterns)
    ]


def assert_shuffles_scaled(shuffles, expected_count):
    assert len(shuffles) == expected_count and all(
        partitions > SESSION_TASKS for _, partitions in shuffles
    ), shuffles


def test_incomplete_series_uses_one_scaled_shuffle_of_readings(traced, data_dir):
    result, plans = traced("incomplete_series")
    assert_shuffles_scaled(
        find_shuffles(plans, "component", "ts") - find_shuffles(plans, "present_times"),
        1,
    )
    assert_matches_sql(result, "incomplete_series", data_dir)


def test_rolling_day_stats_use_one_scaled_shuffle_of_readings(traced, data_dir):
    result, plans = traced("rolling_day_stats")
    assert_shuffles_scaled(find_shuffles(plans, "ts|micros"), 1)
    assert_matches_sql(result, "rolling_day_stats", data_dir)


def test_hourly_resample_uses_one_scaled_shuffle_of_readings(traced, data_dir):
    result, plans = traced("hourly_resample")
    assert_shuffles_scaled(find_shuffles(plans, "ts|micros"), 1)
    assert_matches_sql(result, "hourly_resample", data_dir)


def test_calendar_rollup_shuffles_readings_and_daily_aggregates_once_each(
    traced, data_dir
):
    result, plans = traced("series_calendar_rollup")
    assert_shuffles_scaled(find_shuffles(plans), 2)
    assert_matches_sql(result, "series_calendar_rollup", data_dir)


def test_write_folder_shuffles_text_once(
    strict_spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        folder_sink, "_total", lambda per_task: per_task.explain("formatted")
    )
    lines = inputs.lines(strict_spark, data_dir).selectExpr(
        "string(file_id) AS file_path", "line_no", "line_text"
    )
    folder_sink.write_folder(lines, str(tmp_path / "files"))
    shuffles = find_shuffles(capsys.readouterr().out, "line_text|buf|content")
    assert {keys for keys, _ in shuffles} == {("file_path", "block_no")}


def test_deduplication_uses_one_scaled_shuffle(traced, data_dir):
    result, plans = traced("dedupe_timeseries_facts")
    assert_shuffles_scaled(find_shuffles(plans), 1)
    assert_matches_sql(result, "dedupe_timeseries_facts", data_dir)


def test_anomaly_detection_uses_one_scaled_shuffle_of_readings(traced):
    result, plans = traced("suspect_runs")
    assert_shuffles_scaled(find_shuffles(plans, "ts"), 1)
    assert collect_sorted_rows(result, "scenario_id", "checks", "unjudged") == [
        (1, 0, 8),
        (2, 0, 8),
        (3, 0, 8),
    ]


def test_similarity_search_scales_partitions_with_profile_count(
    traced, strict_spark, monkeypatch, capsys
):
    monkeypatch.setattr(neighbours, "_PROFILES_PER_TASK", 4, raising=False)
    profiles = strict_spark.range(20).selectExpr(
        "id AS scenario_id",
        "'Wind' AS component",
        "'North' AS zone_name",
        "array_repeat(pow(id, 2), 24) AS profile",
    )
    result = neighbours.find_similar_profiles(profiles, count=1, leaf_size=8)
    assert_shuffles_scaled(
        find_shuffles(capsys.readouterr().out, "profile", "pivot"), 1
    )
    assert sorted(collect_sorted_rows(result, "scenario_id", "other_scenario_id")) == [
        (n, abs(n - 1)) for n in range(20)
    ]


def test_baseline_comparison_uses_scaled_shuffles_not_keyed_by_timestamp(
    traced, data_dir
):
    result, plans = traced("series_vs_baseline")
    shuffles = find_shuffles(plans, "ts")
    assert shuffles and all(
        "ts" not in keys and partitions > SESSION_TASKS for keys, partitions in shuffles
    )
    assert_matches_sql(result, "series_vs_baseline", data_dir)


def test_duration_curves_use_two_scaled_shuffles(traced, data_dir):
    result, plans = traced("duration_curves")
    assert_shuffles_scaled(find_shuffles(plans), 2)
    assert_matches_sql(result, "duration_curves", data_dir)


def test_ensemble_bands_use_three_scaled_shuffles_of_readings(traced, data_dir):
    result, plans = traced("ensemble_bands")
    assert_shuffles_scaled(find_shuffles(plans, "ts"), 3)
    assert_matches_sql(result, "ensemble_bands", data_dir)


def test_profile_normalization_uses_one_scaled_shuffle_of_readings(
    traced, strict_spark, data_dir, capsys
):
    profiles = normalize_daily_profiles(
        inputs.read_timeseries_facts(strict_spark, data_dir)
    )
    profiles.explain("formatted")
    assert_shuffles_scaled(find_shuffles(capsys.readouterr().out, "ts"), 1)
    days = collect_sorted_rows(
        profiles.filter("scenario_id = 1 AND component = 'Pump'"), "day_date"
    )
    assert days == [(at_hour(0).date(),), (at_hour(48).date(),)]


def test_profile_normalization_matches_sql_without_extra_shuffles(
    traced, strict_spark, data_dir, capsys
):
    profiles = normalize_daily_profiles(
        inputs.read_timeseries_facts(strict_spark, data_dir)
    )
    profiles.explain("formatted")
    assert_shuffles_scaled(find_shuffles(capsys.readouterr().out), 1)
    query = """
        SELECT scenario_id, component, zone_name, ts::DATE, list(level ORDER BY ts)
        FROM (
            SELECT scenario_id, component, zone_name, ts, last(val ORDER BY reading_id) AS level
            FROM timeseries_facts WHERE parameter_name = 'Power' AND ts = date_trunc('hour', ts)
            GROUP BY ALL HAVING isfinite(level)
        )
        GROUP BY ALL HAVING count(*) = 24 AND max(level) > 0
    """
    expected = [
        (*key, [level / max(levels) for level in levels])
        for *key, levels in run_sql(query, data_dir)[1]
    ]
    assert expected and sorted(map(tuple, profiles.collect())) == sorted(expected)


def test_typical_days_use_one_scaled_shuffle_of_profiles(
    traced, strict_spark, data_dir
):
    result, plans = traced("typical_days")
    assert_shuffles_scaled(find_shuffles(plans, "day_date", "shape"), 1)
    key_cols = ("scenario_id", "component", "zone_name", "day_date")
    assert collect_sorted_rows(result, *key_cols) == collect_sorted_rows(
        normalize_daily_profiles(inputs.read_timeseries_facts(strict_spark, data_dir)),
        *key_cols,
    )


def test_wide_export_uses_three_scaled_shuffles_of_readings(traced, data_dir):
    result, plans = traced("warehouse_to_wide_files")
    assert_shuffles_scaled(find_shuffles(plans, "ts"), 3)
    assert_matches_sql(result, "warehouse_to_wide_files", data_dir)


def test_run_key_join_uses_one_scaled_shuffle_of_facts(traced, data_dir):
    result, plans = traced("facts_with_run_key")
    assert_shuffles_scaled(find_shuffles(plans, "ts"), 1)
    assert_matches_sql(result, "facts_with_run_key", data_dir)
