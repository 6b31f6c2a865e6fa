"""Check the physical plans of the core jobs for operations that would not scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridloom.analytics import over_time
from gridloom.operators.offers import build_file_input
from gridloom.operators.scan import Scan
from gridloom.operators.timeseries import timeseries_to_long
from gridloom.queries import inputs, warehouse
from gridloom.schemas import TIMESERIES
from gridloom.sources.folder import discover_files, read_lines
from gridloom.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scan(spark, data_dir):
    """Return a scan whose lines skip the initial repartition, as they would for a large input."""
    small_scan = inputs.scan_archive(spark, data_dir)
    return Scan(
        small_scan.files,
        read_table(spark, data_dir, "result_lines"),
        small_scan.options,
    )


def test_unpivot_uses_no_shuffle_or_python_udf(scan, plan_of):
    plan = plan_of(timeseries_to_long(scan))
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("result_lines.parquet") == 1


def test_lines_read_from_folder_are_not_reshuffled(spark, data_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        timeseries_to_long(inputs.scan_restored_files(spark, data_dir, TIMESERIES))
    )


def test_largest_file_in_small_folder_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "1y_base_results_rollinghorizon.csv").write_text(
        "\n".join(["Time", *map(str, range(30_000))])
    )
    lines_df = read_lines(str(tmp_path), discover_files(spark, str(tmp_path)))
    counts_df = (
        lines_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 30_001 and max(partition_sizes) < 15_000


def test_fact_load_uses_one_split_and_one_join(scan, plan_of):
    file_input = build_file_input(scan, TIMESERIES)
    plan = plan_of(
        file_input.facts(
            file_input.sources().withColumnRenamed("row_count", "scenario_id")
        )
    )
    assert plan.count("split(line_text") == 1 and plan.count("Join type") == 1


def test_incoming_run_keys_are_resolved_without_scanning_lines(scan, plan_of):
    assert "result_lines" not in plan_of(build_file_input(scan, TIMESERIES).sources())


def test_filters_are_pushed_down_to_parquet_scan(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(scenario_id" in plan_of(
        warehouse.scenario_extract(spark, data_dir)
    )
    assert "EqualTo(parameter_name,Power)" in plan_of(
        over_time.find_operating_periods(inputs.read_timeseries_facts(spark, data_dir))
    )


def test_dimension_above_threshold_is_not_broadcast(
    spark, strict_spark, data_dir, plan_of
):
    assert "SortMergeJoin" not in plan_of(warehouse.facts_with_run_key(spark, data_dir))
    assert "SortMergeJoin" in plan_of(
        warehouse.facts_with_run_key(strict_spark, data_dir)
    )
