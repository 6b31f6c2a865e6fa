"""Tests for loading data into the Parquet warehouse and the database."""

from __future__ import annotations

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridloom.analytics.points import get_latest_plan_entries, get_points
from gridloom.plans.backlog import load_backlog
from gridloom.plans.load import copy_tables, load_plan, load_timeseries
from gridloom.plans.repair import merge_duplicate_scenarios
from gridloom.reports.stored import integrity_violations, table_with_run_key
from gridloom.schemas import PLAN, TIMESERIES
from gridloom.storage.journal import Journal
from gridloom.storage.store import DataFolder
from gridloom.storage.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.samples import START, at_hour, make_df, write_data_folder


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def existing(spark, tmp_path):
    tables = {
        "scenarios": [(4, "1y", "a"), (9, "1y", "a"), (6, "1y", "b")],
        "timeseries_facts": [
            (10 * key, START, "Wind", "North", "Power", 0.0, key) for key in (4, 9, 6)
        ],
    }
    return DataFolder(spark, write_data_folder(tmp_path, tables))


def make_staged_series(spark, *scenario_values, component="Wind", ts=START):
    rows = [
        (1, ts, component, "North", "Power", value, "1y", scenario, START)
        for scenario, value in scenario_values
    ]
    return make_df(spark, "staged_series", rows)


def collect_stored_rows(store):
    return collect_sorted_rows(
        table_with_run_key(store, TIMESERIES), "scenario_id", "scenario", "val"
    )


def test_compaction_preserves_facts_and_leaves_old_folders_unused(spark, warehouse):
    load_timeseries(warehouse, make_staged_series(spark, ("a", "1"), ("b", "2")))
    load_timeseries(warehouse, make_staged_series(spark, ("a", "3")), mode="replace")
    before = collect_sorted_rows(warehouse.facts(TIMESERIES))
    assert warehouse.unused_folders() == []

    warehouse.compact()
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened.facts(TIMESERIES)) == before
    assert len(reopened.unused_folders()) == 4
    load_timeseries(reopened, make_staged_series(spark, ("a", "4")), mode="replace")
    assert (
        collect_stored_rows(reopened)
        == collect_stored_rows(warehouse)
        == [(1, "a", 4.0), (2, "b", 2.0)]
    )


def test_load_sorts_files_by_scenario_and_assigns_ids_in_input_order(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_timeseries(
        warehouse,
        make_staged_series(spark, *[(str(n % 7), str(n)) for n in range(100)]),
    )
    ids_per_file = [
        pq.read_table(path)["scenario_id"].to_pylist()
        for path in tmp_path.glob("tables/timeseries*/*/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 100 and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert [
        row.val for row in warehouse.facts(TIMESERIES).orderBy("reading_id").collect()
    ] == list(range(100))


def test_compaction_range_partitions_files_by_scenario(static_spark, tmp_path):
    warehouse = Warehouse(static_spark, str(tmp_path))
    load_timeseries(
        warehouse,
        make_staged_series(static_spark, *[(str(n % 100), "1") for n in range(500)]),
    )
    warehouse.compact()
    file_stats = (
        warehouse.facts(TIMESERIES)
        .groupBy("_metadata.file_name")
        .agg(F.min("scenario_id"), F.max("scenario_id"))
    )
    ranges = sorted(row[1:] for row in file_stats.collect())
    assert len(ranges) > 8 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )


def test_backlog_load_matches_sequential_loads(spark, strict_spark, tmp_path):
    rng = random.Random(6)
    ordered_batches = [
        (8, None, at_hour(0)),
        (3, "replace", at_hour(1)),
        (2, "upload", at_hour(2)),
        (9, "other", at_hour(2)),
        (1, "upload", at_hour(3)),
    ]
    series, plans = [], []
    for value in range(240):
        batch_id, scenario, zone = (
            rng.choice(ordered_batches)[0],
            rng.choice("abc"),
            rng.choice("NSEW"),
        )
        series.append(
            (
                batch_id,
                at_hour(value % 3),
                "Wind",
                zone,
                "Power",
                str(value),
                "1y",
                scenario,
                START,
            )
        )
        plans.append(
            (
                batch_id,
                "Wind",
                zone,
                f"Cost {value % 3}",
                str(value),
                None,
                None,
                "1y",
                scenario,
                START,
            )
        )

    def collect_latest_values(store):
        readings = get_points(store.facts(TIMESERIES)).join(
            store.scenarios(), "scenario_id"
        )
        plan_entries = get_latest_plan_entries(store.facts(PLAN)).join(
            store.scenarios(), "scenario_id"
        )
        return (
            collect_sorted_rows(readings, "scenario", "zone_name", "ts", "val"),
            collect_sorted_rows(plan_entries, "scenario", "indicator_name", "val"),
        )

    sequential_store = Warehouse(spark, str(tmp_path / "single"))
    for batch_id, mode, _ in ordered_batches:
        kwargs = (
            {} if mode is None else {"mode": mode if mode == "replace" else "upload"}
        )
        load_timeseries(
            sequential_store,
            make_df(
                spark, "staged_series", [row for row in series if row[0] == batch_id]
            ),
            **kwargs,
        )
        load_plan(
            sequential_store,
            make_df(
                spark, "staged_plans", [row for row in plans if row[0] == batch_id]
            ),
            **kwargs,
        )

    for session, num_partitions in [(spark, 1), (strict_spark, 3)]:
        store = Warehouse(session, str(tmp_path / f"backlog{num_partitions}"))
        staged = {
            TIMESERIES: make_df(session, "staged_series", series),
            PLAN: make_df(session, "staged_plans", plans),
        }
        coalesced = {table: df.coalesce(num_partitions) for table, df in staged.items()}
        load_backlog(
            store, make_df(session, "load_batches", ordered_batches), coalesced
        )
        assert collect_latest_values(store) == collect_latest_values(sequential_store)


def test_read_after_replace_uses_single_join(spark, warehouse):
    for value in "12":
        load_timeseries(
            warehouse, make_staged_series(spark, ("a", value)), mode="replace"
        )
    plan = (
        table_with_run_key(warehouse, TIMESERIES)._jdf.queryExecution().optimizedPlan()
    )
    assert plan.toString().count("Join ") == 1


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    load_timeseries(warehouse, make_staged_series(spark, ("a", "1")))
    copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy [1]"))
    )
    assert collect_stored_rows(copy) == [(1, "a", 1.0)]
    assert all("/copy" in path for path in copy.facts(TIMESERIES).inputFiles())
    assert copy.unused_folders() == []


def test_merging_duplicate_scenarios_leaves_no_orphaned_facts(warehouse, existing):
    copy_tables(existing, warehouse, TIMESERIES)
    merge_duplicate_scenarios(warehouse)
    assert collect_sorted_rows(warehouse.scenarios()) == [
        (4, "1y", "a"),
        (6, "1y", "b"),
    ]
    assert collect_sorted_rows(
        warehouse.facts(TIMESERIES), "reading_id", "scenario_id"
    ) == [(40, 4), (60, 6), (90, 4)]


def test_integrity_check_reports_duplicate_ids_orphans_and_nulls(spark, tmp_path):
    facts = [
        (1, START, "a", "b", "c", 0.0, 1),
        (1, START, "a", "b", "c", 0.0, 2),
        (2, None, "a", "b", "c", 0.0, 1),
    ]
    data_dir = write_data_folder(
        tmp_path, {"scenarios": [(1, "1y", "a")], "timeseries_facts": facts}
    )
    assert collect_sorted_rows(integrity_violations(DataFolder(spark, data_dir))) == [
        ("timeseries", 3, 1, 1, 1)
    ]


def test_journal_detects_concurrent_write_conflict(spark, tmp_path):
    first, second = (Journal(spark, str(tmp_path)) for _ in range(2))
    stale = second.latest()
    first.append(first.latest())
    with pytest.raises(FileExistsError):
        second.append(stale)
