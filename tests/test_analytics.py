"""Test analytics against hand-computed results, and their partitioned variants against the reference SQL."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.analytics import over_time
from gridloom.analytics.comparisons import cluster_scenarios
from gridloom.analytics.correlation import correlated_series
from gridloom.analytics.distributions import (
    approx_value_quantiles,
    approx_warehouse_cardinality,
)
from gridloom.analytics.pareto import compute_pareto_layers
from gridloom.analytics.plan_figures import compare_plan_to_baseline
from gridloom.queries import inputs
from gridloom.reports.time_axes import incomplete_series, time_axis_holes
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.samples import at_hour, make_plan_facts, make_df, make_readings

WIND = (1, "Wind", "North", "Power")
MONTH = 24 * 30


def test_resampling_interpolates_across_multi_week_gap(spark):
    readings_df = make_readings(
        spark, {WIND: [(-0.5, -0.5), (3, 99.0), (3, None), (MONTH, float(MONTH))]}
    )
    assert_same_rows(
        collect_sorted_rows(
            over_time.hourly_resample(readings_df), "hour_ts", "val", "is_interpolated"
        ),
        [(at_hour(hour), float(hour), hour != MONTH) for hour in range(MONTH + 1)],
    )


def test_rolling_window_excludes_point_exactly_24_hours_earlier(spark):
    readings_df = make_readings(
        spark, {WIND: [(6, 9.0), (7, 1.0), (30, 3.0), (30 + MONTH, 3.0 + MONTH)]}
    )
    stats_df = over_time.rolling_day_stats(readings_df)
    assert_same_rows(
        collect_sorted_rows(
            stats_df, "ts", "window_points", "mean_24h", "max_24h", "ramp_per_hour"
        ),
        [
            (at_hour(6), 1, 9.0, 9.0, None),
            (at_hour(7), 2, 5.0, 9.0, -8.0),
            (at_hour(30), 2, 2.0, 3.0, 2 / 23),
            (at_hour(30 + MONTH), 1, 723.0, 723.0, 1.0),
        ],
    )


def test_energy_cost_uses_as_of_price_regardless_of_age(spark):
    series = {
        WIND: [(0, 2.0), (1, 0.0), (MONTH, 3.0), (MONTH + 2, 50.0)],
        (1, "Grid", "North", "Price"): [(0.5, 10.0), (MONTH + 1, 99.0)],
        (1, "Grid", "South", "Price"): [(0, 99.0)],
    }
    assert collect_sorted_rows(
        over_time.compute_energy_and_cost(make_readings(spark, series))
    ) == [(1, "Wind", "North", 722.0, 8.0, 60.0, 1.0)]


def test_gaps_and_nulls_do_not_end_operating_period(spark):
    points = [
        (0, 1.0),
        (1, None),
        (MONTH, 4.0),
        (MONTH + 1, 0.0),
        (MONTH + 2, -1.0),
        (2 * MONTH, 2.0),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            over_time.find_operating_periods(make_readings(spark, {WIND: points}))
        )
    ] == [
        (1, at_hour(0), at_hour(MONTH), at_hour(MONTH + 1), 2, 4.0),
        (2, at_hour(2 * MONTH), at_hour(2 * MONTH), None, 1, 2.0),
    ]


def test_gap_size_uses_most_frequent_time_step(spark):
    readings_df = make_readings(
        spark, {WIND: [(hour, None) for hour in (0, 1, 1, 2, 3.5, 6, 8.5)]}
    )
    assert collect_sorted_rows(
        time_axis_holes(readings_df), "hole_start", "step_seconds", "missing_steps"
    ) == [
        (at_hour(3.5), 3600.0, 2),
        (at_hour(6), 3600.0, 2),
    ]


def test_detects_gaps_when_week_exceeds_timestamps_per_row_limit(spark):
    readings_df = make_readings(
        spark,
        {WIND: [(second / 3600, None) for second in range(10_000) if second != 5_000]},
    )
    assert collect_sorted_rows(
        time_axis_holes(readings_df), "hole_start", "step_seconds", "missing_steps"
    ) == [(at_hour(4_999 / 3600), 1.0, 1)]


def test_finds_first_missing_timestamp_at_bitmap_word_boundaries(spark):
    hours = range(186)
    missing_hours = {
        "none": [],
        "first": [0],
        "last": [185],
        "word": range(62, 124),
        "start": range(124),
        "end of word": [61],
        "start of word": [62, 70],
        "tail": range(124, 186),
    }
    series = {
        (1, name, "", ""): [(h, None) for h in hours if h not in missing]
        for name, missing in missing_hours.items()
    }
    result_df = incomplete_series(make_readings(spark, series))
    assert_same_rows(
        collect_sorted_rows(
            result_df,
            "component",
            "present_times",
            "expected_times",
            "first_missing",
            "cut_short",
        ),
        [
            (
                name,
                186 - len(missing),
                186,
                at_hour(missing[0]),
                name in ("last", "tail"),
            )
            for name, missing in missing_hours.items()
            if missing
        ],
    )


@pytest.mark.parametrize(
    ("series_per_tile", "points_per_slice"), [(2, 10_000), (64, 7), (3, 20)]
)
def test_correlations_are_independent_of_tile_and_slice_size(
    spark, awkward, series_per_tile, points_per_slice
):
    result_df = correlated_series(
        inputs.read_timeseries_facts(spark, awkward),
        12,
        0.95,
        series_per_tile,
        points_per_slice,
    )
    assert result_df.count() >= 10
    assert_matches_sql(result_df, "correlated_series", awkward)


def test_sliced_correlations_match_numpy_with_offsets_outliers_and_gaps(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(3, 300))[np.arange(24) % 3] + rng.normal(
        0, 0.22, (24, 300)
    )
    values[rng.random(values.shape) < 0.2] = np.nan
    values[0] += 1e9
    values[1, :200], values[4, :200], values[2, 200:], values[5, 15:] = (
        1e12,
        np.nan,
        0.1,
        np.nan,
    )
    series = {
        (1, f"Unit {n:02}", "North", "Power"): list(enumerate(row.tolist()))
        for n, row in enumerate(values)
    }

    expected = []
    for a, b in combinations(range(24), 2):
        overlap = values[[a, b]][:, ~np.isnan(values[[a, b]]).any(axis=0)]
        if (
            overlap.shape[1] >= 12
            and np.ptp(overlap, axis=1).all()
            and abs(r := np.corrcoef(overlap)[0, 1]) >= 0.95
        ):
            expected.append(
                (f"Unit {a:02}", f"Unit {b:02}", overlap.shape[1], float(r))
            )
    result_df = correlated_series(
        make_readings(spark, series), series_per_tile=10, points_per_slice=40
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df, "component_a", "component_b", "shared_points", "pearson_r"
        ),
        expected,
    )
    assert 20 < len(expected) < 84


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_baseline_join_spreads_skewed_key_across_partitions(static_spark):
    plan_facts_df = make_plan_facts(
        static_spark,
        [(run, "System", "Central", "Total cost", 1.0) for run in range(401)],
    )
    sizes = partition_sizes(
        compare_plan_to_baseline(plan_facts_df, 0, rows_per_task=50).filter(
            "status = 'compared'"
        )
    )
    assert sum(sizes) == 400 and max(sizes) <= 200


def test_large_scenario_cluster_is_spread_across_partitions(static_spark):
    scenarios_df = make_df(
        static_spark, "scenarios", [(run, "1y", str(run)) for run in range(400)]
    )
    prices = {
        (run, "Grid", "North", "Price"): [(0, 1.0), (1, 2.0)] for run in range(400)
    }
    clusters_df = cluster_scenarios(
        scenarios_df, make_readings(static_spark, prices), rows_per_task=50
    )
    sizes = partition_sizes(clusters_df.filter("family_size = 400"))
    assert sum(sizes) == 400 and max(sizes) <= 200


@pytest.mark.parametrize("points_per_cell", [17, 50, 1_000])
def test_pareto_layers_are_independent_of_grid_cell_size(spark, points_per_cell):
    rng = random.Random(3)
    designs = [("ties", rng.randrange(12), rng.randrange(12)) for _ in range(150)]
    designs += [("chain", step, step + rng.randrange(4)) for step in range(90)]
    designs += [("front", step, -step) for step in range(60)] + [("alone", 1, 1)]

    expected, remaining, layer = [], dict(enumerate(designs)), 0
    while remaining:
        layer += 1
        front = [
            scenario_id
            for scenario_id, point in remaining.items()
            if not any(
                o != point
                and o[0] == point[0]
                and o[1] <= point[1]
                and o[2] <= point[2]
                for o in remaining.values()
            )
        ]
        expected += [
            (scenario_id, layer) for scenario_id in front if remaining.pop(scenario_id)
        ]

    scenarios_df = make_df(
        spark, "scenarios", [(n, design[0], str(n)) for n, design in enumerate(designs)]
    )
    plan_rows = [
        (n, "System", "Central", indicator, val)
        for n, design in enumerate(designs)
        for indicator, val in zip(["Total cost", "Emissions"], design[1:])
    ]
    result_df = compute_pareto_layers(
        scenarios_df, make_plan_facts(spark, plan_rows), points_per_cell
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "scenario_id", "layer_no"), expected
    )


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else f"{data_root}/sf0.01"


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = """
        SELECT component, parameter_name, list(val ORDER BY val)
        FROM timeseries_facts WHERE isfinite(val) GROUP BY ALL
    """
    groups = {
        (component, parameter): vals
        for component, parameter, vals in run_sql(statement, data_dir)[1]
    }
    rows = approx_value_quantiles(
        inputs.read_timeseries_facts(spark, data_dir)
    ).collect()
    assert len(rows) == len(groups)
    for row in rows:
        vals = groups[row.component, row.parameter_name]
        assert (row.value_count, row.min_val, row.max_val) == (
            len(vals),
            vals[0],
            vals[-1],
        )
        for estimate, quantile in [(row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)]:
            ranks = [rank for rank, val in enumerate(vals, start=1) if val == estimate]
            assert (
                min(abs(rank - quantile * len(vals)) for rank in ranks)
                <= 0.001 * len(vals) + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT component, count(*), count(DISTINCT (scenario_id, component, zone_name, parameter_name)),
               count(DISTINCT (scenario_id, component, zone_name, parameter_name, ts)),
               count(DISTINCT val) FILTER (isfinite(val))
        FROM timeseries_facts GROUP BY ROLLUP (component)
    """
    exact = {
        component: counts for component, *counts in run_sql(statement, data_dir)[1]
    }
    estimated = {
        row[0]: row[1:]
        for row in approx_warehouse_cardinality(
            inputs.read_timeseries_facts(spark, data_dir)
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    for component, (row_count, *distinct_counts) in exact.items():
        assert estimated[component][0] == row_count
        assert list(estimated[component][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
