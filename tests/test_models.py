"""Model tests based on brute-force references, holdout accuracy and injected anomalies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.models.anomalies import suspect_runs
from gridloom.models.designs import cost_surrogate, feasibility_classifier
from gridloom.models.neighbours import compute_daily_profiles, find_similar_profiles
from gridloom.models.typical_days import typical_days
from gridloom.queries import inputs
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import make_plan_facts, make_df, make_readings

POWER_POINTS = """
    SELECT scenario_id, component, zone_name, ts, last(val ORDER BY reading_id) AS level
    FROM timeseries_facts WHERE parameter_name = 'Power' GROUP BY ALL HAVING isfinite(level)
"""


def share_of_near_neighbours(profiles, matches_df):
    """Validate matches by brute force and return the fraction within 1.05x the true fifth-nearest distance."""
    matches_by_key = {}
    for match in matches_df.orderBy("rank_no").collect():
        matches_by_key.setdefault(tuple(match[:3]), []).append(match)
    keys = list(profiles)
    vectors = np.array(list(profiles.values()))
    scenario_ids = np.array([key[0] for key in keys])
    components = np.array([key[1] for key in keys])

    within_tolerance = []
    for key, vector in zip(keys, vectors):
        candidates = vectors[(components == key[1]) & (scenario_ids != key[0])]
        nearest_distances = np.sort(np.linalg.norm(candidates - vector, axis=1))[:5]
        matches = matches_by_key.get(key, [])
        neighbour_keys = [
            (match.other_scenario_id, key[1], match.other_zone_name)
            for match in matches
        ]
        distances = [match.distance for match in matches]
        assert [match.rank_no for match in matches] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert len(set(neighbour_keys)) == len(matches) and all(
            other[0] != key[0] for other in neighbour_keys
        )
        assert distances == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(profiles[other] - vector) for other in neighbour_keys]
        )
        within_tolerance += [
            distance <= 1.05 * nearest_distances[-1] + 1e-9 for distance in distances
        ]
    return np.mean(within_tolerance)


@pytest.mark.parametrize(("leaf_size", "share"), [(2_048, 1.0), (64, 0.9)])
def test_similarity_search_approximates_exact_neighbours(
    spark, data_root, leaf_size, share
):
    data_dir = f"{data_root}/sf0.1"
    query = f"""
        SELECT scenario_id, component, zone_name, list(mean ORDER BY hour_no)
        FROM (SELECT * EXCLUDE (ts, level), hour(ts) AS hour_no, avg(level) AS mean FROM ({POWER_POINTS}) GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24
    """
    profiles = {row[:3]: np.array(row[3]) for row in run_sql(query, data_dir)[1]}
    matches_df = find_similar_profiles(
        compute_daily_profiles(inputs.read_timeseries_facts(spark, data_dir)),
        leaf_size=leaf_size,
    )
    assert share_of_near_neighbours(profiles, matches_df) >= share


def test_similarity_search_handles_skewed_scenarios_and_duplicate_profiles(spark):
    rng = np.random.default_rng(4)
    profiles = {
        (1, "Wind", f"zone {n}"): 5 + rng.normal(0, 0.1, 24) for n in range(150)
    }
    profiles |= {(n, "Wind", "idle"): np.zeros(24) for n in range(150)}
    profiles |= {
        (n, "Wind", "North"): rng.uniform(0, 20) + rng.normal(0, 1, 24)
        for n in range(150)
    }
    profiles |= {(1, "Solar", f"zone {n}"): rng.normal(0, 1, 24) for n in range(60)}
    profiles |= {(2, "Solar", "North"): np.ones(24), (1, "Lone", "North"): np.ones(24)}
    profiles_df = spark.createDataFrame(
        [(*key, vector.tolist()) for key, vector in profiles.items()],
        "scenario_id bigint, component string, zone_name string, profile array<double>",
    )
    assert (
        share_of_near_neighbours(
            profiles, find_similar_profiles(profiles_df, leaf_size=16)
        )
        >= 0.9
    )


@pytest.mark.parametrize("iterations", [1, 40])
def test_typical_day_clusters_are_compact_and_stable(
    spark, data_root, tmp_path, iterations
):
    data_dir = f"{data_root}/sf0.01"
    centroids_path = str(tmp_path / "shapes")
    query = f"""
        SELECT scenario_id, component, zone_name, ts::DATE, list(level ORDER BY ts)
        FROM ({POWER_POINTS}) WHERE ts = date_trunc('hour', ts)
        GROUP BY ALL HAVING count(*) = 24 AND max(level) > 0
    """
    day_profiles = {
        row[:4]: np.array(row[4]) / max(row[4]) for row in run_sql(query, data_dir)[1]
    }
    rows = typical_days(
        inputs.read_timeseries_facts(spark, data_dir),
        centroids_path,
        iterations=iterations,
    ).collect()
    assert (
        sorted(row[:4] for row in rows) == sorted(day_profiles) and len(rows) >= 1_000
    )

    vectors = np.array([day_profiles[row[:4]] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(8))
    centroids = np.array(
        [vectors[labels == cluster_no].mean(axis=0) for cluster_no in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = spark.read.parquet(centroids_path).orderBy("cluster_no").collect()
    assert np.allclose([row.mean_shape for row in saved_centroids], centroids)


@pytest.mark.parametrize("distinct_shapes", [1, 3, 8, 9])
def test_clusters_are_empty_only_with_too_few_distinct_profiles(
    spark, tmp_path, distinct_shapes
):
    levels = [0.1] * 60 + [0.1 + 1e-7 * n for n in range(1, distinct_shapes)]
    series = {
        (n, "Wind", "North", "Power"): [
            (hour, 3.0 if hour else level) for hour in range(24)
        ]
        for n, level in enumerate(levels)
    }
    series[0, "Idle", "North", "Power"] = [(hour, 0.0) for hour in range(24)]
    series[0, "Holed", "North", "Power"] = [
        (hour, 1.0 if hour else None) for hour in range(24)
    ]
    rows = typical_days(
        make_readings(spark, series), str(tmp_path / "shapes")
    ).collect()
    assert len(rows) == len(levels)
    assert {row.cluster_no for row in rows} == set(range(min(distinct_shapes, 8)))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_cost_surrogate_beats_mean_baseline_on_holdout(spark, data_root, size):
    runs = cost_surrogate(inputs.figures(spark, f"{data_root}/{size}")).toPandas()
    holdout = runs[runs.is_held_out]
    train_mean = runs[~runs.is_held_out].actual_cost.mean()
    assert (holdout.predicted_cost - holdout.actual_cost).abs().mean() <= 0.2 * (
        train_mean - holdout.actual_cost
    ).abs().mean()


def test_risk_ranks_holdout_failures_above_successes(spark, data_root):
    runs = feasibility_classifier(
        inputs.figures(spark, f"{data_root}/sf0.1")
    ).toPandas()
    holdout = runs[runs.is_held_out]
    margins = (
        holdout[holdout.is_unsolved].risk.to_numpy()[:, None]
        - holdout[~holdout.is_unsolved].risk.to_numpy()
    )
    assert runs.risk.between(0, 1).all()
    assert np.mean(margins > 0) >= 0.9


@pytest.mark.parametrize(
    ("model", "output"),
    [(cost_surrogate, "predicted_cost"), (feasibility_classifier, "risk")],
)
def test_holdout_labels_and_other_indicators_do_not_leak(
    spark, data_root, model, output
):
    plan_facts = inputs.figures(spark, f"{data_root}/sf0.01")
    indicator = F.col("indicator_name")
    is_model_input = (indicator == "Installed size") | (
        (indicator == "Total cost") & (F.col("scenario_id") % 5 != 0)
    )
    masked = plan_facts.withColumn(
        "val", F.when(is_model_input, F.col("val")).otherwise(1.0)
    )
    before, after = (
        dict(collect_sorted_rows(model(df), "scenario_id", output))
        for df in (plan_facts, masked)
    )
    assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-6)


def make_high_cardinality_designs(spark, cost_fn):
    """Build runs drawn from 70 common components plus 3 of 130 rare ones; ``cost_fn`` gets only the rare sizes."""
    rng, plan_rows = np.random.default_rng(7), []
    for run in range(1_000):
        rare_sizes = {
            int(unit_no): rng.uniform(1, 9)
            for unit_no in 70 + rng.choice(130, 3, replace=False)
        }
        sizes = {
            **{unit_no: rng.uniform(1, 9) for unit_no in range(run % 5, 70, 4)},
            **rare_sizes,
        }
        plan_rows += [
            (run, f"Unit {unit_no}", "North", "Installed size", size)
            for unit_no, size in sizes.items()
        ]
        plan_rows.append((run, "System", "Central", "Total cost", cost_fn(rare_sizes)))
    return make_plan_facts(spark, plan_rows)


def test_cost_surrogate_learns_from_rare_components(spark):
    plan_facts = make_high_cardinality_designs(
        spark,
        lambda sizes: sum(unit_no % 2 * 1e3 * size for unit_no, size in sizes.items()),
    )
    holdout = cost_surrogate(plan_facts).where("is_held_out").toPandas()
    mae = (holdout.predicted_cost - holdout.actual_cost).abs().mean()
    assert mae <= 0.05 * (holdout.actual_cost - holdout.actual_cost.mean()).abs().mean()


def test_feasibility_classifier_learns_from_rare_components(spark):
    plan_facts = make_high_cardinality_designs(
        spark, lambda sizes: None if any(unit_no % 7 == 0 for unit_no in sizes) else 1.0
    )
    holdout = feasibility_classifier(plan_facts).where("is_held_out").toPandas()
    assert (
        np.mean(
            holdout[holdout.is_unsolved].risk.to_numpy()[:, None]
            > holdout[~holdout.is_unsolved].risk.to_numpy()
        )
        >= 0.95
    )


def test_models_fall_back_to_training_mean_without_usable_features(spark):
    costs = [
        (n, "System", "Central", "Total cost", val)
        for n, val in [(1, 2.0), (2, 4.0), (3, None), (5, 9.0)]
    ]
    plan_facts = make_plan_facts(
        spark, [*costs, (1, None, None, "Installed size", float("inf"))]
    )
    assert collect_sorted_rows(
        cost_surrogate(plan_facts), "scenario_id", "predicted_cost"
    ) == [(1, 3.0), (2, 3.0), (5, 3.0)]
    assert_same_rows(
        collect_sorted_rows(feasibility_classifier(plan_facts), "risk"), [(1 / 3,)] * 4
    )


def test_flags_injected_anomalies_but_not_large_designs(spark):
    rng = np.random.default_rng(5)
    series, plan_rows = {}, []
    for run in range(60):
        size = 5_000.0 if run == 9 else rng.uniform(10, 100)
        series[run, "Wind", "North", "Power"] = [
            (hour, size * rng.uniform()) for hour in range(48)
        ]
        cost = size * rng.uniform(0.95, 1.05) * {3: 30, 4: 0.001}.get(run, 1)
        plan_rows += [
            (run, "Wind", "North", "Installed size", size),
            (run, "Wind", "North", "Capital cost", cost),
        ]
    # Inject synthetic anomalies.
    series[0, "Wind", "North", "Power"].append((7, 9_999.0))
    series[1, "Wind", "North", "Power"].append((7, float("-inf")))
    series[2, "Wind", "North", "Power"] += [(hour, None) for hour in range(30)]

    scenarios = make_df(
        spark, "scenarios", [(run, "2d", str(run)) for run in range(61)]
    )
    rows = suspect_runs(
        scenarios, make_readings(spark, series), make_plan_facts(spark, plan_rows)
    ).collect()
    assert len(rows) == 61
    assert {
        row.scenario_id: row.reason.split(" of Wind")[0]
        for row in rows
        if row.is_suspect
    } == {
        0: "peak",
        1: "peak",
        2: "share of empty values",
        3: "value",
        4: "value",
    }


def test_small_peer_group_falls_back_to_broader_group_or_leaves_run_unscored(spark):
    plan_rows = [
        (run, "Wind", "North", "Running time", 100.0 + run) for run in range(30)
    ]
    # Inject synthetic outliers.
    plan_rows += [
        (30, "Rare", "North", "Running time", 1e9),
        (31, "Rare", "North", "Running time", 1e12),
    ]
    plan_rows += [
        (run, "Wind", "North", "Noise", 1e9 if run == 40 else 100.0)
        for run in range(32, 41)
    ]
    scenarios = make_df(
        spark, "scenarios", [(run, "2d", str(run)) for run in range(42)]
    )
    runs = sorted(
        suspect_runs(
            scenarios, make_readings(spark, {}), make_plan_facts(spark, plan_rows)
        ).collect()
    )
    assert [run.is_suspect for run in runs] == [False] * 30 + [True] * 2 + [None] * 10
    assert (
        runs[31].score == pytest.approx(1_000 * runs[30].score, rel=1e-3)
        and runs[40].unjudged == 1
    )
