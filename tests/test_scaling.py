"""Tests for large-data and skew-handling code paths, triggered by low thresholds and verified by brute force."""

from __future__ import annotations

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridloom.operators.scenarios import assign_scenario_ids
from gridloom.scaling.components import connected_components
from gridloom.scaling.joins import (
    block_lookup_join,
    lookup_join,
    sparse_lookup_join,
    estimate_task_count,
)
from gridloom.scaling.quantiles import order_statistics
from gridloom.scaling.scratch import (
    checkpoint_dir,
    materialize,
    scratch_path,
    scratch_scope,
)
from gridloom.scaling.windows import (
    BLOCK,
    with_position,
    with_preceding,
    with_preceding_total,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.samples import make_df

SCHEMA = "key string, place bigint, val double"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    return [
        (rng.choice(keys), 3 * n - 200, rng.choice([None, None, 1.0, n % 17]))
        for n in range(400)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(strict_spark, skewed, how):
    df = make_df(strict_spark, SCHEMA, skewed).repartition(6, "place")
    lookup_df = make_df(
        strict_spark,
        "key string, tag bigint",
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
    )
    assert_same_rows(
        collect_sorted_rows(lookup_join(df, lookup_df, ["key"], how, 20)),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_join_matches_plain_join(strict_spark, skewed, how):
    df = make_df(strict_spark, SCHEMA, skewed)
    lookup_df = strict_spark.createDataFrame(
        [(1, "x"), (1, "y"), (2, "z"), (-200, None), (None, "n")],
        "place int, tag string",
    )
    assert_same_rows(
        collect_sorted_rows(sparse_lookup_join(df, lookup_df, ["place"], how)),
        collect_sorted_rows(df.join(lookup_df, "place", how)),
    )


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_block_lookup_join_matches_left_join(strict_spark, skewed, rows_per_task):
    df = make_df(
        strict_spark, SCHEMA, [*skewed, *skewed[:50], ("a", None, 1.0)]
    ).repartition(6)
    lookup_rows = [
        (key, position, position * 2) for key, position, _ in skewed[::3]
    ] + [("a", None, 0), ("z", 1, 1)]
    lookup_df = make_df(
        strict_spark, "key string, place bigint, tag bigint", lookup_rows
    )
    assert_same_rows(
        collect_sorted_rows(
            block_lookup_join(
                df, lookup_df, ["key"], "place", rows_per_task=rows_per_task
            )
        ),
        collect_sorted_rows(df.join(lookup_df, ["key", "place"], "left")),
    )


def test_salted_lookup_join_spreads_identical_rows_across_partitions(static_spark):
    df = static_spark.range(800, numPartitions=8).select(
        F.least("id", F.lit(0)).alias("key")
    )
    joined = lookup_join(
        df, static_spark.range(2).toDF("key"), ["key"], rows_per_task=100
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 300


def test_salted_lookup_join_splits_thousands_of_hot_keys(static_spark):
    df = static_spark.range(24_000, numPartitions=8).select(
        (F.col("id") % 3_000).alias("key")
    )
    lookup_df = static_spark.range(3_000).select(F.col("id").cast("int").alias("key"))
    joined = lookup_join(df, lookup_df, ["key"], rows_per_task=1).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = joined.groupBy("key").agg(
        F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")
    )
    assert key_stats.filter("rows = 8 AND tasks > 1").count() == 3_000


def test_estimate_task_count_handles_joins_and_unknown_sizes(static_spark):
    df = static_spark.range(1_000_000)
    assert (
        estimate_task_count(df, 100_000) == 80
        and estimate_task_count(df.join(df, "id"), 100_000) == 160
    )
    assert (
        estimate_task_count(static_spark.createDataFrame([(1,)], "id bigint"), 100_000)
        == 16
    )


@pytest.mark.parametrize("block_size", [1, 40, 10_000])
def test_blockwise_windows_match_plain_windows(spark, skewed, block_size):
    df = make_df(spark, SCHEMA, skewed)
    block = F.floor(F.col("place") / block_size)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        collect_sorted_rows(
            with_preceding(df, ["key"], "place", block, last=F.col("val")).drop(BLOCK)
        ),
        collect_sorted_rows(
            df.withColumn(
                "last", F.last("val", ignorenulls=True).over(preceding_window)
            )
        ),
    )
    assert_same_rows(
        collect_sorted_rows(
            with_preceding_total(
                df, ["key"], ["place"], block, total=F.col("val")
            ).drop(BLOCK)
        ),
        collect_sorted_rows(
            df.withColumn(
                "total", F.coalesce(F.sum("val").over(preceding_window), F.lit(0))
            )
        ),
    )


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_with_position_matches_row_number_for_any_task_size(
    spark, skewed, rows_per_task
):
    df = make_df(spark, SCHEMA, skewed)
    position = (
        F.row_number().over(Window.partitionBy("key").orderBy("val", "place")) - 1
    )
    assert_same_rows(
        collect_sorted_rows(
            with_position(
                df, ["key"], ["val", "place"], "position", rows_per_task=rows_per_task
            )
        ),
        collect_sorted_rows(df.withColumn("position", position)),
    )


@pytest.mark.parametrize("rows_per_task", [3, 40, 10_000])
def test_order_statistics_are_exact_for_groups_of_any_size(
    spark, skewed, rows_per_task
):
    percentiles, groups = [0, 10, 35, 50, 100], {}
    for key, _, val in skewed:
        if key is not None and val is not None:
            groups.setdefault(key, []).append(val)
    expected = [
        (
            key,
            len(vals),
            [
                sorted(vals)[max(math.ceil(p * len(vals) / 100), 1) - 1]
                for p in percentiles
            ],
        )
        for key, vals in groups.items()
    ]
    result = order_statistics(
        make_df(spark, SCHEMA, skewed).dropna(),
        ["key"],
        F.col("val"),
        percentiles,
        rows_per_task,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 600)],
        (9_000, 9_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(120)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", edges), links_per_task
            )
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [30, 10_000])
def test_scenario_ids_are_assigned_in_key_order_for_any_task_size(spark, rows_per_task):
    keys = [("1y", str(n)) for n in range(200)]
    result = assign_scenario_ids(
        make_df(spark, "duration string, scenario string", keys).repartition(5),
        200,
        41,
        rows_per_task,
    )
    assert collect_sorted_rows(result) == [
        (*key, scenario_id) for scenario_id, key in enumerate(sorted(keys), start=42)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    assert scratch_path(spark, "table").startswith(checkpoint_dir(spark))
    with scratch_scope(spark):
        part_file = Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert part_file.exists()
    assert not part_file.exists()


def test_checkpoint_dir_raises_on_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
