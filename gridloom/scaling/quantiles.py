"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import ceil_div
from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import oversized_groups, with_position


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each group's ``group_size`` n and ``picks``, with one value for each of the ascending ``percentiles``.

    Uses the nearest-rank method: percentile p is the value at ascending rank ``max(ceil(p * n / 100), 1)``.
    Groups are counted first. Those that fit in one task are sorted in memory, and the rest are
    ranked across the cluster. Keys and values must not be null.
    """
    values = materialize(df.select(*keys, value.alias("value")), "values")
    large_groups = oversized_groups(values, keys, rows_per_task)
    tasks = estimate_fact_tasks(df)
    if large_groups.isEmpty():
        return _percentiles_in_memory(values, keys, percentiles, tasks)
    large_groups = materialize(large_groups, "large-groups")
    small_stats = _percentiles_in_memory(
        lookup_join(values, large_groups, keys, "left_anti", tasks=tasks),
        keys,
        percentiles,
        tasks,
    )
    large_stats = _percentiles_by_rank(
        lookup_join(values, large_groups, keys, tasks=tasks),
        keys,
        percentiles,
        rows_per_task,
    )
    return small_stats.unionByName(large_stats)


def _percentile_rank(percent: int) -> Column:
    return F.greatest(ceil_div(F.col("group_size") * percent, 100), F.lit(1))


def _percentiles_in_memory(
    values: DataFrame, keys: Sequence[str], percentiles: Sequence[int], tasks: int
) -> DataFrame:
    groups = (
        values.repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("group_size"),
            F.sort_array(F.collect_list("value")).alias("ordered"),
        )
    )
    percentile_values = [
        F.element_at("ordered", _percentile_rank(percent).cast("int"))
        for percent in percentiles
    ]
    return groups.select(
        *keys, "group_size", F.array(*percentile_values).alias("picks")
    )


def _percentiles_by_rank(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    rows_per_task: int,
) -> DataFrame:
    value_counts = materialize(
        values.groupBy(*keys, "group_size", "value").count(), "value-counts"
    )
    ranked = with_position(
        value_counts, keys, ["value"], "below", F.col("count"), rows_per_task
    )
    percentile_values = [
        F.max(F.when(F.col("below") < _percentile_rank(percent), F.col("value")))
        for percent in percentiles
    ]
    return ranked.groupBy(*keys, "group_size").agg(
        F.array(*percentile_values).alias("picks")
    )
