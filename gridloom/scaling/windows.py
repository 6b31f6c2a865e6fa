"""Window computations over groups of any size.

A plain window processes each group in a single task. Here each group is split into ordered *blocks*,
such as the weeks of a series or the line ranges of a file. Blocks are processed in parallel, and each
starts with one carry-over row that aggregates all preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.scratch import materialize

# Results keep this column and are partitioned by it and the keys, so later steps can reuse the partitioning.
BLOCK = "block_no"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    tasks: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add, for each of ``values``, the last non-null value among the group's preceding rows.

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in that order. ``tasks`` sets
    the partition count. Input already partitioned that way by the keys and ``BLOCK`` is not reshuffled.
    """
    return _aggregate_preceding_rows(
        df,
        keys,
        [order_by],
        block,
        values,
        sum_up=lambda value: F.max_by(
            value, F.when(value.isNotNull(), F.col(order_by))
        ),
        fold=lambda value: F.last(value, ignorenulls=True),
        tasks=tasks,
    )


def with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    tasks: int | None = None,
    **weights: Column,
) -> DataFrame:
    """Add, for each of ``weights``, its running total over the group's preceding rows (0 for the first row).

    See ``with_preceding`` for ``tasks``.
    """
    totals = _aggregate_preceding_rows(
        df, keys, order_by, block, weights, sum_up=F.sum, fold=F.sum, tasks=tasks
    )
    return totals.withColumns({name: F.coalesce(name, F.lit(0)) for name in weights})


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    weight: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    most_rows: float = math.inf,
) -> DataFrame:
    """Add the count, or total ``weight``, of the group's preceding rows for an arbitrary ordering.

    Use this for orderings without natural blocks. If any group is too large for one task, blocks come
    from a range partitioning, which is materialised because its sampled boundaries are non-deterministic.
    ``df`` is read more than once, so materialise it first if it is expensive to compute. ``most_rows`` is a
    known upper bound on its row count, which can avoid the pass that counts the groups.
    """
    weight = F.lit(1) if weight is None else weight
    if (
        most_rows <= rows_per_task
        or oversized_groups(df, keys, rows_per_task).isEmpty()
    ):
        preceding_rows = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS)
        )
        return df.withColumn(
            output_column, F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
        )
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    totals = with_preceding_total(
        partitioned, keys, order_by, F.col("_range"), **{output_column: weight}
    )
    return totals.drop("_range", BLOCK)


def oversized_groups(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the keys and ``group_size`` of groups with more than ``rows_per_task`` rows."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    return sizes.filter(F.col("group_size") > rows_per_task)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    values: Mapping[str, Column],
    sum_up: Callable[[Column], Column],
    fold: Callable[[Column], Column],
    tasks: int | None = None,
) -> DataFrame:
    data_rows = df.withColumns({**values, BLOCK: block, "_carried": F.lit(False)})

    preceding_blocks = (
        Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(*_PRECEDING_ROWS)
    )
    carry_rows = (
        data_rows.groupBy(*keys, BLOCK)
        .agg(*[sum_up(F.col(name)).alias(name) for name in values])
        .withColumns(
            {name: fold(F.col(name)).over(preceding_blocks) for name in values}
        )
        .withColumn("_carried", F.lit(True))
    )
    if tasks:
        data_rows, carry_rows = (
            side.repartition(tasks, *keys, BLOCK) for side in (data_rows, carry_rows)
        )

    block_window = Window.partitionBy(*keys, BLOCK).orderBy(
        F.desc("_carried"), *order_by
    )
    preceding_rows = block_window.rowsBetween(*_PRECEDING_ROWS)
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({name: fold(F.col(name)).over(preceding_rows) for name in values})
        .filter(~F.col("_carried"))
        .drop("_carried")
    )
