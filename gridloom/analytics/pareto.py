"""Non-dominated sorting of scenarios into Pareto layers by cost and emissions.

The sequential algorithm is a sweep: visit the points in cost order, track the minimum emissions of each
layer, and assign each point to the first layer that does not dominate it. To distribute the sweep, each
duration's points are ranked on both axes and partitioned into a square grid. A cell depends only on the
cells to its left and below, so cells on the same diagonal run in parallel. Each cell passes on its
*boundaries*: where every layer starts along its right and top edges. A duration with a g-by-g grid
takes 2g - 1 rounds.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import EMISSIONS, TOTAL_COST, get_system_figure
from gridloom.filesystem import escape_glob
from gridloom.functions.times import ceil_div, floor_div
from gridloom.functions.values import is_finite
from gridloom.operators.stacking import union_by_name
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize, scratch_path, write_table
from gridloom.scaling.tasks import register_pickle_by_value
from gridloom.scaling.windows import with_position

register_pickle_by_value(__name__)

_POINT, _FROM_LEFT, _FROM_BELOW = range(3)
_CELL_KEYS = ["duration", "grid_size", "cell_x", "cell_y"]
_ITEM_COLUMNS = ["role", "x", "y", "layer_no"]
_SCHEMA = (
    "duration string, grid_size bigint, cell_x bigint, cell_y bigint, "
    "role bigint, x bigint, y bigint, layer_no bigint"
)

# Sentinel rank, lower than every rank in the current cell.
_OUTSIDE = -1


def compute_pareto_layers(
    scenarios: DataFrame, figures: DataFrame, points_per_cell: int = 1_000_000
) -> DataFrame:
    """Assign each solved scenario a Pareto layer among scenarios of the same duration. Layer 1 is non-dominated."""
    point_keys = ["duration", "total_cost", "emissions"]
    solved = (
        get_system_figure(figures, TOTAL_COST, "total_cost")
        .join(get_system_figure(figures, EMISSIONS, "emissions"), "scenario_id")
        .filter(is_finite(F.col("total_cost")) & is_finite(F.col("emissions")))
        .join(scenarios, "scenario_id")
    )
    solved = materialize(solved.select("scenario_id", *point_keys), "solved")

    # Break ties on each axis with the other, so a point dominates if and only if both its ranks are lower.
    ranked = solved.select(*point_keys).distinct()
    for rank_col, order_cols in [
        ("x", ["total_cost", "emissions"]),
        ("y", ["emissions", "total_cost"]),
    ]:
        ranked = with_position(
            ranked, ["duration"], order_cols, rank_col, rows_per_task=points_per_cell
        )
    ranked = materialize(ranked, "ranked")

    layers = ranked.join(_sweep_grid(ranked, points_per_cell), ["duration", "x"])
    return solved.join(layers, point_keys).select(
        "scenario_id", *point_keys, F.col("layer_no").cast("int")
    )


def _sweep_grid(ranked: DataFrame, points_per_cell: int) -> DataFrame:
    grids = ranked.groupBy("duration").agg(
        ceil_div(F.count("*"), points_per_cell).alias("grid_size")
    )
    cells = lookup_join(ranked, grids, ["duration"]).select(
        "duration",
        "grid_size",
        floor_div(F.col("x"), points_per_cell).alias("cell_x"),
        floor_div(F.col("y"), points_per_cell).alias("cell_y"),
        F.lit(_POINT).cast("long").alias("role"),
        "x",
        "y",
        F.lit(0).cast("long").alias("layer_no"),
    )
    max_grid_size = grids.agg(F.max("grid_size")).first()[0] or 1
    diagonal_no = F.col("diagonal_no")
    cells = cells.withColumn("diagonal_no", F.col("cell_x") + F.col("cell_y"))
    if max_grid_size > 1:
        cells = materialize(cells.repartition(*_CELL_KEYS), "cells", "diagonal_no")

    output_path = scratch_path(ranked.sparkSession, "layers")
    boundaries = []
    for diagonal in range(2 * max_grid_size - 1):
        round_input = union_by_name(
            [cells.filter(diagonal_no == diagonal), *boundaries]
        )
        round_output = write_table(
            round_input.groupBy(*_CELL_KEYS).applyInArrow(_sweep_cell, _SCHEMA),
            f"{output_path}/round={diagonal}",
        )
        boundaries = [round_output.filter(F.col("role") != _POINT)]
    all_rounds = ranked.sparkSession.read.schema(_SCHEMA).parquet(
        escape_glob(output_path)
    )
    return all_rounds.filter(F.col("role") == _POINT).select(
        "duration", "x", "layer_no"
    )


def _sweep_cell(cell: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
    """Assign layers to one cell's points and emit boundary rows for the cells to its right and above."""
    duration, grid_size, cell_x, cell_y = (field.as_py() for field in cell)
    sorted_items = items.select(_ITEM_COLUMNS).sort_by(
        [("x", "ascending"), ("layer_no", "ascending")]
    )
    role, x, y, layer = (column.to_numpy() for column in sorted_items.columns)
    num_from_left = np.count_nonzero(role == _FROM_LEFT)
    # layer_min_y[i] is the running minimum y of layer base_layer + i.
    # Layers up to base_layer dominate the whole cell.
    base_layer, layer_min_y = (
        (layer[0], y[:num_from_left].tolist()) if num_from_left else (0, [_OUTSIDE])
    )
    num_initial_layers = len(layer_min_y)
    is_point = role[num_from_left:] == _POINT
    x = x[num_from_left:]
    y = y[num_from_left:]
    layer_offsets = _assign_layers(
        layer_min_y, y, np.where(is_point, _OUTSIDE, layer[num_from_left:] - base_layer)
    )

    # A layer that first appears in this cell starts at the first item that reaches it.
    new_offsets = np.arange(num_initial_layers, len(layer_min_y))
    start_x = x[np.searchsorted(np.maximum.accumulate(layer_offsets), new_offsets)]
    active_offsets = np.arange(bisect_left(layer_min_y, 0) - 1, len(layer_min_y))
    outputs = [
        (
            cell_x,
            cell_y,
            _POINT,
            x[is_point],
            y[is_point],
            base_layer + layer_offsets[is_point],
        ),
        (cell_x, cell_y + 1, _FROM_BELOW, start_x, _OUTSIDE, base_layer + new_offsets),
        (
            cell_x + 1,
            cell_y,
            _FROM_LEFT,
            _OUTSIDE,
            np.array(layer_min_y)[active_offsets],
            base_layer + active_offsets,
        ),
    ]
    columns = np.hstack(
        [
            np.broadcast_arrays(grid_size, *output)
            for output in outputs
            if max(output[:2]) < grid_size
        ]
    )
    return pa.table(
        [pa.repeat(pa.scalar(duration, pa.string()), columns.shape[1]), *columns],
        [*_CELL_KEYS, *_ITEM_COLUMNS],
    )


def _assign_layers(
    layer_min_y: list[int], y_ranks: np.ndarray, preassigned: np.ndarray
) -> np.ndarray:
    """Return each item's layer offset, updating ``layer_min_y`` in place.

    An item keeps its ``preassigned`` offset unless that is ``_OUTSIDE``, in which case it is assigned to
    the first layer whose minimum y is at least the item's y.
    """
    layer_offsets = preassigned.tolist()
    for idx, y in enumerate(y_ranks.tolist()):
        if layer_offsets[idx] == _OUTSIDE:
            layer_offsets[idx] = bisect_left(layer_min_y, y)
        layer_min_y[layer_offsets[idx] : layer_offsets[idx] + 1] = (y,)
    return np.array(layer_offsets, np.int64)
