"""Find strongly correlated series within each scenario and zone.

Two series are compared only at their shared timestamps, so no index can prune pairs in advance. The
comparison is therefore a blocked matrix product: a zone's series are hashed into *tiles* and its
timestamps into *slices*, and each task compares two tiles on one slice. The per-slice moment matrices
are merged for each tile pair, and only the series pairs that meet the thresholds are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.analytics.points import get_points
from gridloom.functions.times import ceil_div
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.tasks import register_pickle_by_value
from gridloom.schemas import SERIES_KEY

register_pickle_by_value(__name__)

_POINTS_PER_TILE = 500_000

# Guards against cancellation: recompute a pair from its points if centring leaves less than this
# fraction of a sum of squares.
_MIN_VARIANCE_RATIO = 1e-4

_ZONE_KEYS = ["scenario_id", "zone_name"]
_TILE_PAIR_KEYS = [*_ZONE_KEYS, "low_tile", "high_tile"]
_MOMENTS_SCHEMA = pa.schema(
    {
        "scenario_id": pa.int64(),
        "zone_name": pa.string(),
        "low_tile": pa.int64(),
        "high_tile": pa.int64(),
        "labels": pa.list_(pa.list_(pa.string())),
        "moments": pa.binary(),
    }
)
_PAIRS_SCHEMA = pa.schema(
    {
        "scenario_id": pa.int64(),
        **dict.fromkeys(
            ["zone_name", "component_a", "parameter_a", "component_b", "parameter_b"],
            pa.string(),
        ),
        "shared_points": pa.int64(),
        "pearson_r": pa.float64(),
    }
)


class _Moments(NamedTuple):
    """Sorted series labels and five stacked matrices of pairwise statistics.

    Entry (i, j) covers the timestamps shared by series i and j. The matrices hold, in order: the count,
    a reference value from i, the offset from that reference to the mean of i, the centred sum of squares
    of i, and the centred sum of cross-products. Storing the mean as a reference plus an offset preserves
    precision for series far from zero.
    """

    labels: list[tuple[str, str]]
    matrices: np.ndarray


def correlated_series(
    readings: DataFrame,
    min_points: int = 12,
    min_correlation: float = 0.95,
    series_per_tile: int = 256,
    points_per_slice: int = 50_000,
) -> DataFrame:
    """Find series pairs whose absolute Pearson correlation is at least ``min_correlation``.

    Correlation is computed over shared timestamps, and a pair must have at least ``min_points`` of them.
    The result is exact regardless of tile and slice sizes.
    """

    def correlate_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _select_correlated_pairs(
            key, _compute_block_moments(block), min_points, min_correlation
        )

    def compute_slice_moments(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        labels, matrices = _compute_block_moments(block)
        return pa.table(
            [*([field] for field in key[:4]), [labels], [matrices.tobytes()]],
            schema=_MOMENTS_SCHEMA,
        )

    def merge_and_correlate(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slice_moments = (
            _deserialize_moments(*row)
            for batch in batches
            for row in zip(batch["labels"], batch["moments"])
        )
        yield from _select_correlated_pairs(
            key, reduce(_merge, slice_moments), min_points, min_correlation
        ).to_batches()

    grids = _plan_tile_grids(readings, series_per_tile, points_per_slice)
    output_schema = from_arrow_schema(_PAIRS_SCHEMA)
    is_sliced = F.col("slices") > 1
    unsliced_pairs = (
        _replicate_to_blocks(readings, grids.where(~is_sliced))
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(correlate_block, output_schema)
    )
    if grids.where(is_sliced).isEmpty():
        return unsliced_pairs
    slice_groups = _replicate_to_blocks(readings, grids.where(is_sliced)).groupBy(
        *_TILE_PAIR_KEYS, "slice_no"
    )
    partial_moments = slice_groups.applyInArrow(
        compute_slice_moments, from_arrow_schema(_MOMENTS_SCHEMA)
    )
    return unsliced_pairs.union(
        partial_moments.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
            merge_and_correlate, output_schema
        )
    )


def _plan_tile_grids(
    readings: DataFrame, series_per_tile: int, points_per_slice: int
) -> DataFrame:
    num_slices = ceil_div(F.max("count"), points_per_slice)
    tiles_by_volume = ceil_div(F.sum("count"), num_slices * _POINTS_PER_TILE)
    grids = (
        readings.groupBy(*SERIES_KEY)
        .count()
        .groupBy(*_ZONE_KEYS)
        .agg(
            F.greatest(ceil_div(F.count("*"), series_per_tile), tiles_by_volume).alias(
                "tiles"
            ),
            num_slices.alias("slices"),
            F.sum("count").alias("count"),
        )
    )
    return materialize(grids, "grids")


def _replicate_to_blocks(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Replicate each point once for every tile pair in its zone that includes the point's tile."""
    return (
        lookup_join(get_points(readings), grids, _ZONE_KEYS, key_counts=grids)
        .withColumn(
            "tile", F.pmod(F.xxhash64("component", "parameter_name"), F.col("tiles"))
        )
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            *SERIES_KEY,
            "ts",
            "val",
            "tile",
            "other_tile",
            F.least("tile", "other_tile").alias("low_tile"),
            F.greatest("tile", "other_tile").alias("high_tile"),
            F.pmod(F.xxhash64("ts"), F.col("slices")).alias("slice_no"),
        )
    )


def _compute_block_moments(block: pa.Table) -> _Moments:
    """Compute the pairwise moments of a block. Pairs that belong to other blocks get a count of 0."""
    labels, first_rows, values = _pivot(block)
    tile, other_tile = (
        block[name].to_numpy()[first_rows] for name in ("tile", "other_tile")
    )
    in_block = other_tile[:, None] == tile

    # Centre each series on one of its own values so that a constant series sums to exactly zero.
    present = ~np.isnan(values)
    medians = np.nan_to_num(
        np.sort(values, axis=1)[np.arange(len(values)), present.sum(axis=1) // 2]
    )[:, None]
    centred = np.nan_to_num(values - medians)
    present = present.astype(float)
    count = present @ present.T
    sums = centred @ present.T
    sum_squares = centred**2 @ present.T
    mean_offsets = sums / np.maximum(count, 1)
    cross_products = centred @ centred.T - sums * mean_offsets.T
    matrices = np.stack(
        np.broadcast_arrays(
            count * in_block,
            medians,
            mean_offsets,
            sum_squares - sums * mean_offsets,
            cross_products,
        )
    )

    is_stable = matrices[3] >= _MIN_VARIANCE_RATIO * sum_squares
    unstable_a, unstable_b = np.nonzero(
        np.triu(in_block & (count > 0) & ~(is_stable & is_stable.T), 1)
    )
    batch_size = max(250_000 // values.shape[1], 1)
    for start in range(0, len(unstable_a), batch_size):
        a = unstable_a[start : start + batch_size]
        b = unstable_b[start : start + batch_size]
        matrices[1:, a, b], matrices[1:, b, a] = _compute_pair_moments(
            np.stack([values[a], values[b]])
        )
    return _Moments(labels, matrices)


def _pivot(block: pa.Table) -> tuple[list[tuple[str, str]], np.ndarray, np.ndarray]:
    """Pivot a block into a series-by-timestamp matrix, with NaN for missing points.

    Returns the sorted series labels, the index of each series' first row in the block, and the matrix.
    """
    components, parameters = (
        block[name].combine_chunks().dictionary_encode()
        for name in ("component", "parameter_name")
    )
    codes = (
        components.indices.to_numpy() * len(parameters.dictionary)
        + parameters.indices.to_numpy()
    )
    _, first_rows, series_idx = np.unique(codes, return_index=True, return_inverse=True)
    labels = list(
        zip(
            components.take(first_rows).to_pylist(),
            parameters.take(first_rows).to_pylist(),
        )
    )

    # Drop timestamps found in only one series: they cannot affect any pair, and jitter could produce very many.
    _, time_idx, series_counts = np.unique(
        block["ts"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = series_counts > 1
    row_mask = is_shared[time_idx]
    values = np.full((len(labels), max(is_shared.sum(), 1)), np.nan)
    values[series_idx[row_mask], (is_shared.cumsum() - 1)[time_idx[row_mask]]] = block[
        "val"
    ].to_numpy()[row_mask]

    order = sorted(range(len(labels)), key=labels.__getitem__)
    return sorted(labels), first_rows[order], values[order]


def _compute_pair_moments(pair_values: np.ndarray) -> np.ndarray:
    """Compute all moments except the count for both series in each pair, over their shared timestamps."""
    both_present = ~np.isnan(pair_values).any(axis=0)
    min_values = np.where(both_present, pair_values, np.inf).min(axis=2, keepdims=True)
    mean_offsets = np.where(both_present, pair_values - min_values, 0.0).sum(
        axis=2, keepdims=True
    ) / both_present.sum(axis=1, keepdims=True)
    centred = np.where(both_present, pair_values - min_values - mean_offsets, 0.0)
    sum_squares = (centred**2).sum(axis=2)
    cross_products = (centred * centred[::-1]).sum(axis=2)
    return np.stack(
        [min_values[..., 0], mean_offsets[..., 0], sum_squares, cross_products], axis=1
    )


def _deserialize_moments(labels: pa.ListScalar, moments: pa.BinaryScalar) -> _Moments:
    return _Moments(
        list(map(tuple, labels.as_py())),
        np.frombuffer(moments.as_buffer()).reshape(5, len(labels), -1),
    )


def _merge(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two slices, correcting the centred sums for the difference between their means."""
    labels = sorted({*left.labels, *right.labels})
    label_to_idx = {label: idx for idx, label in enumerate(labels)}
    a, b = np.zeros((2, 5, len(labels), len(labels)))
    for aligned, moments in ((a, left), (b, right)):
        indices = np.array([label_to_idx[label] for label in moments.labels])
        aligned[:, indices[:, None], indices] = np.where(
            moments.matrices[0] > 0, moments.matrices, 0.0
        )

    a[1:3] = np.where(a[0] > 0, a[1:3], b[1:3])
    count = a[0] + b[0]
    delta = (b[1] - a[1]) + (b[2] - a[2])
    mean_update = delta * b[0] / np.maximum(count, 1)
    sum_squares = a[3] + b[3] + a[0] * mean_update * delta
    cross_products = a[4] + b[4] + a[0] * mean_update * delta.T
    return _Moments(
        labels, np.stack([count, a[1], a[2] + mean_update, sum_squares, cross_products])
    )


def _select_correlated_pairs(
    key: tuple[pa.Scalar, ...],
    moments: _Moments,
    min_points: int,
    min_correlation: float,
) -> pa.Table:
    count, _, _, sum_squares, cross_products = moments.matrices
    norms = np.sqrt(np.maximum(sum_squares, 0))
    norms = norms * norms.T
    pearson = np.divide(
        cross_products, norms, out=np.full_like(cross_products, np.nan), where=norms > 0
    )
    a, b = np.nonzero(
        np.triu((count >= max(min_points, 1)) & (np.abs(pearson) >= min_correlation), 1)
    )
    label_columns = [pa.array(names, pa.string()) for names in zip(*moments.labels)]
    columns = [
        *(pa.repeat(field, len(a)) for field in key[:2]),
        *(column.take(indices) for indices in (a, b) for column in label_columns),
        count[a, b].astype(np.int64),
        pearson[a, b].clip(-1, 1),
    ]
    return pa.table(columns, schema=_PAIRS_SCHEMA)
