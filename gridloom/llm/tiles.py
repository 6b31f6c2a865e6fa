"""Find connected components within groups of any size, without enumerating all pairs.

A *tile* is a subset of a group that fits in one task. Within a tile, a flood fill compares members to find
the components and emits at most one edge per member. Member DataFrames have ``group``, ``node`` and ``weight``
columns. Tile DataFrames have ``tile``, ``node`` and ``label`` columns; nodes share a label if they are
already known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize

# A matcher takes a tile's payloads and returns a predicate that compares one row against an array of other rows.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Fraction of a tile's capacity used for randomly sampled pivots.
_PIVOT_SHARE = 1 / 32


def with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column with each node's root in ``components``, defaulting to the node itself."""
    return (
        nodes.join(components, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def build_pivot_tiles(
    members: DataFrame, groups: DataFrame, capacity: int
) -> DataFrame:
    """Hash-partition each group into ``ceil(total / capacity)`` tiles, at a cost linear in the group size.

    This fully resolves a group that fits in one tile. In larger groups, the ``centre`` and a few sampled
    members are replicated to every tile as pivots, which link the large components across tiles.
    ``groups`` provides each group's ``centre`` and ``total`` weight.
    """
    n_tiles = F.ceil(F.col("total") / capacity)
    is_sampled = F.xxhash64(
        "node", "group"
    ) / 2.0**64 + 0.5 < _PIVOT_SHARE * capacity / F.col("total")
    all_blocks = F.sequence(F.lit(0).cast("long"), n_tiles - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("node"), n_tiles))
    blocks = F.when(
        is_sampled | (F.col("node") == F.col("centre")), all_blocks
    ).otherwise(assigned_block)
    assignments = lookup_join(members, groups, ["group"]).withColumn(
        "block", F.explode(blocks)
    )
    return assignments.select(
        F.xxhash64("group", "block").alias("tile"), "node", F.col("node").alias("label")
    )


def build_cross_label_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles so that every pair of group members with different labels shares a tile.

    Members with the group's highest-weight label need not be compared with each other. The cost is therefore
    the group size times the number of ``capacity``-sized blocks filled by the remaining members, and is zero
    for single-label groups.
    """
    label_stats = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    mixed_groups = label_stats.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        F.ceil(F.max("weight") / capacity).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("other_blocks"),
        F.sum("count").alias("count"),
    )
    mixed_groups = materialize(
        mixed_groups.filter(F.col("other_blocks") > 0), "mixed-groups"
    )

    is_main = F.col("label") == F.col("main")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, other_blocks + F.pmod(node_hash, "main_blocks")).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partners = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_main, other_blocks).otherwise(other_blocks + F.col("main_blocks"))
        - 1,
    )
    assignments = lookup_join(
        members, mixed_groups, ["group"], key_counts=mixed_groups
    ).withColumn("block", block)
    block_pairs = assignments.withColumn("partner", F.explode(partners)).filter(
        F.col("partner") != F.col("block")
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.select(tile.alias("tile"), "node", "label")


def link_tiles(tiles: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(node, root)`` edges between the labels that ``matcher`` connects in any tile.

    ``payloads`` has two columns: ``node`` and the binary value that the matcher reads.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, key=itemgetter(0)):
            _, labels, tile_payloads = zip(*tile_rows)
            unique_labels, label_indices = np.unique(labels, return_inverse=True)
            roots = unique_labels[flood_fill(label_indices, matcher(tile_payloads))]
            if (is_merged := roots != unique_labels).any():
                yield pa.record_batch(
                    {"node": unique_labels[is_merged], "root": roots[is_merged]}
                )

    joined = tiles.join(payloads.toDF("node", "payload"), "node").select(
        "tile", "label", "payload"
    )
    return (
        joined.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, "node long, root long")
    )


def flood_fill(
    labels: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Map each label, numbered from 0, to the root label of its connected component.

    A visited row is compared only with unvisited rows, so a group of duplicates takes linear time. Rare
    labels are processed first, which leaves no comparisons for the rows of the most frequent label.
    """
    label_counts = np.bincount(labels)
    roots = np.full(len(label_counts), -1)
    unvisited = np.argsort(label_counts[labels], kind="stable")
    while len(unvisited):
        matched_labels = root = labels[unvisited[0]]
        frontier: list[int] = []
        while True:
            if np.size(matched_labels):
                roots[matched_labels] = root
                is_visited = roots[labels[unvisited]] >= 0
                frontier += unvisited[is_visited].tolist()
                unvisited = unvisited[~is_visited]
            if not frontier or not len(unvisited):
                break
            matched_labels = labels[unvisited[matches(frontier.pop(), unvisited)]]
    return roots
