"""Candidate generation with an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree reads the signatures from a different offset and is represented by their sort order. A *region*
is an LSH bucket: a subtree at the minimum search depth. Within a region the depth is adaptive: an entry's
prefix is extended until few other entries share it. Its candidates are those entries and its neighbour in
sort order, which has the longest common prefix. A pair is kept if enough positions of the full signatures
match.

This searches large regions in linear time. To preserve recall, any region that still spans several
connected components is then searched exhaustively, comparing only entries from different components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.tiles import (
    build_cross_label_tiles,
    link_tiles,
    with_component_labels,
)
from gridloom.scaling.components import connected_components, build_star_edges
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize

# Number of tree levels below the region depth.
_LEVELS = 12

_MAX_REGION_DEPTH = 8


@dataclass(frozen=True)
class LSHForest:
    """LSH forest configuration with a false negative rate of about ``miss`` at Jaccard similarity ``percent``.

    The rate is much lower for more similar pairs. A leaf has at most ``leaf_size`` entries, and a task
    that searches a region exhaustively holds about twice ``block_size`` entries.
    """

    percent: int = 75
    trees: int = 48
    miss: float = 1e-5
    leaf_size: int = 8
    block_size: int = 2_000
    seed: int = 0

    @property
    def region_depth(self) -> int:
        """Maximum prefix length that keeps the false negative rate within ``miss``."""
        depths = range(1, _MAX_REGION_DEPTH + 1)
        valid_depths = [
            depth
            for depth in depths
            if (1 - (self.percent / 100) ** depth) ** self.trees <= self.miss
        ]
        if not valid_depths:
            raise ValueError(f"too few trees for {self}")
        return valid_depths[-1]

    @property
    def signature_size(self) -> int:
        return self.trees * self.region_depth

    @property
    def least_agreement(self) -> int:
        """High-probability lower bound on matching signature positions for a pair at the similarity threshold."""
        similarity = self.percent / 100
        stddev = math.sqrt(self.signature_size * similarity * (1 - similarity))
        return math.floor(
            self.signature_size * similarity
            - stddev * math.sqrt(-2 * math.log(self.miss))
        )


def find_candidate_groups(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Assign similar nodes to the same ``group``. Nodes with no candidates are omitted.

    ``signatures`` has a unique ``node`` and its ``signature``, and is read more than once. The result also
    has ``centrality``, the total size of a node's regions, which is highest for a group's most central nodes.
    """
    candidates = materialize(_drop_singleton_regions(signatures, forest), "forest")
    initial_components = connected_components(
        _build_prefix_edges(
            _explode_tree_entries(candidates, F.col("trees"), forest), forest
        )
    )

    labelled = _explode_tree_entries(
        materialize(with_component_labels(candidates, initial_components), "forest"),
        F.col("trees"),
        forest,
    )
    members = labelled.select(
        F.col("region").alias("group"), "node", "label", F.lit(1).alias("weight")
    )
    min_matches = forest.least_agreement

    def make_signature_matcher(
        values: Sequence[bytes],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = _to_matrix(values)
        return (
            lambda row, other_rows: np.count_nonzero(
                matrix[other_rows] == matrix[row], axis=1
            )
            >= min_matches
        )

    cross_edges = link_tiles(
        build_cross_label_tiles(members, forest.block_size),
        candidates.select("node", "signature"),
        make_signature_matcher,
    )
    components = connected_components(initial_components.union(cross_edges))
    grouped = components.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("root").alias("group")
    ).distinct()
    return grouped.join(candidates.select("node", "centrality"), "node")


def prefix_candidates(
    regions: np.ndarray, paths: np.ndarray, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate index pairs from a sorted batch: adjacent entries in a region, and all pairs in a leaf."""
    # Common prefix length of each entry and the next; -1 at region boundaries.
    prefix_lengths = np.cumprod(paths[1:] == paths[:-1], axis=1, dtype=np.int8).sum(
        axis=1
    )
    prefix_lengths[regions[1:] != regions[:-1]] = -1
    is_leaf_boundary = prefix_lengths < 0
    for level in range(paths.shape[1]):
        leaf_ids = np.append(0, np.cumsum(is_leaf_boundary))
        is_leaf_boundary |= (np.bincount(leaf_ids)[leaf_ids[1:]] > leaf_size) & (
            prefix_lengths == level
        )
    leaf_ids = np.append(0, np.cumsum(is_leaf_boundary))

    left = np.flatnonzero(prefix_lengths >= 0)
    yield left, left + 1
    for offset in range(2, leaf_size):
        left = np.flatnonzero(leaf_ids[offset:] == leaf_ids[:-offset])
        yield left, left + offset


def _explode_tree_entries(
    nodes: DataFrame, trees: Column, forest: LSHForest
) -> DataFrame:
    prefix = F.substring(
        "signature", F.col("tree") * forest.region_depth + 1, forest.region_depth
    )
    return nodes.withColumn("tree", F.explode(trees)).withColumn(
        "region", F.xxhash64("tree", prefix)
    )


def _drop_singleton_regions(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Collect the ``trees`` in which each node shares a region with another. Only those entries need sorting."""
    entries = _explode_tree_entries(
        signatures, F.lit(list(range(forest.trees))), forest
    ).select("region", "tree", "node")
    shared_regions = materialize(
        entries.groupBy("region").count().filter(F.col("count") > 1), "regions"
    )
    colliding_entries = lookup_join(
        entries, shared_regions, ["region"], key_counts=shared_regions
    )
    node_trees = colliding_entries.groupBy("node").agg(
        F.collect_list("tree").alias("trees"), F.sum("count").alias("centrality")
    )
    return node_trees.join(signatures.select("node", "signature"), "node")


def _build_prefix_edges(entries: DataFrame, forest: LSHForest) -> DataFrame:
    min_matches = forest.least_agreement
    leaf_size = forest.leaf_size

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, signatures = (
                _to_matrix(batch[name].to_numpy(zero_copy_only=False))
                for name in ("path", "signature")
            )
            left, right = map(
                np.concatenate,
                zip(*prefix_candidates(batch["region"].to_numpy(), paths, leaf_size)),
            )
            is_match = (
                np.count_nonzero(signatures[left] == signatures[right], axis=1)
                >= min_matches
            )
            nodes = batch["node"].to_numpy()
            yield build_star_edges(nodes[left[is_match]], nodes[right[is_match]])

    subtree_path = F.substring(
        F.concat("signature", "signature"),
        (F.col("tree") + 1) * forest.region_depth + 1,
        _LEVELS,
    )
    sort_cols = "region", "path", "node"
    partitioned = (
        entries.withColumn("path", subtree_path)
        .select(*sort_cols, "signature")
        .repartitionByRange(*sort_cols)
    )
    return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        build_edges, "high long, low long"
    )


def _to_matrix(values: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
