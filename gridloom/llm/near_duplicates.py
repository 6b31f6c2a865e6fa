"""Group and deduplicate near-duplicate documents by the Jaccard similarity of their word shingles.

1. One pass computes each document's digest and MinHash signature. Identical shingle sets become one *node*.
2. The LSH forest assigns similar nodes to candidate groups, using signatures only.
3. Texts are fetched for those nodes only. Candidates are verified on their full shingle sets, in tiles:
   first against pivots in linear time, then across the remaining components of each large candidate group.

Pairs are never enumerated, so a group of duplicates takes time linear in its size. The worst case, a large
group of texts that all fall just below the threshold, is still quadratic but is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.lsh_forest import LSHForest, find_candidate_groups
from gridloom.llm.shingles import minhash, permutations, shingle_set
from gridloom.llm.texts import map_bytes, pack_columns, unpack_columns, utf8
from gridloom.llm.tiles import (
    build_cross_label_tiles,
    link_tiles,
    build_pivot_tiles,
    with_component_labels,
)
from gridloom.scaling.components import connected_components
from gridloom.scaling.joins import lookup_join, sparse_lookup_join
from gridloom.scaling.scratch import materialize

# Added to each text's shingle count so that tile capacity also bounds the number of short texts.
_PER_TEXT_OVERHEAD = 200


def find_near_duplicate_groups(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    width: int = 5,
    shingles_per_tile: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``forest.percent``. ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept``
    is true if it equals the document's own ID.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an ID are
    treated as separate documents, each with its own output row. Null IDs sort last. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    signatures = _compute_signatures(docs, forest, width)
    representatives = _find_group_representatives(
        docs, signatures, forest, width, shingles_per_tile
    )
    grouped = lookup_join(
        signatures.drop("signature"), representatives, ["digest"], "left"
    )
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("leader", "key")["doc_id"]
    is_representative = doc_id.eqNullSafe(component_id)
    return grouped.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    width: int = 5,
    shingles_per_tile: int = 500_000,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept. If it has exact duplicates, only one copy is kept. Texts
    without words belong to no group and are all retained. Most retained texts are not shuffled.
    """
    signatures = _compute_signatures(docs, forest, width)
    representatives = _find_group_representatives(
        docs, signatures, forest, width, shingles_per_tile
    )
    grouped = lookup_join(
        signatures.select("key", "digest"), representatives, ["digest"]
    )
    key_counts = grouped.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)), "surplus"
    )

    packed_docs = pack_columns(docs, key=_row_key())
    unique_docs = unpack_columns(
        sparse_lookup_join(packed_docs, duplicate_keys, ["key"], "left").filter(
            F.col("leads").isNull()
        )
    )
    duplicated_representatives = duplicate_keys.filter("leads")
    if duplicated_representatives.isEmpty():
        return unique_docs
    deduplicated = (
        sparse_lookup_join(packed_docs, duplicated_representatives, ["key"])
        .groupBy("key")
        .agg(F.first("row").alias("row"))
    )
    return unique_docs.union(unpack_columns(deduplicated))


class JaccardMatcher:
    """Compare one text in a tile against others by exact Jaccard similarity."""

    def __init__(self, texts: Sequence[bytes], width: int, percent: int) -> None:
        shingle_sets = [shingle_set(text, width) for text in texts]
        self._percent = percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # A shingle that occurs in only one text cannot contribute to an intersection.
        is_shared = counts[codes] > 1
        self._codes, self._owners = (
            codes[is_shared],
            np.repeat(np.arange(len(shingle_sets)), self._sizes)[is_shared],
        )
        self._own_codes = np.split(
            self._codes, np.searchsorted(self._owners, np.arange(1, len(shingle_sets)))
        )
        self._marks = np.zeros(len(counts), bool)
        self._rows_held = len(shingle_sets)

    def __call__(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``other_rows`` that match ``row``.

        ``other_rows`` must be a subset of those passed to the previous call.
        """
        if 2 * len(other_rows) < self._rows_held:
            keep_mask = np.isin(self._owners, other_rows)
            self._codes, self._owners, self._rows_held = (
                self._codes[keep_mask],
                self._owners[keep_mask],
                len(other_rows),
            )
        self._marks[self._own_codes[row]] = True
        intersection_sizes = np.bincount(
            self._owners[self._marks[self._codes]], minlength=len(self._sizes)
        )[other_rows]
        self._marks[self._own_codes[row]] = False
        return 100 * intersection_sizes >= self._percent * (
            self._sizes[row] + self._sizes[other_rows] - intersection_sizes
        )


def _row_key() -> Column:
    """Build a row key that is unique except for exact duplicates and sorts by ID with nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text")
    )


def _compute_signatures(docs: DataFrame, forest: LSHForest, width: int) -> DataFrame:
    """Compute each row's ``key`` and ``n_shingles``, plus its ``digest`` and ``signature`` if it has shingles."""
    multipliers = permutations(forest.signature_size, forest.seed)

    def compute_fingerprint(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash(shingles, multipliers),
        )

    schema = "struct<n_shingles: long, digest: binary, signature: binary>"
    fingerprint = map_bytes(
        utf8("text"),
        lambda: lambda texts: list(map(compute_fingerprint, texts)),
        schema,
    )
    return materialize(
        docs.select(_row_key().alias("key"), fingerprint.alias("signs")).select(
            "key", "signs.*"
        ),
        "signatures",
    )


def _find_group_representatives(
    docs: DataFrame,
    signatures: DataFrame,
    forest: LSHForest,
    width: int,
    tile_capacity: int,
) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the group's minimum key, returned as ``leader``."""
    shingle_sets = signatures.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "signature", "n_shingles"
    )
    shingle_sets = shingle_sets.agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    # Sort before assigning IDs so that they are deterministic across task retries.
    nodes = materialize(
        shingle_sets.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "sets",
    )

    weights = nodes.select(
        "node", "key", (F.col("n_shingles") + _PER_TEXT_OVERHEAD).alias("weight")
    )
    candidates = materialize(
        find_candidate_groups(nodes, forest).join(weights, "node"), "neighbourhoods"
    )
    keyed_docs = docs.select(_row_key().alias("key"), utf8("text").alias("text"))
    candidate_docs = sparse_lookup_join(
        keyed_docs, candidates.select("key", "node"), ["key"]
    )
    texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )
    components = _verify_candidates(
        candidates,
        texts,
        partial(JaccardMatcher, width=width, percent=forest.percent),
        tile_capacity,
    )

    labelled = materialize(
        with_component_labels(
            nodes.select("node", "digest", "key", "copies"), components
        ),
        "labels",
    )
    groups = labelled.groupBy("label").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("count")
    )
    groups = materialize(groups.filter(F.col("count") > 1), "groups")
    return materialize(
        lookup_join(labelled, groups, ["label"], key_counts=groups).select(
            "digest", "leader"
        ),
        "leaders",
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    matcher: partial[JaccardMatcher],
    tile_capacity: int,
) -> DataFrame:
    """Verify matches within each candidate group and return their connected components as ``(node, root)``."""
    central_node = F.max_by("node", F.struct("centrality", "node"))
    groups = materialize(
        candidates.groupBy("group").agg(
            F.sum("weight").alias("total"), central_node.alias("centre")
        ),
        "groups",
    )
    components = connected_components(
        link_tiles(build_pivot_tiles(candidates, groups, tile_capacity), texts, matcher)
    )

    large_groups = groups.filter(F.col("total") > tile_capacity).select("group")
    if large_groups.isEmpty():
        return components
    large_group_nodes = with_component_labels(
        lookup_join(candidates, materialize(large_groups, "large-groups"), ["group"]),
        components,
    )
    cross_edges = link_tiles(
        build_cross_label_tiles(
            materialize(large_group_nodes, "unsettled"), tile_capacity
        ),
        texts,
        matcher,
    )
    return connected_components(components.union(cross_edges))
