"""Approximate maximum inner product search over a k-means tree that indexes every row.

The tree is fitted on a bounded sample and serialized with the tasks. Consecutive leaves are packed into
*shards* of bounded size, and an oversized leaf is split across several. Each query traverses the tree best bin
first and is routed to the shards of the leaves it probes, where it is scored exactly against those leaves' rows.

The search budget is calibrated: it is increased until a sample of the queries reaches the
target recall against an exhaustive search.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gridloom.llm.kmeans_tree import KMeansTree
from gridloom.scaling.joins import lookup_join, estimate_task_count
from gridloom.scaling.scratch import materialize

# The cost is the negated score, so that hits sort best first, and then by id.
_HIT_TYPE = pa.struct({"cost": pa.float64(), "vec_id": pa.int64(), "leaf": pa.int32()})
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "shard": pa.int64(), "hits": pa.list_(_HIT_TYPE)}
)
_ROUTE_TYPE = pa.list_(
    pa.struct(
        {
            "first_shard": pa.int64(),
            "n_shards": pa.int64(),
            "leaves": pa.list_(pa.int32()),
        }
    )
)

# Tree traversal is expensive relative to a query's size, so each task gets far less than a full input split.
_QUERY_BYTES_PER_TASK = 16 << 20

_QUERIES_PER_BATCH = 512
_LISTS_PER_MERGE = 256
_BUDGET_GROWTH_FACTOR = 1.05


class IndexLayout(NamedTuple):
    """The k-means tree, with each leaf's row count, first shard and shard count."""

    tree: KMeansTree
    dimensions: int
    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    def route(self, query: np.ndarray, budget: int) -> list[tuple[int, int, list[int]]]:
        """Select leaves best bin first until they cover ``budget`` rows, and group them by shard."""
        leaves_by_shard: dict[int, list[int]] = {}
        for leaf in self.tree.best_bins(query):
            if budget <= 0:
                break
            budget -= self.sizes[leaf]
            leaves_by_shard.setdefault(self.first_shards[leaf], []).append(leaf)
        return [
            (shard, self.shard_counts[leaves[0]], leaves)
            for shard, leaves in leaves_by_shard.items()
        ]

    def rows_before(self, query: np.ndarray) -> np.ndarray:
        """Return the number of rows the query scans before reaching each leaf."""
        order = np.fromiter(self.tree.best_bins(query), np.intp)
        row_offsets = np.empty_like(self.sizes)
        row_offsets[order] = np.cumsum(self.sizes[order]) - self.sizes[order]
        return row_offsets


class VectorIndex(NamedTuple):
    """The index ``layout``, all ``rows`` with their leaf and shard, and the number of rows or queries per task."""

    layout: IndexLayout
    rows: DataFrame
    rows_per_task: int


class Calibration(NamedTuple):
    """The search budget in rows per query, and the recall it achieved on the sample."""

    budget: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate to the target ``recall`` and return each query's top ``k`` neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id``, ``score`` and ``sample_recall``, the recall measured during calibration.
    A query never matches its own id. Scores are exact in double precision, and ties go to the smaller id.
    If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if their id or vector is null, or the vector is zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    index = build_index(vectors)
    calibration = calibrate(index, queries, k, recall)
    return search(index, queries, k, calibration.budget).withColumn(
        "sample_recall", F.lit(calibration.recall)
    )


def build_index(
    vectors: DataFrame,
    sample_values: int = 2_000_000,
    branching: int = 32,
    leaf_size: int = 32,
    values_per_task: int = 500_000,
    seed: int = 0,
) -> VectorIndex:
    """Fit a tree on a hash sample of at most ``sample_values`` components (16 MB), and assign every row to a leaf."""
    rows = materialize(_clean_vectors(vectors), "vectors")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = _sample(rows, max(sample_values // dimensions, 1), seed).toArrow()
    tree = KMeansTree(
        _to_matrix(sample["vector"], dimensions), branching, leaf_size, seed
    )

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(batch, dimensions)))

    rows = materialize(
        rows.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector")), "index"
    )
    sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    rows_per_task = max(values_per_task // dimensions, 1)
    layout = IndexLayout(tree, dimensions, sizes, *_pack_shards(sizes, rows_per_task))

    shard_lookup = {
        "leaf": np.arange(len(sizes), dtype=np.int32),
        "first": layout.first_shards,
        "count": layout.shard_counts,
    }
    joined = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(pa.table(shard_lookup))), "leaf"
    )
    shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("count"))
    return VectorIndex(
        layout,
        joined.select(shard.alias("shard"), "leaf", "vec_id", "vector"),
        rows_per_task,
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Increase the search budget until a sample of at most ``sample_size`` queries reaches the target ``recall``.

    Mean recall must exceed the target by two standard errors, so that it generalizes to the other queries.
    """
    layout = index.layout
    total_rows = int(index.layout.sizes.sum())
    sample = materialize(
        _sample(_clean_vectors(queries), sample_size, seed=1), "calibration"
    )
    true_leaves = {
        row.query_id: [hit.leaf for hit in row.hits]
        for row in _search_top_k(index, sample, k, total_rows + 1).collect()
    }
    sample_table = sample.toArrow()
    vectors = zip(
        sample_table["vec_id"].to_pylist(),
        _to_matrix(sample_table["vector"], layout.dimensions),
    )
    scan_depths = [
        layout.rows_before(vector)[true_leaves[query_id]]
        for query_id, vector in vectors
        if true_leaves.get(query_id)
    ]

    budget = k + 1
    while scan_depths:
        recalls = np.array([np.mean(depths < budget) for depths in scan_depths])
        if (
            budget >= total_rows
            or recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall
        ):
            return Calibration(budget, float(recalls.mean()))
        budget = math.ceil(budget * _BUDGET_GROWTH_FACTOR)
    return Calibration(budget, 1.0)


def search(index: VectorIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Return each query's top ``k`` hits, probing its best leaves until they cover at least ``budget`` rows."""
    hits = _search_top_k(index, _clean_vectors(queries), k, max(budget, k + 1)).select(
        "query_id", F.posexplode("hits")
    )
    score = 0.0 - F.col("col.cost")
    return hits.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", score.alias("score")
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_rows = vectors.where(is_valid & F.col("vec_id").isNotNull())
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest id hashes. Ids are selected first to avoid shuffling other vectors."""
    ids = df.select("vec_id").orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(size)
    return df.join(F.broadcast(ids), "vec_id").orderBy("vec_id")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dimensions``. Extra components would only multiply zeros."""
    padded = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return pc.list_flatten(padded).fill_null(0.0).to_numpy().reshape(-1, dimensions)


def _pack_shards(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    shard_counts = np.maximum(-(-sizes // capacity), 1)
    first_shards = np.empty_like(sizes)
    next_shard, remaining = 0, -1
    for leaf, size in enumerate(sizes):
        if size > remaining:
            first_shard = next_shard
            next_shard = next_shard + shard_counts[leaf]
            remaining = capacity
        first_shards[leaf], remaining = first_shard, remaining - size
    return first_shards, shard_counts


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, budget: int
) -> DataFrame:
    """Return sorted ``hits`` per ``query_id``. Hot shards are replicated across salt values (``lane``) to limit skew."""
    layout = index.layout

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                query_matrix = _to_matrix(
                    batch[offset : offset + _QUERIES_PER_BATCH], layout.dimensions
                )
                yield pa.array(
                    [layout.route(query, budget) for query in query_matrix], _ROUTE_TYPE
                )

    def search_shard(probes: pa.Table, rows: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _HITS_SCHEMA.empty_table()
        shard = _Shard.of(rows, layout.dimensions, k)
        return pa.Table.from_batches(
            [shard.best(batch, k) for batch in probes.to_batches(_QUERIES_PER_BATCH)],
            _HITS_SCHEMA,
        )

    route = F.arrow_udf(route_queries, from_arrow_type(_ROUTE_TYPE))("vector")
    routed = queries.repartition(
        estimate_task_count(queries, _QUERY_BYTES_PER_TASK)
    ).select("vec_id", "vector", F.inline(route))
    shards = F.sequence("first_shard", F.col("first_shard") + F.col("n_shards") - 1)
    probes = materialize(
        routed.select(F.explode(shards).alias("shard"), "vec_id", "vector", "leaves"),
        "visits",
    )
    shard_load = (
        probes.groupBy("shard")
        .count()
        .withColumn("lanes", F.ceil(F.col("count") / index.rows_per_task))
    )
    shard_load = materialize(shard_load, "demand")

    query_salt = F.pmod(F.xxhash64("vec_id"), "lanes").alias("lane")
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1)).alias(
        "lane"
    )
    salted_probes = lookup_join(
        probes, shard_load, ["shard"], key_counts=shard_load
    ).select(query_salt, *probes.columns)
    replicated_rows = lookup_join(index.rows, shard_load, ["shard"]).select(
        all_salts, *index.rows.columns
    )
    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicated_rows.groupBy("shard", "lane")
    )
    hits = cogrouped.applyInArrow(search_shard, from_arrow_schema(_HITS_SCHEMA))

    num_lists = int(layout.first_shards[-1] + layout.shard_counts[-1])
    while num_lists > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        merge_group = F.floor(F.col("shard") / _LISTS_PER_MERGE)
        hits = hits.groupBy("query_id", merge_group.alias("shard")).agg(
            merged.alias("hits")
        )
        num_lists = math.ceil(num_lists / _LISTS_PER_MERGE)
    return hits


class _Shard(NamedTuple):
    """The rows of one shard, sorted by leaf."""

    ids: np.ndarray
    leaves: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int, k: int) -> _Shard:
        """Build a shard, keeping the ``k + 1`` smallest ids among duplicate vectors: ``k`` hits plus a self-match."""
        rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
        vectors = _to_matrix(rows["vector"], dimensions)
        duplicate_counters = defaultdict(count)
        eligible = np.array(
            [next(duplicate_counters[vector.tobytes()]) <= k for vector in vectors]
        )
        return cls(
            rows["vec_id"].to_numpy()[eligible],
            rows["leaf"].to_numpy()[eligible],
            vectors[eligible],
        )

    def best(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` hits from each probe's leaves."""
        queries = _to_matrix(probes["vector"], self.vectors.shape[1])
        query_idx, row_idx = self._finalists(probes, queries, k)
        # Matrix product rounding varies by position. Summing per dimension gives equal vectors equal scores.
        costs = np.zeros(len(row_idx))
        for query_values, row_values in zip(queries.T, self.vectors.T):
            costs -= query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((self.ids[row_idx], costs, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = costs[order], self.ids[row_idx[order]], self.leaves[row_idx[order]]
        hits = pa.StructArray.from_arrays(columns, fields=list(_HIT_TYPE))
        offsets = np.searchsorted(query_idx[order], np.arange(len(queries) + 1))
        return pa.record_batch(
            [
                probes["vec_id"],
                probes["shard"],
                pa.ListArray.from_arrays(offsets, hits),
            ],
            schema=_HITS_SCHEMA,
        )

    def _finalists(
        self, probes: pa.RecordBatch, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the top ``k`` candidates, within rounding error, sorted by query."""
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        probed_leaves = probes["leaves"].flatten().to_numpy()
        probe_query_idx = np.repeat(
            np.arange(len(queries)), probes["leaves"].value_lengths()
        )
        order = np.argsort(probed_leaves)
        leaves, leaf_offsets = np.unique(probed_leaves[order], return_index=True)
        for leaf, query_idx in zip(
            leaves, np.split(probe_query_idx[order], leaf_offsets[1:])
        ):
            start, stop = np.searchsorted(self.leaves, [leaf, leaf + 1])
            scores[query_idx, start:stop] = (
                queries[query_idx] @ self.vectors[start:stop].T
            )
        scores[probes["vec_id"].to_numpy()[:, None] == self.ids] = -np.inf

        kth = max(len(self.ids) - k, 0)
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self.vectors, axis=1).max()
        )
        thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        return np.nonzero((scores >= thresholds[:, None]) & (scores > -np.inf))
