"""Connected components by local contraction and alternating large-star and small-star steps.

The star steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They need a
polylogarithmic number of rounds regardless of path length, and never increase the edge count. Between rounds,
each task contracts its bounded partition of the edges into stars, which eliminates most of the rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the minimum node id in its component, as ``(node, root)``. Roots are omitted.

    ``edge_list`` holds undirected edges as two integer node id columns. Edges of high-degree nodes are salted.
    """
    left, right = (F.col(name).cast("bigint") for name in edge_list.columns)
    edges = edge_list.filter(left != right).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    while True:
        edges = materialize(edges, "edges")
        tasks = max(1, math.ceil(edges.count() / edges_per_task))
        edges = materialize(
            edges.repartition(tasks).mapInArrow(_contract_partition, _EDGE_SCHEMA),
            "stars",
        )
        if tasks == 1 or _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(materialize(_large_star(edges), "edges"))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of ``(high, low)`` edges that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield build_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
        )


def _lowest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("degree") > 1) & (F.col("is_high") == 1)).isEmpty()
