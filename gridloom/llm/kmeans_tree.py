"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

_ITERATIONS = 12


class KMeansTree:
    """Tree that recursively splits ``sample`` up to ``branching`` ways until at most ``leaf_size`` rows remain.

    Leaf IDs are assigned depth-first, so nearby IDs correspond to nearby regions.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> None:
        # Each internal node stores its children's centroids, spreads and IDs (a node index, or ~leaf_id for a leaf).
        self._nodes: list[tuple[np.ndarray, np.ndarray, list[int]]] = []
        self.n_leaves = 0
        self._root = self._grow(
            sample, branching, leaf_size, np.random.default_rng(seed)
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if node < 0:
                leaf_ids[row_indices] = ~node
            elif len(row_indices):
                centroids, _, children = self._nodes[node]
                assignments = _assign_clusters(vectors[row_indices], centroids)
                stack += [
                    (child, row_indices[assignments == cluster_id])
                    for cluster_id, child in enumerate(children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, keeping unvisited branches in a priority queue.

        A branch's score is the query's inner product with its centroid, plus its spread times the query norm.
        """
        query_norm = np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield ~node
            else:
                centroids, spreads, children = self._nodes[node]
                for branch in zip(
                    (-(centroids @ query) - query_norm * spreads).tolist(), children
                ):
                    heapq.heappush(queue, branch)

    def _grow(
        self,
        points: np.ndarray,
        branching: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> int:
        n_clusters = min(branching, -(-len(points) // leaf_size))
        clusters = _kmeans(points, n_clusters, rng) if n_clusters > 1 else []
        if len(clusters) < 2:
            self.n_leaves += 1
            return ~(self.n_leaves - 1)
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        spreads = np.array(
            [np.sqrt(cluster.var(axis=0).mean()) for cluster in clusters]
        )
        node, children = len(self._nodes), []
        self._nodes.append((centroids, spreads, children))
        children += [
            self._grow(cluster, branching, leaf_size, rng) for cluster in clusters
        ]
        return node


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from distinct random points and return up to ``n_clusters`` non-empty clusters."""
    distinct_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )[1]
    centroids = points[
        rng.choice(
            distinct_indices, min(n_clusters, len(distinct_indices)), replace=False
        )
    ]
    for _ in range(_ITERATIONS):
        assignments = _assign_clusters(points, centroids)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
