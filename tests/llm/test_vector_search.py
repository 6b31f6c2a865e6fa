from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from gridloom.llm import queries
from gridloom.llm.kmeans_tree import KMeansTree
from gridloom.llm.vector_search import (
    build_index,
    calibrate,
    find_nearest_neighbours,
    search,
)

SCHEMA = "vec_id bigint, embedding array<double>, score string"


def table(spark, vectors):
    return spark.createDataFrame(
        [(vec_id, vector, "extra") for vec_id, vector in vectors], SCHEMA
    )


def brute_force(vectors: dict, query_ids, k):
    def dot_product(left, right):
        return float(np.cumsum([0.0, *(a * b for a, b in zip(left, right))])[-1])

    top_k = {}
    for query_id in query_ids:
        scored = [
            (-dot_product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k[query_id] = [
            (vec_id, -neg_score) for neg_score, vec_id in sorted(scored)[:k]
        ]
    return top_k


def group_by_query(result_df):
    neighbours = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    return np.mean(
        [
            len(set(actual[query_id]) & set(top_k)) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


def test_embedding_search_meets_target_recall_with_exact_scores(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    vectors = dict(
        zip(embeddings["vec_id"].to_pylist(), embeddings["embedding"].to_pylist())
    )
    result_df = queries.nearest_embeddings(spark, corpus_dir)
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = group_by_query(result_df)
    expected = brute_force(vectors, [key for key in vectors if key % 20 == 0], 20)
    assert actual.keys() == expected.keys() and {
        len(hits) for hits in actual.values()
    } == {20}
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_need_small_search_budget_and_skewed_leaf_is_sharded(
    strict_spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 8))[rng.integers(0, 30, 900)] + rng.normal(
        0, 0.1, (900, 8)
    )
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(strict_spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    index = build_index(
        vectors_df, sample_values=4_000, branching=4, leaf_size=8, values_per_task=160
    )
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 900 and max(shard_sizes) <= 40
    calibration = calibrate(index, queries_df, 5, 0.95)
    assert calibration.budget < 450 and calibration.recall >= 0.95
    actual = group_by_query(search(index, queries_df, 5, calibration.budget))
    expected = brute_force(vectors, range(0, 900, 20), 5)
    assert recall(actual, expected) >= 0.95 and actual[60] == expected[60]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {0: [1.0, 0.0], 3: [2.0, 1.0], 1: [2.0, -1.0], 20: [-1.0], 4: [0.0, 1.0]}
    invalid = [
        (40, None),
        (60, [0.0, -0.0]),
        (80, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, []),
    ]
    df = table(
        spark,
        [
            *valid.items(),
            *invalid,
            (None, [9.0, 9.0]),
            (3, [2.0, 1.0]),
            (4, [5.0, 5.0]),
        ],
    )
    assert group_by_query(
        find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    ) == brute_force(valid, [0, 20], 20)


def test_empty_table_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(table(spark, []), table(spark, [(0, [1.0])])).count()
        == 0
    )


def test_traversal_visits_each_leaf_once_and_assigned_leaf_early():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(500, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree(points, branching=3, leaf_size=10, seed=0)
    visit_orders = [list(tree.best_bins(point)) for point in points]
    assert all(sorted(order) == list(range(tree.n_leaves)) for order in visit_orders)
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaves_of(points))
            ]
        )
        <= 1
    )
