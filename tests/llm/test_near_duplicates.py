from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm import queries
from gridloom.llm.lsh_forest import LSHForest, prefix_candidates
from gridloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gridloom.llm.shingles import minhash, permutations, shingle_set
from gridloom.llm.sql import NEAR_DUPLICATE_GROUPS
from gridloom.llm.tiles import build_cross_label_tiles, flood_fill
from tests.llm.corpus import documents, edge_case_rows, prose, read_document_texts
from tests.support.compare import assert_same_rows, collect_sorted_rows


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(texts: dict):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left, a), (right, b) in combinations(shingle_sets.items(), 2):
        if (
            4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) > 0
            and groups[left] is not groups[right]
        ):
            intersection_size = len(a & b)
            if 100 * intersection_size >= 75 * (len(a) + len(b) - intersection_size):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def mutate_words(rng, text, count):
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts():
    """Near-duplicates in a star and a chain, pairs at the Jaccard threshold, and many texts just below it."""
    rng = random.Random(3)
    hub = prose(rng, 120)
    template = prose(rng, 40)
    chain_words = prose(rng, 400).split()
    texts = [
        hub,
        *[hub.upper()] * 3,
        *[hub] * 150,
        *(mutate_words(rng, hub, rng.randint(1, 5)) for _ in range(300)),
    ]
    texts += [" ".join(chain_words[i : i + 74]) for i in range(0, 320, 10)]
    texts += [f"{template} {prose(rng, rng.randint(5, 9))}" for _ in range(150)]
    for length in range(7, 47):
        words = prose(rng, length).split()
        texts += [" ".join(words), " ".join(words[: 4 + 3 * (length - 4) // 4])]
    texts += ["a b", "A\x0bb", "b a", "é", "É", "a\xa0b", "", None]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_stored_documents_match_brute_force_and_reference_sql(spark, corpus_dir):
    actual = collect_sorted_rows(queries.near_duplicates(spark, corpus_dir))
    assert_same_rows(actual, brute_force(read_document_texts(corpus_dir)))
    sql_result = duckdb.read_parquet(f"{corpus_dir}/documents.parquet").query(
        "documents", NEAR_DUPLICATE_GROUPS
    )
    assert_same_rows(actual, sql_result.fetchall())


def test_finds_all_duplicates_when_buckets_and_groups_span_many_tiles(
    strict_spark, hard_texts
):
    docs = documents(strict_spark, hard_texts.items()).repartition(5)
    actual_df = find_near_duplicate_groups(
        docs, LSHForest(leaf_size=2, block_size=40), shingles_per_tile=10_000
    )
    assert_same_rows(collect_sorted_rows(actual_df), brute_force(hard_texts))


def test_treats_each_edge_case_row_as_separate_document(odd_docs):
    expected = [
        (doc_id, len(shingles(text)), doc_id, True)
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicate_groups(odd_docs)), expected
    )


def test_keeps_one_row_per_duplicate_group(strict_spark):
    first, second = (prose(random.Random(seed), 60) for seed in (1, 2))
    rows = [
        (None, first),
        (5, first + " end"),
        (5, first + " end"),
        (9, first),
        (9, second),
        (3, ""),
        (3, ""),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(strict_spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(5, first + " end"), (9, second), (3, ""), (3, ""), (4, None)],
    )


def test_minhash_collision_rate_and_variance_match_lsh_forest_assumptions():
    rng, forest = random.Random(4), LSHForest()
    multipliers = permutations(forest.signature_size, 0)
    collisions = []
    for _ in range(400):
        words = prose(rng, 104).encode().split()
        full_signature, prefix_signature = (
            np.frombuffer(minhash(shingle_set(b" ".join(w), 5), multipliers), np.uint8)
            for w in (words, words[:79])
        )
        collisions.append(full_signature == prefix_signature)
    collision_rates = np.mean(collisions, axis=1)
    assert abs(collision_rates.mean() - 0.75) < 0.01 and collision_rates.std() < 0.032
    assert np.reshape(collisions, (400, forest.trees, -1)).all(axis=2).any(axis=1).all()


def test_dense_buckets_use_longer_prefixes_than_sparse_buckets():
    buckets = np.array([1, 1, 1, 2, 2, 2, 2, 2])
    paths = np.array([[0, 0], [1, 0], [2, 0], [0, 0], [0, 1], [0, 2], [1, 0], [1, 1]])
    pairs = {
        pair
        for left, right in prefix_candidates(buckets, paths, 3)
        for pair in zip(left, right)
    }
    assert pairs == {(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (5, 6), (6, 7)}


def test_flood_fill_groups_duplicates_with_one_comparison_call():
    calls = []
    assert set(
        flood_fill(
            np.arange(500),
            lambda row, others: calls.append(row) or np.ones(len(others), bool),
        )
    ) == {0}
    assert calls == [0]


def test_cross_label_tiles_are_bounded_and_cover_all_cross_label_pairs(spark):
    members_df = spark.range(90).select(
        F.lit(1).alias("group"),
        F.col("id").alias("node"),
        F.greatest("id", F.lit(69)).alias("label"),
        F.lit(1).alias("weight"),
    )
    tiles = defaultdict(list)
    for row in build_cross_label_tiles(members_df, 10).collect():
        tiles[row.tile].append(row.node)
    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(90), 2) if pair[1] > 69
    }
    assert max(map(len, tiles.values())) <= 35
