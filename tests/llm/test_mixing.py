from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridloom.llm import queries
from gridloom.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpus import assert_passes_through, documents, read_document_texts
from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_df

TOKENS = np.array([100, 900, 9_000, 90_000])
RESULT_COLUMNS = "n_tokens", "epoch", "block", "weight", "exponent", "position"


def weights_for(spark, target):
    totals_df = make_df(spark, "tokens bigint", [(0,), *zip(TOKENS.tolist())])
    rows = compute_source_weights(totals_df, target).orderBy("tokens").collect()
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        TOKENS ** rows[0].exponent / (TOKENS ** rows[0].exponent).sum()
    )
    return weights, max(row.epochs for row in rows)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["a", "a", "a", None]
    return [
        (doc_id, "word " * rng.randint(0, 30), rng.choice(sources))
        for doc_id in range(3_000)
    ]


def test_weights_match_target_entropy(spark):
    weights, _ = weights_for(spark, MixTarget(entropy=0.8))
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.8, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_entropy(spark):
    _, max_epochs = weights_for(
        spark, MixTarget(entropy=0.8, max_epochs=4, budget_tokens=50_000)
    )
    assert 4 - 1e-4 < max_epochs <= 4 + 1e-9


def test_handles_trivial_and_infeasible_targets(spark):
    assert weights_for(spark, MixTarget(entropy=0.1))[0] == pytest.approx(
        TOKENS / TOKENS.sum()
    )
    assert weights_for(spark, MixTarget())[0] == pytest.approx([0.25] * 4)
    with pytest.raises(ValueError, match="cannot fill"):
        weights_for(spark, MixTarget(max_epochs=2, budget_tokens=300_000))


def test_fills_each_source_token_budget_with_whole_blocks(spark, strict_spark, skewed):
    target = MixTarget(entropy=0.95, budget_tokens=40_000)
    mixed_df = mix_sources(documents(spark, skewed), target, block_tokens=200)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    sampled_pdf = mixed_df.toPandas()
    for source, group in sampled_pdf.groupby("source", dropna=False):
        assert abs(group.n_tokens.sum() - 40_000 * group.weight.iloc[0]) <= 15
        sample_counts = Counter(group.doc_id)
        distinct_counts = {
            sample_counts[doc_id]
            for doc_id, _, name in skewed
            if name == (source if source == source else None)
        }
        assert distinct_counts == {group.epoch.max(), group.epoch.max() + 1}
        assert (
            group.groupby(["block", "epoch"]).size().groupby("block").nunique() > 1
        ).sum() <= 1
        assert group[
            group.position < 0.5
        ].n_tokens.sum() / group.n_tokens.sum() == pytest.approx(0.5, abs=0.15)

    repartitioned_df = documents(strict_spark, skewed[::-1]).repartition(7)
    rerun_df = mix_sources(repartitioned_df, target, block_tokens=200)
    assert collect_sorted_rows(rerun_df, "doc_id", "epoch") == collect_sorted_rows(
        mixed_df, "doc_id", "epoch"
    )


def test_stored_documents_fill_corpus_sized_budget_within_epoch_limit(
    spark, corpus_dir
):
    sampled_pdf = queries.temperature_mix(spark, corpus_dir).toPandas()
    corpus_tokens = sum(
        len(text.split()) for text in read_document_texts(corpus_dir).values()
    )
    by_source = sampled_pdf.groupby("source").agg(
        tokens=("n_tokens", "sum"), weight=("weight", "first")
    )
    assert (
        by_source.tokens - by_source.weight * corpus_tokens
    ).abs().max() <= sampled_pdf.n_tokens.max() / 2
    assert 0 < sampled_pdf.exponent[0] < 1 and sampled_pdf.epoch.max() == 1


def test_proportional_mix_samples_each_edge_case_row_once(odd_docs):
    assert_passes_through(
        mix_sources(odd_docs, MixTarget(entropy=0)), odd_docs, *RESULT_COLUMNS
    )


def test_mix_is_empty_when_input_has_no_tokens(spark, no_docs):
    assert mix_sources(no_docs, MixTarget()).collect() == []
    assert (
        mix_sources(documents(spark, [(1, None), (2, " ")]), MixTarget()).collect()
        == []
    )
