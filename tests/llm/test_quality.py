from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm import queries
from gridloom.llm.convnet import CHUNK_SIZE, ByteConvNet, chunks_of, fit
from gridloom.llm.quality import is_held_out, score_quality, train_quality_model
from gridloom.llm.tables import read_corpus_table
from tests.llm.corpus import assert_passes_through, prose
from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_df


def junk(chance, words):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(chance, words).replace(" ", "### ")


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60) for _ in range(20) for generate_text in (junk, prose)
    ]
    return fit(
        [chunks_of(text.encode()) for text in texts], [0, 1] * 20, steps=60, seed=0
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, corpus_dir):
    scored_pdf = queries.quality_scores(spark, corpus_dir).toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_corpus_table(spark, corpus_dir, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.85


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, data_root, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, f"{data_root}/sf0.001", name)
        for name in ("documents", "labels")
    )
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    models = (
        queries.quality_model(spark, data_dir)
        for data_dir in (f"{data_root}/sf0.001", str(tmp_path))
    )
    assert all(map(np.array_equal, *models))


@pytest.mark.parametrize("length", [4, CHUNK_SIZE, CHUNK_SIZE + 1, 251])
def test_chunks_cover_every_sliding_window(length):
    text = bytes(range(length))
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    assert all(
        any(text[i : i + 4] in chunk for chunk in chunks) for i in range(length - 3)
    )


def test_end_of_long_text_affects_score(model):
    rng = random.Random(2)
    prefix = prose(rng, 20_000)
    clean_score, corrupted_score = model.probabilities(
        [prefix.encode(), (prefix + junk(rng, 100_000)).encode()]
    )
    assert clean_score > 0.5 > corrupted_score


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    shapes = [weight.shape for weight in fit([], [], 0, 0)]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    chunks = rng.integers(0, 255, (4, 1, CHUNK_SIZE), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss(index, delta):
        net = ByteConvNet(
            *(
                weight + delta if i == index else weight
                for i, weight in enumerate(weights)
            )
        )
        return -np.log(
            np.abs(
                1 - labels - net.probabilities([chunk.tobytes() for chunk in chunks])
            )
        ).mean()

    for index, gradient in enumerate(ByteConvNet(*weights).gradients(chunks, labels)):
        step = rng.normal(0, 1e-7, shapes[index])
        assert compute_loss(index, step) - compute_loss(index, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_scores_all_edge_case_rows(model, odd_docs, no_docs):
    scored_df = score_quality(odd_docs, model)
    assert_passes_through(scored_df, odd_docs, "score", "predicted")
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        1
    ] == pytest.approx(scores[2], abs=1e-6)
    assert score_quality(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(7, 1), (7, 1), (1, None), (None, 0), (2, 0), (2, 1)], 2 / 3)],
)
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, odd_docs, labels, score
):
    constant_model = train_quality_model(
        odd_docs, make_df(spark, "doc_id bigint, quality bigint", labels)
    )
    assert constant_model.probabilities([b"", b"anything"]) == pytest.approx(
        [score, score]
    )
