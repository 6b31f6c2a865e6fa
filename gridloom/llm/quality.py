"""Score text quality with a byte-level convolutional network trained on labelled examples."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.filesystem import SharedFolder
from gridloom.llm.convnet import CHUNK_SIZE, ByteConvNet, chunks_of, fit
from gridloom.llm.texts import map_bytes, utf8

THRESHOLD = 0.5

_WEIGHTS_FILE = "weights.json"


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic one-third evaluation split. Null IDs are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4_000,
    chunks_per_example: int = 32,
    steps: int = 500,
    augment_fraction: float = 0.5,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network on the binary ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents, each represented by
    at most ``chunks_per_example`` evenly spaced chunks: 10 MB by default, regardless of corpus size. The
    bytes of ``text`` are the only features. ``augment_fraction`` is the fraction of examples augmented by
    permuting letters, so that with few labels the model learns the structure of low-quality text rather
    than its vocabulary. Set it to 0 if the label depends on vocabulary.

    Labels that are not 0 or 1, have a null ID or conflict with each other are ignored. Examples are
    deduplicated by ID. Unless both classes are present, the model gives every text the same score.
    """
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)

    def sample_chunks(text: bytes) -> bytes:
        chunks = chunks_of(text)
        indices = np.linspace(0, len(chunks) - 1, min(len(chunks), chunks_per_example))
        return chunks[indices.round().astype(int)].tobytes()

    chunks = map_bytes(
        utf8("text"), lambda: lambda texts: list(map(sample_chunks, texts)), "binary"
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("chunks", chunks)
    )
    rows = sorted(
        labelled.groupBy("doc_id", "label")
        .agg(F.max("chunks").alias("chunks"))
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_SIZE) for row in rows
    ]
    return fit(examples, [row.label for row in rows], steps, seed, augment_fraction)


def save_quality_model(spark: SparkSession, model: ByteConvNet, model_dir: str) -> None:
    """Save the weights so that later batches are scored by the same model. Never overwrites an existing model."""
    weights = {name: weight.tolist() for name, weight in model._asdict().items()}
    SharedFolder(spark, model_dir).create_text(_WEIGHTS_FILE, json.dumps(weights))


def load_quality_model(spark: SparkSession, model_dir: str) -> ByteConvNet:
    """Load a model saved by ``save_quality_model``. It reproduces the original scores exactly."""
    weights = json.loads(SharedFolder(spark, model_dir).read_text(_WEIGHTS_FILE))
    return ByteConvNet(
        **{name: np.array(values, np.float32) for name, values in weights.items()}
    )


def quality_score(model: ByteConvNet, text: str = "text") -> Column:
    """Return the probability that the full text has label 1. The 16 kB model is serialized with the tasks."""
    return map_bytes(utf8(text), lambda: model.probabilities, "double")


def score_quality(docs: DataFrame, model: ByteConvNet, text: str = "text") -> DataFrame:
    """Add a ``score`` for each full text and a ``predicted`` label: 1 if the score is at least 0.5, else 0.

    Rows are scored independently and without a shuffle, a few chunks at a time regardless of text length.
    A null text is scored as an empty string, and duplicate rows are each scored. Existing columns with
    the output names are overwritten, and all other columns pass through.
    """
    scored = docs.withColumn("score", quality_score(model, text))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: ByteConvNet, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as 1, with their columns unchanged."""
    return docs.filter(quality_score(model, text) >= THRESHOLD)
