"""Corpus pipeline from raw documents to token IDs: filter by quality, strip boilerplate, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve their input columns. See the individual operators for how nulls, empty texts,
duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import bpe
from gridloom.llm.boilerplate import drop_boilerplate
from gridloom.llm.mixing import mix_sources
from gridloom.llm.near_duplicates import drop_near_duplicates
from gridloom.llm.quality import filter_by_quality
from gridloom.llm.queries import BALANCED_MIX, BYTE_RANKS, quality_model
from gridloom.llm.tables import read_corpus_table, vocabulary_path
from gridloom.llm.texts import pack_columns, unpack_columns
from gridloom.scaling.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The classifier is trained on the labelled documents in ``sf_dir``. Null text is treated as empty.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source (a proxy for the host) and update ``n_chars``. No rows are dropped."""
    cleaned = drop_boilerplate(
        pack_columns(docs, host=F.col("source"), text=F.col("text"))
    )
    return unpack_columns(
        cleaned, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Rows with a null source count as a single source. Sources with no words are dropped.
    """
    packed = pack_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unpack_columns(mix_sources(packed, BALANCED_MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its tokens decode back to the original text.

    Returns ``doc_id``, ``lang``, ``source``, the packed ``ids``, ``n_tokens`` and ``is_lossless``.
    Null and empty texts both produce no tokens.
    """
    encoded = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), vocabulary_path(BYTE_RANKS)
    )
    is_lossless = F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "lang", "source", "ids", "n_tokens", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("source_mixing", balance_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
