"""Queries that run each corpus operator on a full table with production settings. All take ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import bpe, credentials, pages, personal_data, quality
from gridloom.llm.boilerplate import drop_boilerplate
from gridloom.llm.convnet import ByteConvNet
from gridloom.llm.mixing import MixTarget, mix_sources
from gridloom.llm.near_duplicates import find_near_duplicate_groups
from gridloom.llm.sketches import fingerprint_documents
from gridloom.llm.spans import format_spans
from gridloom.llm.tables import read_corpus_table, vocabulary_path
from gridloom.llm.token_files import read_token_files, write_token_files
from gridloom.llm.vector_search import find_nearest_neighbours
from gridloom.scaling.scratch import materialize, scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# The most uniform mix that matches the corpus size while repeating at most 25% of any source.
BALANCED_MIX = MixTarget(entropy=1.0, max_epochs=1.25)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of unobfuscated spans, plus all spans including obfuscated ones."""
    scanned = personal_data.find_personal_data(_read_texts(spark, data_dir))
    return _build_span_report(scanned, personal_data.KINDS, added="disguised")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong matches, plus all spans including linked weak ones."""
    return _build_span_report(
        credentials.find_secrets(_read_texts(spark, data_dir)),
        credentials.STRONG_KINDS,
        added="weak",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        _read_texts(spark, data_dir), vocabulary_path(BYTE_RANKS)
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text without lines repeated across its host, and the number of lines dropped."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        pages.extract_host(F.col("url")).alias("host"),
        pages.extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(materialize(texts, "page-texts"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, the minimum id in its near-duplicate group, and whether it is kept."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's paragraph sketch, which can be stored and diffed against that of a later version."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours, by inner product, of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the balanced mix, with its position in the stream."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), BALANCED_MIX)
    return mixed.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    folder = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~quality.is_held_out(F.col("doc_id"))
    )
    return quality.train_quality_model(_read_texts(spark, data_dir), labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    scanned: DataFrame, kinds: Sequence[str], added: str
) -> DataFrame:
    base_spans = F.filter("spans", lambda span: ~span[added])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
