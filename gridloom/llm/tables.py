"""Helpers for reading corpus tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
