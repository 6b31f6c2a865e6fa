from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridloom.llm.tables import read_corpus_table
from gridloom.scaling.scratch import materialize
from tests.llm.corpus import documents, prose
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def unlabelled_dir(spark, no_docs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlabelled")
    no_docs.write.parquet(str(data_dir / "documents.parquet"))
    no_docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    encoded_pdf = corpus_pipeline.run(spark, corpus_dir).drop("ids").toPandas()
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name).toPandas()
        for name in ("documents", "labels")
    )
    retention_by_label = (
        labels.doc_id.isin(encoded_pdf.doc_id).groupby(labels.quality).mean()
    )
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.7
    assert docs[
        docs.doc_id.isin(encoded_pdf.doc_id[encoded_pdf.n_tokens > 0])
    ].text.is_unique
    assert (
        encoded_pdf.doc_id.value_counts().max() == 2 and encoded_pdf.is_lossless.all()
    )


def test_strip_boilerplate_updates_n_chars(spark, unlabelled_dir):
    texts = [prose(random.Random(seed), 10) for seed in range(5)]
    docs = documents(
        spark, [(doc_id, f"Footer\n{text}") for doc_id, text in enumerate(texts)]
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs, unlabelled_dir)
    assert collect_sorted_rows(stripped_df) == collect_sorted_rows(
        documents(spark, enumerate(texts))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, odd_docs, unlabelled_dir, name, stage
):
    docs = odd_docs.unionByName(
        spark.range(1).select(F.lit(None).cast("long").alias("doc_id")),
        allowMissingColumns=True,
    )
    result_df = materialize(stage(spark, docs, unlabelled_dir), name)
    assert 0 < result_df.count() <= 2 * docs.count()
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result_df.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result_df.drop("n_chars"))) <= set(
            collect_sorted_rows(docs.drop("n_chars"))
        )


def test_empty_corpus_returns_no_rows(spark, unlabelled_dir):
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []
