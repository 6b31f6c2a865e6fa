from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names collide with those the operators use."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return documents(spark, edge_case_rows()).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
