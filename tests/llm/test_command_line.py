from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from gridloom.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support.compare import collect_sorted_rows


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    documents(spark, [(1, "same"), (2, "same"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = [
        "document_fingerprints",
        str(tmp_path),
        "--output",
        str(tmp_path / "result"),
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    fingerprints = dict(collect_sorted_rows(spark.read.parquet(argv[-1])))
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
