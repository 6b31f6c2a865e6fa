"""Tests for cached column expressions that are reused across query plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridloom.operators.scan import cell_at
from tests.support.compare import collect_sorted_rows
from tests.support.samples import make_df


def test_expressions_are_cached_for_string_but_not_column_arguments(spark):
    assert cell_at("place") is cell_at("place")
    assert cell_at("place") is not cell_at("other")
    assert cell_at(F.col("place")) is not cell_at(column_no=F.col("place"))


def test_cached_expression_is_reusable_across_sessions_and_in_self_joins(
    spark, strict_spark
):
    for session in (spark, strict_spark):
        records = make_df(session, "place bigint", [(0,), (1,), (2,)]).withColumn(
            "fields", F.lit(['"a"', "NA"])
        )
        left, right = (
            records.select("place", cell_at("place").alias(name))
            for name in ("own", "next")
        )
        joined = left.join(right.withColumn("place", (F.col("place") + 2) % 3), "place")
        assert collect_sorted_rows(joined) == [
            (0, "a", None),
            (1, None, None),
            (2, None, "a"),
        ]
