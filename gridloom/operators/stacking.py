"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.schemas import FACT_TABLES, FactTable


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_per_kind(
    build_df: Callable[[FactTable], DataFrame],
    tables: Iterable[FactTable] = FACT_TABLES,
) -> DataFrame:
    """Union the results of ``build_df`` for each fact table, with a leading ``kind`` column."""
    return union_by_name(
        build_df(table).select(F.lit(table.kind).alias("kind"), "*") for table in tables
    )
