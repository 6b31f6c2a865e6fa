"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from gridloom.queries import sql
from gridloom.schemas import SCHEMAS
from gridloom.sources.tables import table_path


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted deterministically with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    columns, expected = run_sql(sql.load_statement(query_name), data_dir)
    assert df.columns == columns, f"got {df.columns}, wanted {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
