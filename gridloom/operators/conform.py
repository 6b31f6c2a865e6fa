"""Conform incoming rows to the storage schema and validate them against warehouse constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cells import coerce_numeric
from gridloom.schemas import MISSING_LABEL, RUN_KEY, FactTable

_OPTIONAL_COLUMNS = ("unit", "alias_name")


def conform_to_schema(df: DataFrame, table: FactTable) -> DataFrame:
    """Return ``df`` with all of ``table.columns`` in their storage types; extra columns pass through.

    Null labels become the string ``nan``. If there is no ``val`` column, it is parsed from
    ``raw_val``. Non-numeric values and NaN become null, and the row is kept.
    """
    available_columns = set(df.columns) | (
        {"val"} if "raw_val" in df.columns else set()
    )
    required_columns = [
        name for name in (*table.columns, *RUN_KEY) if name not in _OPTIONAL_COLUMNS
    ]
    if missing_columns := [
        name for name in required_columns if name not in available_columns
    ]:
        raise ValueError(
            f"{table.kind} rows lack the column(s) {', '.join(missing_columns)}"
        )

    column_exprs = {
        name: (F.col(name) if name in available_columns else F.lit(None)).cast("string")
        for name in table.max_lengths
    }
    column_exprs.update(
        {
            name: F.coalesce(column_exprs[name], F.lit(MISSING_LABEL))
            for name in table.labels
        }
    )
    if "ts" in table.columns:
        column_exprs["ts"] = F.col("ts").cast("timestamp_ntz")
    if "val" in df.columns:
        column_exprs["val"] = F.nanvl(F.col("val").cast("double"), F.lit(None))
    else:
        column_exprs["val"] = coerce_numeric(F.col("raw_val"))
    return df.withColumns(column_exprs)


def violates_constraints(table: FactTable) -> Column:
    """Return a predicate that is true if a row violates any constraint of ``table``; never null."""
    return F.expr(
        " OR ".join(condition for _, _, condition in _constraint_rules(table))
    )


def filter_valid_rows(df: DataFrame, table: FactTable) -> DataFrame:
    """Conform rows to the schema of ``table`` and return those that satisfy its constraints."""
    return conform_to_schema(df, table).filter(~violates_constraints(table))


def filter_invalid_rows(df: DataFrame, table: FactTable) -> DataFrame:
    """Return the rows that violate a constraint of ``table``, each with a ``violations`` array."""
    violations_sql = ", ".join(
        f"IF({condition}, struct('{name}' AS column_name, '{rule}' AS rule_name, "
        f"length({name}) AS length), NULL)"
        for name, rule, condition in _constraint_rules(table)
    )
    invalid_rows = df.filter(violates_constraints(table))
    return invalid_rows.withColumn(
        "violations", F.expr(f"array_compact(array({violations_sql}))")
    )


def check_constraints(df: DataFrame, table: FactTable) -> DataFrame:
    """Return one row per constraint violation, with ``column_name``, ``rule_name`` and ``length``."""
    invalid_rows = filter_invalid_rows(conform_to_schema(df, table), table)
    return invalid_rows.select("*", F.inline("violations")).drop("violations")


def _constraint_rules(table: FactTable) -> list[tuple[str, str, str]]:
    """Return a (column name, rule name, SQL violation condition) tuple for each constraint."""
    not_null_rules = [
        (name, "missing", f"{name} IS NULL") for name in (*RUN_KEY, *table.required)
    ]
    # Byte length takes constant time, so check it first and count characters only if it exceeds the limit.
    length_rules = [
        (
            name,
            "too_long",
            f"(octet_length({name}) > {limit} AND length({name}) > {limit}) IS TRUE",
        )
        for name, limit in table.max_lengths.items()
    ]
    return not_null_rules + length_rules
