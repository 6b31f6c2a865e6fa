"""Dry-run reports that preview the effect of loading staged rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cells import is_lost_in_coercion
from gridloom.operators.conform import check_constraints, filter_valid_rows
from gridloom.operators.offers import RowInput
from gridloom.operators.scenarios import get_canonical_ids, resolve_scenario_id
from gridloom.operators.stacking import union_per_kind, union_by_name
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.schemas import RUN_KEY, SERIES_KEY, SERIES_LABELS, TIMESERIES, FactTable
from gridloom.storage.store import ReadableStore


def constraint_violations(staged: Mapping[FactTable, DataFrame]) -> DataFrame:
    """Count the rows that violate warehouse constraints, per batch, run key, column and rule."""
    violations = union_per_kind(
        lambda table: check_constraints(staged[table], table), staged
    )
    return violations.groupBy(
        "kind", "batch_id", *RUN_KEY, "column_name", "rule_name"
    ).agg(F.count("*").alias("bad_rows"), F.max("length").alias("longest"))


def rejected_rows(staged: Mapping[FactTable, DataFrame]) -> DataFrame:
    """Return the rejected rows for both fact tables, with their ``broken_columns``."""

    def get_rejected_rows(table: FactTable) -> DataFrame:
        rejected = RowInput(staged[table], table).refused()
        return rejected.withColumnRenamed(table.labels[-1], "measure_name")

    return union_per_kind(get_rejected_rows).select(
        "kind",
        "batch_id",
        *RUN_KEY,
        "ts",
        "component",
        "zone_name",
        "measure_name",
        "raw_val",
        "unit",
        "alias_name",
        F.col("violations.column_name").alias("broken_columns"),
    )


def coercion_losses(staged: Mapping[FactTable, DataFrame]) -> DataFrame:
    """Report each raw value that a load would silently coerce to null, with row and run key counts."""
    return (
        union_per_kind(staged.get, staged)
        .filter(is_lost_in_coercion(F.col("raw_val")))
        .groupBy("kind", "raw_val")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*RUN_KEY).alias("run_keys"),
            F.min("received_at").alias("first_received"),
        )
    )


def replace_impact(staged_series: DataFrame, store: ReadableStore) -> DataFrame:
    """Count the timestamps a replace would add, remove or change in each series of an existing run key."""
    valid_rows = filter_valid_rows(staged_series, TIMESERIES)
    staged_keys = valid_rows.select(*RUN_KEY).distinct()
    matched_runs = materialize(
        get_canonical_ids(store.scenarios()).join(staged_keys, RUN_KEY), "runs"
    )
    existing_facts = lookup_join(
        store.facts(TIMESERIES),
        matched_runs.select("scenario_id"),
        ["scenario_id"],
        "left_semi",
    )
    combined = union_by_name(
        df.select(*SERIES_KEY, "ts", "val", F.lit(is_new).alias("is_new"))
        for df, is_new in [
            (resolve_scenario_id(valid_rows, matched_runs), True),
            (existing_facts, False),
        ]
    )

    in_new = F.col("in_new")
    in_old = F.col("in_old")
    values_match = F.col("agree")
    value_flags = combined.groupBy(*SERIES_KEY, "ts", "val").agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old")
    )
    timestamp_flags = value_flags.groupBy(*SERIES_KEY, "ts").agg(
        F.bool_or(in_new).alias("in_new"),
        F.bool_or(in_old).alias("in_old"),
        F.bool_and(in_new & in_old).alias("agree"),
    )
    conditions = {
        "added_times": ~in_old,
        "removed_times": ~in_new,
        "changed_times": in_new & in_old & ~values_match,
        "same_times": values_match,
    }
    impact = timestamp_flags.groupBy(*SERIES_KEY).agg(
        *[F.count_if(c).alias(name) for name, c in conditions.items()]
    )
    return lookup_join(impact, matched_runs, ["scenario_id"]).select(
        *RUN_KEY, *SERIES_LABELS, *conditions
    )
