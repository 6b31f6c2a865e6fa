"""Warehouse reports and reconciliation against the source folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.analytics.points import week_block
from gridloom.operators.conform import violates_constraints, filter_valid_rows
from gridloom.operators.plan_files import plan_to_table
from gridloom.operators.scan import Scan
from gridloom.operators.scenarios import has_run_key, get_canonical_ids, with_scenario
from gridloom.operators.stacking import union_per_kind, union_by_name
from gridloom.operators.timeseries import timeseries_to_long
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join, sparse_lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_preceding_total
from gridloom.schemas import PLAN, RUN_KEY, SERIES_KEY, TIMESERIES, FactTable
from gridloom.storage.store import ReadableStore

FACT_CONTENT_COLUMNS = [
    "ts",
    "component",
    "zone_name",
    "measure_name",
    "val",
    "unit",
    "alias_name",
]


def table_with_run_key(store: ReadableStore, table: FactTable) -> DataFrame:
    """Return the rows of one fact table with their scenario id and run key."""
    return store.keyed_facts(table).select("scenario_id", *RUN_KEY, *table.columns)


def facts_with_run_key(store: ReadableStore) -> DataFrame:
    """Return the union of both fact tables, with each row's run key."""
    return _union_fact_tables(store.keyed_facts).select(
        "kind", "fact_id", "scenario_id", *RUN_KEY, *FACT_CONTENT_COLUMNS
    )


def facts_by_source(store: ReadableStore) -> DataFrame:
    """Return facts with a non-null ``source_id``, adding a 1-based ``row_no`` per source in fact id order."""
    facts = _union_fact_tables(store.keyed_facts).filter(F.col("source_id").isNotNull())
    block = F.shiftright("fact_id", 17)
    ranked = with_preceding_total(
        facts, ["kind", "source_id"], ["fact_id"], block, earlier=F.lit(1)
    )
    row_no = (F.col("earlier") + 1).alias("row_no")
    return ranked.select(
        "source_id", row_no, "kind", "fact_id", *RUN_KEY, *FACT_CONTENT_COLUMNS
    )


def scenario_extract(store: ReadableStore, duration: str, scenario: str) -> DataFrame:
    """Return all facts for a run key, across all of its scenario ids."""
    ids = (
        store.scenarios().filter(has_run_key(duration, scenario)).select("scenario_id")
    )
    min_id, max_id = ids.agg(F.min("scenario_id"), F.max("scenario_id")).first()
    # Literal bounds are pushed down to the scan, which then skips the row groups of other scenarios.
    candidates = _union_fact_tables(store.facts).filter(
        F.col("scenario_id").between(F.lit(min_id), F.lit(max_id))
    )
    return with_scenario(candidates, ids).select(
        "kind", "fact_id", *FACT_CONTENT_COLUMNS
    )


def scenario_load_status(store: ReadableStore) -> DataFrame:
    """Report which fact tables hold data for each scenario, to identify partially loaded and empty scenarios."""
    timeseries_counts = (
        store.facts(TIMESERIES)
        .groupBy(*SERIES_KEY)
        .count()
        .groupBy("scenario_id")
        .agg(
            F.sum("count").alias("timeseries_rows"), F.count("*").alias("series_count")
        )
    )
    plan_counts = (
        store.facts(PLAN).groupBy("scenario_id").agg(F.count("*").alias("plan_rows"))
    )
    count_columns = ["timeseries_rows", "series_count", "plan_rows"]
    has_readings = F.col("timeseries_rows") > 0
    has_plan = F.col("plan_rows") > 0
    status = (
        F.when(has_readings & has_plan, "complete")
        .when(has_readings, "timeseries_only")
        .when(has_plan, "plan_only")
        .otherwise("empty")
    )
    scenarios = store.scenarios()
    return (
        scenarios.join(
            get_canonical_ids(scenarios).withColumnRenamed("scenario_id", "key_id"),
            RUN_KEY,
        )
        .join(timeseries_counts, "scenario_id", "left")
        .join(plan_counts, "scenario_id", "left")
        .fillna(0, count_columns)
        .select(
            "scenario_id",
            *RUN_KEY,
            *count_columns,
            status.alias("status"),
            (F.col("scenario_id") == F.col("key_id")).alias("is_key_id"),
        )
    )


def integrity_violations(store: ReadableStore) -> DataFrame:
    """Count, per non-empty fact table, violations of the key and column constraints that files cannot enforce."""

    def flag_violations(table: FactTable) -> DataFrame:
        facts = lookup_join(
            store.facts(table), store.scenarios(), ["scenario_id"], "left"
        )
        return (
            facts.withColumn("is_orphan", F.col("duration").isNull())
            .fillna("", RUN_KEY)
            .select(
                F.col(table.id_column).alias("fact_id"),
                "is_orphan",
                violates_constraints(table).alias("too_much"),
            )
        )

    return (
        union_per_kind(flag_violations)
        .groupBy("kind")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("fact_id")).alias("repeated_ids"),
            F.count_if("is_orphan").alias("orphan_rows"),
            F.count_if("too_much").alias("over_limit_rows"),
        )
    )


def reconcile(scan: Scan, store: ReadableStore) -> DataFrame:
    """Compare a source folder's rows with the stored rows, per kind and run key.

    The sides are compared as multisets. They are unioned, shuffled once and counted per distinct row, which
    avoids a many-to-many join on duplicates. Rows are grouped by their run key's canonical (lowest) id, which
    is joined to files before the reshape and which most facts already have. Only run keys without an id are
    shuffled as strings.
    """
    key_id = F.col("key_id")
    ids = store.scenarios().withColumn(
        "key_id", F.min("scenario_id").over(Window.partitionBy(*RUN_KEY))
    )
    canonical_ids = ids.select(*RUN_KEY, "key_id").distinct()
    id_mapping = materialize(
        ids.filter(key_id != F.col("scenario_id")).select("scenario_id", "key_id"),
        "redirects",
    )
    keyed_scan = replace(
        scan,
        files=materialize(scan.sound().join(canonical_ids, RUN_KEY, "left"), "files"),
    )
    incoming = {
        TIMESERIES: timeseries_to_long(keyed_scan, "key_id"),
        PLAN: plan_to_table(keyed_scan, "key_id"),
    }
    run_columns = ["key_id", "new_key"]

    def reconcile_table(table: FactTable) -> DataFrame:
        source_rows = filter_valid_rows(incoming[table], table).select(
            key_id,
            F.when(key_id.isNull(), F.struct(*RUN_KEY)).alias("new_key"),
            *table.columns,
            F.lit(True).alias("in_folder"),
        )
        facts = store.facts(table)
        stored_rows = sparse_lookup_join(
            facts, id_mapping, ["scenario_id"], "left"
        ).select(
            F.coalesce(key_id, "scenario_id").alias("key_id"),
            *table.columns,
            F.lit(False).alias("in_folder"),
        )
        row_counts = (
            union_by_name([source_rows, stored_rows])
            .withColumn("week", week_block() if table == TIMESERIES else F.lit(0))
            .repartition(
                max(estimate_fact_tasks(facts), estimate_fact_tasks(scan.lines)),
                *run_columns,
                *table.labels,
                "week",
            )
            .groupBy(*run_columns, "week", *table.columns)
            .agg(
                F.count_if("in_folder").alias("offered"),
                F.count_if(~F.col("in_folder")).alias("held"),
            )
        )
        count_diff = F.col("offered") - F.col("held")
        return row_counts.groupBy(*run_columns).agg(
            F.sum("offered").alias("folder_rows"),
            F.sum("held").alias("stored_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )

    status = (
        F.when(F.col("stored_rows") == 0, "not_loaded")
        .when(F.col("folder_rows") == 0, "no_source")
        .when(F.col("missing_rows") + F.col("surplus_rows") == 0, "equal")
        .otherwise("differs")
    )
    return (
        union_per_kind(reconcile_table)
        .join(
            canonical_ids.select("key_id", F.struct(*RUN_KEY).alias("known_key")),
            "key_id",
            "left",
        )
        .withColumn("run_key", F.coalesce("known_key", "new_key"))
        .filter(F.col("run_key").isNotNull())
        .select(
            "kind",
            "run_key.*",
            "folder_rows",
            "stored_rows",
            "missing_rows",
            "surplus_rows",
        )
        .withColumn("status", status)
    )


def _union_fact_tables(read_facts: Callable[[FactTable], DataFrame]) -> DataFrame:
    return union_per_kind(
        lambda table: read_facts(table).withColumnsRenamed(
            {table.id_column: "fact_id", table.labels[-1]: "measure_name"}
        )
    )
