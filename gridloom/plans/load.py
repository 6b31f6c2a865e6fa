"""Load long-format rows into a store: validate constraints, get or create scenario ids, then append or replace."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.operators.offers import LoadInput, RowInput
from gridloom.operators.scenarios import (
    distinct_scenarios,
    get_canonical_ids,
    assign_scenario_ids,
)
from gridloom.operators.stacking import union_by_name
from gridloom.scaling.scratch import materialize
from gridloom.scaling.tasks import run_in_parallel
from gridloom.schemas import (
    PLAN,
    REPLACE,
    RUN_KEY,
    SOURCE_KEY,
    TIMESERIES,
    UPLOAD,
    FactTable,
)
from gridloom.storage.store import TableChange, ReadableStore, Store

# The writes of a single load: fact table changes, and side table rows keyed by table name.
WriteSet = tuple[list[TableChange], dict[str, DataFrame]]


def load_timeseries(
    store: Store, df: DataFrame, mode: str = TIMESERIES.default_mode
) -> None:
    """Load long-format time-series rows, appending by default."""
    load_rows(store, TIMESERIES, df, mode)


def load_plan(store: Store, df: DataFrame, mode: str = PLAN.default_mode) -> None:
    """Load plan rows, replacing stored plans with the same run keys by default."""
    load_rows(store, PLAN, df, mode)


def load_rows(store: Store, table: FactTable, df: DataFrame, mode: str) -> None:
    """Atomically load ``df``, which must include the run key columns.

    ``"upload"`` appends without deduplicating. ``"replace"`` first deletes this table's facts for the
    incoming run keys. Rows that violate constraints go to ``quarantine_table_name(table)``.
    """
    if mode not in (UPLOAD, REPLACE):
        raise ValueError(f"mode must be {UPLOAD!r} or {REPLACE!r}, not {mode!r}")
    load_inputs = [RowInput(df, table)]
    sources = register_sources(store, load_inputs)
    store.commit(
        *build_write_set(
            load_inputs, sources, replacing=sources if mode == REPLACE else None
        )
    )


def copy_tables(source: ReadableStore, target: Store, *tables: FactTable) -> None:
    """Copy the scenario dimension and the given fact tables to an empty store, preserving all ids."""
    target.add_scenarios(source.scenarios())
    target.commit([TableChange(table, source.facts(table)) for table in tables], {})


def quarantine_table_name(table: FactTable) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"refused_{table.kind}"


def register_sources(store: Store, load_inputs: Iterable[LoadInput]) -> DataFrame:
    """Union the sources of all inputs, tagged with their ``kind``, and apply ``upsert_scenarios``.

    Scenarios are only created for run keys with at least one valid row.
    """
    sources = union_by_name(
        load_input.sources().withColumn("kind", F.lit(load_input.table.kind))
        for load_input in load_inputs
    )
    return upsert_scenarios(store, sources)


def upsert_scenarios(store: Store, df: DataFrame) -> DataFrame:
    """Insert run keys missing from the store and return ``df`` with ``scenario_id`` and ``is_new``.

    Existing ids never change, and new ids are greater than all existing ones.
    """
    scenarios = store.scenarios()
    observation = Observation()
    is_new = F.col("scenario_id").isNull()
    joined = df.join(get_canonical_ids(scenarios), RUN_KEY, "left").observe(
        observation, F.count_if(is_new).alias("unknown")
    )
    resolved, max_id = run_in_parallel(
        store.spark,
        lambda: materialize(joined, "run-keys").withColumn("is_new", is_new),
        lambda: max(scenarios.agg(F.max("scenario_id")).first()[0] or 0, 0),
    )
    if not (unmatched_count := observation.get["unknown"]):
        return resolved

    new_scenarios = assign_scenario_ids(
        distinct_scenarios(resolved.filter("is_new")), unmatched_count, max_id
    )
    result = (
        resolved.join(
            new_scenarios.withColumnRenamed("scenario_id", "new_id"), RUN_KEY, "left"
        )
        .withColumn("scenario_id", F.coalesce("scenario_id", "new_id"))
        .drop("new_id")
    )
    _, result = run_in_parallel(
        store.spark,
        partial(store.add_scenarios, new_scenarios),
        partial(materialize, result, "run-keys"),
    )
    return result


def build_write_set(
    load_inputs: Sequence[LoadInput],
    sources: DataFrame,
    replacing: DataFrame | None = None,
) -> WriteSet:
    """Build the writes that store the rows of the registered ``sources`` and quarantine rejected rows.

    Sources in ``replacing`` overwrite existing facts with the same kind and run key. A source has rows
    by definition, so an empty or rejected replacement deletes nothing.
    """

    def build_change(load_input: LoadInput) -> TableChange:
        matches_kind = F.col("kind") == load_input.table.kind
        facts = load_input.facts(
            sources.filter(matches_kind).select(*SOURCE_KEY, "scenario_id")
        )
        if replacing is None:
            return TableChange(load_input.table, facts)
        replaced_ids = replacing.filter(matches_kind & ~F.col("is_new")).select(
            "scenario_id"
        )
        return TableChange(load_input.table, facts, replaced_ids)

    results = run_in_parallel(
        sources.sparkSession,
        *[partial(build_change, load_input) for load_input in load_inputs],
        *[load_input.refused for load_input in load_inputs],
    )
    changes = results[: len(load_inputs)]
    quarantined = results[len(load_inputs) :]
    return changes, {
        quarantine_table_name(load_input.table): df
        for load_input, df in zip(load_inputs, quarantined)
    }
