"""Process a backlog of batches in a single load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.offers import RowInput
from gridloom.plans.load import build_write_set, register_sources
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_position
from gridloom.schemas import FACT_TABLES, LOAD_NO, REPLACE, FactTable
from gridloom.storage.store import Store


def load_backlog(
    store: Store, batches: DataFrame, staged: Mapping[FactTable, DataFrame]
) -> None:
    """Load ``batches`` as if they were applied sequentially, ordered by ``sent_at`` and ``batch_id``.

    For each run key, only the last replace batch and subsequent batches affect the result, so the
    backlog is filtered to those and written in one commit regardless of its size. A batch without a
    ``load_mode`` uses the fact table's default, and any mode other than ``replace`` appends. Fact ids
    increase in batch order, then in row order within each batch.
    """
    load_inputs = [RowInput(df, table) for table, df in staged.items()]
    sources = materialize(
        _get_effective_sources(register_sources(store, load_inputs), batches), "calls"
    )
    changes, quarantined = build_write_set(
        load_inputs, sources, replacing=sources.filter("replaces")
    )
    store.commit(
        [
            replace(change, facts=_with_load_order(change.facts, batches))
            for change in changes
        ],
        quarantined,
    )


def _with_load_order(facts: DataFrame, batches: DataFrame) -> DataFrame:
    sent_times = batches.groupBy(F.col("batch_id").alias("source_id")).agg(
        F.max("sent_at").alias("sent_at")
    )
    joined = materialize(
        lookup_join(
            facts.withColumnRenamed(LOAD_NO, "row_no"),
            sent_times,
            ["source_id"],
            "left",
        ),
        "backlog",
    )
    return with_position(joined, [], ["sent_at", "source_id", "row_no"], LOAD_NO)


def _get_effective_sources(sources: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the sources not superseded by a later batch, flagging whether each ``replaces`` older facts."""
    replaces_by_default = F.col("kind").isin(
        [table.kind for table in FACT_TABLES if table.default_mode == REPLACE]
    )
    source_batches = (
        sources.join(
            batches.withColumnRenamed("batch_id", "source_id"), "source_id", "left"
        )
        .withColumn("turn", F.struct("sent_at", "source_id"))
        .withColumn(
            "replaces", F.coalesce(F.col("load_mode") == REPLACE, replaces_by_default)
        )
    )
    group_keys = ["kind", "scenario_id"]
    cutoffs = source_batches.groupBy(*group_keys).agg(
        F.max(F.when(F.col("replaces"), F.col("turn"))).alias("cutoff")
    )
    is_effective = F.col("cutoff").isNull() | (F.col("turn") >= F.col("cutoff"))
    return (
        source_batches.join(cutoffs, group_keys)
        .filter(is_effective)
        .select(*sources.columns, "replaces")
    )
