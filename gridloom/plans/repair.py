"""Clean up duplicates left in a warehouse by unchecked appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.analytics.points import repartition_by_week
from gridloom.operators.scenarios import get_canonical_ids
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import BLOCK
from gridloom.schemas import FACT_TABLES, RUN_KEY, SERIES_KEY, TIMESERIES
from gridloom.storage.warehouse import Warehouse


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the lowest ``reading_id`` and counting occurrences in ``copies``.

    Readings with the same series and timestamp but different values are kept and flagged ``in_conflict``.
    Both steps use the same partitioning by series and week, so only one shuffle is needed.
    """
    key_cols = [*SERIES_KEY, BLOCK, "ts"]
    deduped = (
        repartition_by_week(readings)
        .groupBy(*key_cols, "val")
        .agg(F.min("reading_id").alias("reading_id"), F.count("*").alias("copies"))
    )
    in_conflict = F.count("*").over(Window.partitionBy(*key_cols)) > 1
    return deduped.select(
        "reading_id",
        *TIMESERIES.columns,
        "scenario_id",
        "copies",
        in_conflict.alias("in_conflict"),
    )


def merge_duplicate_scenarios(warehouse: Warehouse) -> DataFrame:
    """Atomically remap each run key's facts to its lowest scenario id and drop its other ids.

    Returns the number of ids removed, facts stored and facts gained for each remaining scenario.
    """
    scenarios = warehouse.scenarios()
    canonical_scenarios = get_canonical_ids(scenarios).select("scenario_id", *RUN_KEY)
    id_mapping = scenarios.join(
        canonical_scenarios.withColumnRenamed("scenario_id", "key_id"), RUN_KEY
    )
    is_duplicate = F.col("scenario_id") != F.col("key_id")
    remapped_ids = materialize(
        id_mapping.filter(is_duplicate).select("scenario_id", "key_id"), "redirects"
    )

    tables = {"scenarios": canonical_scenarios}
    counts_before = {}
    for table in FACT_TABLES:
        facts = warehouse.facts(table)
        counts_before[table] = _row_counts(facts, "held_before")
        tables[table.name] = (
            lookup_join(facts, remapped_ids, ["scenario_id"], "left")
            .withColumn("scenario_id", F.coalesce("key_id", "scenario_id"))
            .select(*facts.columns)
        )
    warehouse.rewrite(tables)

    removed_counts = _row_counts(
        remapped_ids.select(F.col("key_id").alias("scenario_id")), "ids_removed"
    )
    report = warehouse.scenarios().join(removed_counts, "scenario_id", "left")
    for table in FACT_TABLES:
        count_col = f"{table.kind}_rows"
        report = (
            report.join(
                _row_counts(warehouse.facts(table), count_col), "scenario_id", "left"
            )
            .join(counts_before[table], "scenario_id", "left")
            .fillna(0)
            .withColumn(f"{table.kind}_moved", F.col(count_col) - F.col("held_before"))
            .drop("held_before")
        )
    return report


def _row_counts(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("scenario_id").agg(F.count("*").alias(count_col))
