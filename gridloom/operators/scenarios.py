"""Map between run keys and surrogate ids in the scenario dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.joins import estimate_fact_tasks, lookup_join
from gridloom.scaling.windows import with_position
from gridloom.schemas import RUN_KEY


def has_run_key(duration: str, scenario: str) -> Column:
    return (F.col("duration") == duration) & (F.col("scenario") == scenario)


def distinct_scenarios(df: DataFrame) -> DataFrame:
    """Return the distinct run keys. Case, whitespace and leading zeros are significant."""
    return df.select(*RUN_KEY).distinct()


def get_canonical_ids(scenarios: DataFrame) -> DataFrame:
    """Return the canonical id that loads use for each run key: the lowest, if the key is duplicated."""
    return scenarios.groupBy(*RUN_KEY).agg(F.min("scenario_id").alias("scenario_id"))


def find_scenario_id(scenarios: DataFrame, duration: str, scenario: str) -> int | None:
    """Return the canonical id for a run key, or None if the key is unknown."""
    return (
        scenarios.filter(has_run_key(duration, scenario))
        .agg(F.min("scenario_id"))
        .first()[0]
    )


def assign_scenario_ids(
    run_keys: DataFrame, key_count: int, max_id: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign sequential ids after ``max_id`` to at most ``key_count`` distinct run keys, in key order."""
    indexed_keys = with_position(
        run_keys,
        [],
        RUN_KEY,
        "scenario_id",
        rows_per_task=rows_per_task,
        most_rows=key_count,
    )
    return indexed_keys.withColumn("scenario_id", F.col("scenario_id") + max_id + 1)


def resolve_scenario_id(df: DataFrame, scenario_ids: DataFrame) -> DataFrame:
    """Look up ``scenario_id`` by joining on all other columns of ``scenario_ids``; drop unmatched rows."""
    return lookup_join(
        df.drop("scenario_id"),
        scenario_ids,
        [name for name in scenario_ids.columns if name != "scenario_id"],
    )


def with_scenario(facts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Add each fact's run key. Facts with no matching id in ``scenarios`` are dropped."""
    return lookup_join(
        facts, scenarios, ["scenario_id"], tasks=estimate_fact_tasks(facts)
    )


def loaded_scenarios(facts: DataFrame) -> DataFrame:
    """Return the scenario ids that have at least one fact row."""
    return facts.select("scenario_id").distinct()
