"""Load strategies for streams: append all rows, or keep only the latest revision of each run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.offers import LoadInput
from gridloom.plans.load import WriteSet, build_write_set, register_sources
from gridloom.scaling.scratch import materialize
from gridloom.storage.store import Store

# The side table that records each revision as it becomes current.
REVISIONS = "revisions"

_REPLACE_KEY = ["kind", "scenario_id"]
_REVISION_COLUMNS = [*_REPLACE_KEY, "revised_at", "revision_id"]


def append_all(store: Store, inputs: Sequence[LoadInput]) -> WriteSet:
    """Build a write set that appends all rows within the limits, creating scenarios as needed."""
    return build_write_set(inputs, register_sources(store, inputs))


def keep_latest_revision(
    store: Store, inputs: Sequence[LoadInput], revisions_df: DataFrame
) -> WriteSet:
    """For each kind and run key, keep only rows from the latest source that has rows within the limits.

    ``revisions_df`` maps each ``source_id`` to its ``revised_at`` and a ``revision_id`` tiebreaker (highest
    wins). A newer source overwrites the stored rows, additional rows from the current source are appended,
    and rows from older sources are dropped, so the result is independent of arrival order.
    """
    sources_df = register_sources(store, inputs).join(revisions_df, "source_id")
    revision = F.struct("revised_at", "revision_id")
    latest_df = sources_df.groupBy(*_REPLACE_KEY).agg(
        F.max_by(F.struct(*sources_df.columns), revision).alias("newest")
    )
    latest_df = latest_df.select("newest.*", F.lit(True).alias("is_newer"))
    if (stored_df := store.side_table(REVISIONS)) is not None:
        current_revision = F.col("current")
        latest_df = (
            latest_df.join(
                stored_df.groupBy(*_REPLACE_KEY).agg(F.max(revision).alias("current")),
                _REPLACE_KEY,
                "left",
            )
            .filter(current_revision.isNull() | (revision >= current_revision))
            .withColumn("is_newer", ~revision.eqNullSafe(current_revision))
        )
    latest_df = materialize(latest_df, "winners")
    changes, side_tables = build_write_set(
        inputs, latest_df, replacing=latest_df.filter("is_newer")
    )
    return changes, {
        **side_tables,
        REVISIONS: latest_df.filter("is_newer").select(*_REVISION_COLUMNS),
    }
