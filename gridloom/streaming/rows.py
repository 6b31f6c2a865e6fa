"""Streaming ingestion of staged rows into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.operators.offers import RowInput
from gridloom.plans.load import WriteSet
from gridloom.schemas import PLAN, RUN_KEY, SCHEMAS, SERIES_LABELS, TIMESERIES
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming.delivery import start_exactly_once_stream
from gridloom.streaming.revisions import append_all, keep_latest_revision

_DISTINCT_READINGS = "distinct_readings"
_DEDUP_KEY = [*RUN_KEY, *SERIES_LABELS, "ts", "raw_val"]


def append_timeseries(
    series: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append a stream of long-format rows, assigning an id to each run key when it is first seen."""

    def build_writes(batch_df: DataFrame) -> WriteSet:
        return append_all(warehouse, [RowInput(batch_df, TIMESERIES)])

    return start_exactly_once_stream(
        series, warehouse, "append_timeseries", build_writes, every
    )


def replace_plans(
    plans: DataFrame, batches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Replace each run's plan with its latest batch by ``sent_at``, even if a batch spans micro-batches."""
    revisions_df = batches.selectExpr(
        "batch_id AS source_id", "sent_at AS revised_at", "batch_id AS revision_id"
    )

    def build_writes(batch_df: DataFrame) -> WriteSet:
        return keep_latest_revision(warehouse, [RowInput(batch_df, PLAN)], revisions_df)

    return start_exactly_once_stream(
        plans, warehouse, "replace_plans", build_writes, every
    )


def drop_redeliveries(
    series: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings, appending each to the ``distinct_readings`` table in its first micro-batch.

    Uses an aggregation because partial aggregation combines duplicates before the shuffle, whereas a
    streaming ``dropDuplicates`` sends all duplicates of a reading to one task. Duplicates can arrive
    arbitrarily late, so no watermark evicts state; use the RocksDB state store, as ``build_session`` does.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable on replay.
    seen_at = F.col("seen_at")
    flagged_df = (
        series.withColumn("seen_at", F.current_timestamp())
        .groupBy(*_DEDUP_KEY)
        .agg((F.min(seen_at) == F.max(seen_at)).alias("is_first"))
    )

    def build_writes(updated_df: DataFrame) -> WriteSet:
        return [], {
            _DISTINCT_READINGS: updated_df.filter("is_first").select(*_DEDUP_KEY)
        }

    return start_exactly_once_stream(
        flagged_df, warehouse, _DISTINCT_READINGS, build_writes, every, "update"
    )


def read_distinct_readings(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated table written by ``drop_redeliveries``."""
    return warehouse.table(_DISTINCT_READINGS, SCHEMAS["staged_series"]).select(
        *_DEDUP_KEY
    )
