"""Running metrics over streams of staged rows.

There is no watermark, because simulated time is unrelated to arrival order and rows can arrive days
late. Each micro-batch appends its updated metrics to a side table as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.cells import is_lost_in_coercion
from gridloom.functions.times import hour_start
from gridloom.functions.values import finite_or_null
from gridloom.operators.conform import violates_constraints, conform_to_schema
from gridloom.operators.stacking import union_per_kind
from gridloom.scaling.joins import lookup_join
from gridloom.schemas import PLAN, RUN_KEY, SERIES_LABELS, TIMESERIES, FactTable
from gridloom.storage.warehouse import Warehouse
from gridloom.streaming.delivery import start_exactly_once_stream


@dataclass(frozen=True)
class MetricsTable:
    """A side table of running metrics. ``keys`` and ``figures`` map its key and metric columns to their types."""

    name: str
    keys: Mapping[str, str]
    figures: Mapping[str, str]

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest version for each key, which is the one with the highest ``row_count``."""
        schema = ", ".join(map(" ".join, {**self.keys, **self.figures}.items()))
        versions = warehouse.table(self.name, schema)
        latest_metrics = [
            F.max_by(name, "row_count").alias(name) for name in self.figures
        ]
        return versions.groupBy(*self.keys).agg(*latest_metrics)

    def track(
        self, metrics: DataFrame, warehouse: Warehouse, trigger_interval: str | None
    ) -> StreamingQuery:
        """Append each update of a streaming aggregation to this table."""
        return start_exactly_once_stream(
            metrics,
            warehouse,
            self.name,
            lambda batch: ([], {self.name: batch}),
            trigger_interval,
            "update",
        )


DAILY_METRICS = MetricsTable(
    "daily_figures",
    keys={**dict.fromkeys([*RUN_KEY, *SERIES_LABELS], "string"), "day_date": "date"},
    figures={
        **dict.fromkeys(["row_count", "finite_count"], "bigint"),
        **dict.fromkeys(["mean_val", "min_val", "max_val"], "double"),
    },
)

HOURLY_INTAKE = MetricsTable(
    "hourly_intake",
    keys={"kind": "string", "hour_start": "timestamp_ntz"},
    figures=dict.fromkeys(
        ["row_count", "late_rows", "over_limit_rows", "non_numeric_rows"], "bigint"
    ),
)


def track_daily_figures(
    series: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``DAILY_METRICS`` up to date: counts, mean, min and max per run, signal and simulated day."""
    metrics = (
        conform_to_schema(series.filter(F.col("ts").isNotNull()), TIMESERIES)
        .withColumns(
            {"day_date": F.col("ts").cast("date"), "val": finite_or_null(F.col("val"))}
        )
        .groupBy(*DAILY_METRICS.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count("val").alias("finite_count"),
            F.avg("val").alias("mean_val"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
        )
    )
    return DAILY_METRICS.track(metrics, warehouse, every)


def track_intake(
    series: DataFrame,
    plans: DataFrame,
    batches: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``HOURLY_INTAKE`` up to date: counts of received, late, constraint-violating and non-numeric rows.

    A row is late if it is received more than an hour after its batch was sent.
    """
    streams = {TIMESERIES: series, PLAN: plans}

    def flag_invalid_rows(table: FactTable) -> DataFrame:
        return streams[table].select(
            "batch_id",
            "received_at",
            violates_constraints(table).alias("over_limit"),
            is_lost_in_coercion(F.col("raw_val")).alias("non_numeric"),
        )

    is_late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL '1' HOUR")
    metrics = (
        lookup_join(
            union_per_kind(flag_invalid_rows),
            batches.select("batch_id", "sent_at"),
            ["batch_id"],
            "left",
        )
        .withColumn("hour_start", hour_start(F.col("received_at")))
        .groupBy(*HOURLY_INTAKE.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if("over_limit").alias("over_limit_rows"),
            F.count_if("non_numeric").alias("non_numeric_rows"),
        )
    )
    return HOURLY_INTAKE.track(metrics, warehouse, every)
