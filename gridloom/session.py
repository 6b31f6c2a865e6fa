"""Spark session setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only performance and memory use, never results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-format rows compress so well that even a small file or shuffle can keep every core busy.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid the overhead of one listing task per new file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # One ingest generates more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep sketches and collected lists hash-aggregated for longer before falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streams accept arbitrarily late data and never expire state, so keep that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "gridloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a tuned session. Leave ``master`` unset when ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
