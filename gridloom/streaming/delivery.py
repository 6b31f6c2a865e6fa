"""Exactly-once delivery of micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridloom.plans.load import WriteSet
from gridloom.scaling.scratch import scratch_scope
from gridloom.storage.warehouse import Warehouse


def start_exactly_once_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    build_write_set: Callable[[DataFrame], WriteSet | None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits the write set of each micro-batch, if any, exactly once.

    Spark replays any micro-batch whose completion was not checkpointed. The batch id is therefore
    committed together with the rows, and already committed ids are skipped. The checkpoint is stored
    inside the warehouse to keep the two in sync.

    The query runs every ``trigger_interval``, such as ``"1 minute"``. Without one, it processes all
    available data and stops.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        if warehouse.has_loaded(stream_name, batch_id):
            # Stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            if (write_set := build_write_set(batch)) is not None:
                warehouse.commit(*write_set, stream_batch=(stream_name, batch_id))

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_once)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream_name}")
        .start()
    )
