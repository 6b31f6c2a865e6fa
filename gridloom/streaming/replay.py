"""Replay stored tables and archived folders as streams, for backfills or restart testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.scaling.scratch import scratch_path
from gridloom.sinks.folder import restore_archive

NUM_ROUNDS = 3

# A round that exceeds this size is processed in multiple micro-batches.
_BATCH_BYTES = 64 * 1024**3


def replay_tables(
    tables: Mapping[str, DataFrame],
    start: Callable[..., StreamingQuery],
    portions: int = NUM_ROUNDS,
) -> None:
    """Replay all rows of ``tables``, passing one stream per table to ``start`` as a keyword argument.

    Rows arrive out of order over ``portions`` rounds, with source batches split across rounds. The
    query stops after each round and restarts from its checkpoint for the next.
    """
    spark = next(iter(tables.values())).sparkSession
    input_dirs = {name: scratch_path(spark, "inbox") for name in tables}
    for round_no in range(portions):
        in_round = _round_no(F.col("received_at"), portions) == round_no
        for name, df in tables.items():
            df.filter(in_round).write.parquet(input_dirs[name], mode="append")
        streams = {
            name: spark.readStream.schema(df.schema)
            .option("maxBytesPerTrigger", _BATCH_BYTES)
            .parquet(input_dirs[name])
            for name, df in tables.items()
        }
        start(**streams).awaitTermination()


def replay_archive(
    result_files: DataFrame,
    result_lines: DataFrame,
    root: str,
    start: Callable[[], StreamingQuery],
    portions: int = NUM_ROUNDS,
) -> None:
    """Restore an archive under ``root`` in ``portions`` rounds of whole files, running ``start`` after each."""
    for round_no in range(portions):
        in_round = _round_no(F.col("file_id").cast("long"), portions) == round_no
        restore_archive(
            result_files.filter(in_round), result_lines.filter(in_round), root, add=True
        )
        start().awaitTermination()


def _round_no(key: Column, portions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(portions))
