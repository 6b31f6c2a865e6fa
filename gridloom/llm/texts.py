"""Helpers for passing full texts to Python UDFs in size-bounded Arrow batches and avoiding column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchFunction = Callable[[list[bytes]], Sequence[Any]]

_SLICE_BYTES = 1 << 20


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing malformed bytes (which Spark strings may contain) with U+FFFD."""
    return raw.decode(errors="replace")


def slice_by_bytes(values: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of binary values totalling about ``max_bytes``. An oversized value gets its own slice, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start, bytes_consumed = 0, 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, bytes_consumed + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop
        bytes_consumed = end_offsets[stop - 1]


def map_bytes(
    values: Column, batch_fn_factory: Callable[[], BatchFunction], result_type: str
) -> Column:
    """Map each of the non-null binary ``values`` to a result of ``result_type``, without a shuffle.

    ``batch_fn_factory`` is called once per non-empty task, so use it to initialize a model or cache.
    It returns a function that takes a list of values and returns one result per value.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or batch_fn_factory()
            for chunk in slice_by_bytes(batch):
                yield pa.array(batch_fn(batch[chunk].to_pylist()), arrow_type)

    return F.arrow_udf(map_batches, spark_type)(values)


def map_text(
    text: Column | str, function: Callable[[str], Any], result_type: str
) -> Column:
    """Apply a stateless function to each full text, treating null as the empty string."""
    return map_bytes(
        utf8(text),
        lambda: lambda texts: [function(decode_utf8(raw)) for raw in texts],
        result_type,
    )


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all existing columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse ``pack_columns``. Each of ``result_cols`` replaces the column of the same name or is appended."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(f"`{name}`", column)
    return df.select(row.alias("row")).select("row.*")
