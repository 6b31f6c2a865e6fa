"""Redaction and formatting of the spans detected by the scanners."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.texts import decode_utf8, utf8


def redact(
    df: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Replace each span in ``text_col`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null,
    and span offsets still refer to the unredacted text.
    """

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        masked = (
            _mask_spans(decode_utf8(raw.as_py()), spans.as_py() or [])
            for raw, spans in zip(texts, span_lists)
        )
        return pa.array(masked, pa.string(), size=len(texts))

    masked = F.arrow_udf(mask_batch, "string")(utf8(text_col), spans_col)
    return df.withColumn(text_col, F.when(F.col(text_col).isNotNull(), masked))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
