"""Reassemble multiline records whose quoted fields contain line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.headers import line_block
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_preceding, with_preceding_total


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into a single row that keeps the first line number.

    A line continues a record if an odd number of quotes precedes it in its file. This is a running
    total, so files can still be split across tasks. Quotes must occur only in quoted fields.
    """
    quote_count = F.regexp_count("line_text", F.lit('"'))
    with_quote_totals = with_preceding_total(
        lines, ["file_id"], ["line_no"], line_block(), quotes=quote_count
    )
    record_start = F.when(F.col("quotes").bitwiseAND(1) == 0, F.col("line_no"))
    with_record_starts = with_preceding(
        with_quote_totals,
        ["file_id"],
        "line_no",
        line_block(),
        earlier_start=record_start,
    )

    file_columns = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    records = with_record_starts.groupBy(
        *file_columns, F.coalesce(record_start, "earlier_start")
    ).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("line_text"),
    )
    return materialize(records.select(*lines.columns), "records")
