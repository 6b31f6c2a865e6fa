"""File-level validation. A fault rejects the entire result file without affecting other files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.reuse import reusable
from gridloom.operators.headers import MODEL, TIME
from gridloom.schemas import PLAN, TIMESERIES

# A plan's Model column is split into these columns, so the file must not already contain them.
MODEL_PARTS = ("Component", "Zone")


@reusable
def file_verdict() -> Column:
    """Aggregate a file's column profiles into its first ``(fault, bad_lines)``, or null if it is valid.

    The input must include one unnamed overflow column after the last header column. Any cell in it
    indicates a line with too many fields, so validation needs no separate pass.
    """
    name = F.col("name")
    is_timeseries = F.col("kind") == TIMESERIES.kind
    is_plan = F.col("kind") == PLAN.kind
    ragged_line_count = F.sum(F.when(name.isNull(), F.col("present")))
    invalid_time_count = F.sum(
        F.when(name == TIME, F.col("filled") - F.col("time_offsets"))
    )

    def has_any_column(*names: str) -> Column:
        return F.count_if(name.isin(*names)) > 0

    def build_fault(fault: str, bad_lines: Column | int = 0) -> Column:
        return F.struct(
            F.lit(fault).alias("fault"),
            F.lit(bad_lines).cast("long").alias("bad_lines"),
        )

    return (
        F.when(F.count(name) == 0, build_fault("empty"))
        .when(ragged_line_count > 0, build_fault("ragged", ragged_line_count))
        .when(is_timeseries & ~has_any_column(TIME), build_fault("no_time"))
        .when(
            is_timeseries & (invalid_time_count > 0),
            build_fault("bad_time", invalid_time_count),
        )
        .when(is_plan & ~has_any_column(MODEL), build_fault("no_model"))
        .when(is_plan & has_any_column(*MODEL_PARTS), build_fault("label_clash"))
    )
