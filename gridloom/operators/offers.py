"""Load inputs: incoming rows for one fact table, split into valid and invalid by its constraints."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.conform import (
    violates_constraints,
    conform_to_schema,
    filter_invalid_rows,
)
from gridloom.operators.plan_files import plan_to_table
from gridloom.operators.scan import Scan
from gridloom.operators.scenarios import resolve_scenario_id
from gridloom.operators.timeseries import (
    summarize_long_rows,
    series_layout,
    get_timestamped_records,
    timeseries_to_long,
    unpivot_series,
)
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import with_preceding_total
from gridloom.schemas import LOAD_NO, PLAN, RUN_KEY, SOURCE_KEY, TIMESERIES, FactTable

_FIRST_LOAD_NO = "first_load_no"


class LoadInput(ABC):
    """Incoming rows for ``table``."""

    table: FactTable

    @abstractmethod
    def sources(self) -> DataFrame:
        """Return the ``row_count`` of valid rows for each ``SOURCE_KEY`` that has any."""

    @abstractmethod
    def facts(self, scenario_ids: DataFrame) -> DataFrame:
        """Return valid rows in the storage schema, with ``scenario_id``, ``source_id`` and ``LOAD_NO``.

        ``scenario_ids`` maps each ``SOURCE_KEY`` to a ``scenario_id``; rows from other sources are dropped.
        """

    @abstractmethod
    def refused(self) -> DataFrame:
        """Return the rows that violate a constraint, with their ``violations``."""


class RowInput(LoadInput):
    """Long-format rows with a run key. The source id is ``file_id``, falling back to ``batch_id``, then 0.

    Rows are numbered by ``load_no``, which defaults to input order. Each partition is then sorted by
    scenario, so that reading a single scenario can skip most of every file.
    """

    def __init__(
        self, df: DataFrame, table: FactTable, load_no: Column | None = None
    ) -> None:
        self.table = table
        source_columns = [
            name for name in ("file_id", "batch_id") if name in df.columns
        ]
        source_id = F.coalesce(*source_columns, F.lit(0)).cast("long")
        self._rows = conform_to_schema(df, table).withColumn("source_id", source_id)
        self._load_no = F.monotonically_increasing_id() if load_no is None else load_no

    def sources(self) -> DataFrame:
        return self.accepted().groupBy(*SOURCE_KEY).agg(F.count("*").alias("row_count"))

    def facts(self, scenario_ids: DataFrame) -> DataFrame:
        rows = resolve_scenario_id(
            self.accepted().withColumn(LOAD_NO, self._load_no), scenario_ids
        )
        return _select_stored_columns(rows, self.table).sortWithinPartitions(
            "scenario_id"
        )

    def accepted(self) -> DataFrame:
        return self._rows.filter(~violates_constraints(self.table))

    def refused(self) -> DataFrame:
        return filter_invalid_rows(self._rows.drop(_FIRST_LOAD_NO), self.table)


class WideFileInput(LoadInput):
    """Load input backed by the time-series files of a scan.

    The unpivoted rows are by far the largest dataset in a load, so counts and ids are resolved per file
    before unpivoting. The rows are then written without any further join or aggregation.
    Load numbers are ordered by file, then by series from left to right, then by line.
    """

    table = TIMESERIES

    def __init__(self, scan: Scan) -> None:
        self._scan = scan
        self._outline = summarize_long_rows(scan).withColumn(
            "source_id", F.col("file_id")
        )

    def sources(self) -> DataFrame:
        valid_summary = self._outline.filter(~violates_constraints(TIMESERIES))
        return valid_summary.groupBy(*SOURCE_KEY).agg(
            F.sum("row_count").alias("row_count")
        )

    def facts(self, scenario_ids: DataFrame) -> DataFrame:
        range_size = F.size(self._scan.surviving_series()) * F.col("line_count")
        files = _with_first_load_no(
            self._scan.sound(TIMESERIES), range_size
        ).withColumn("source_id", F.col("file_id"))
        scan = self._scan_of(resolve_scenario_id(files, scenario_ids))
        records = get_timestamped_records(
            scan,
            *RUN_KEY,
            "scenario_id",
            _FIRST_LOAD_NO,
            "line_count",
            series_layout(scan.options),
        )
        load_no = (
            F.col(_FIRST_LOAD_NO)
            + F.col("series_no") * F.col("line_count")
            + F.col("line_no")
        )
        rows = unpivot_series(records).withColumn(LOAD_NO, load_no)
        return _select_stored_columns(RowInput(rows, TIMESERIES).accepted(), TIMESERIES)

    def refused(self) -> DataFrame:
        files_with_violations = self._scan.files.join(
            self._outline.filter(violates_constraints(TIMESERIES)),
            "file_id",
            "left_semi",
        )
        return RowInput(
            timeseries_to_long(self._scan_of(files_with_violations)), TIMESERIES
        ).refused()

    def _scan_of(self, files: DataFrame) -> Scan:
        return replace(self._scan, files=materialize(files, "files"))


def build_file_input(scan: Scan, table: FactTable) -> LoadInput:
    """Build the load input for scanned files of one kind. Plans are small, so they are extracted line by line."""
    if table == TIMESERIES:
        return WideFileInput(scan)
    plan_scan = replace(
        scan, files=_with_first_load_no(scan.sound(PLAN), F.col("line_count"))
    )
    rows = materialize(
        plan_to_table(plan_scan, _FIRST_LOAD_NO).drop("extra_cells"), "plans"
    )
    return RowInput(rows, PLAN, load_no=F.col(_FIRST_LOAD_NO) + F.col("line_no"))


def _with_first_load_no(files: DataFrame, range_size: Column) -> DataFrame:
    """Reserve ``range_size`` consecutive load numbers per file. Files within a run are ordered by name."""
    hash_bucket = F.shiftright(F.xxhash64(*RUN_KEY), 54)
    return with_preceding_total(
        files, [], ["file_name"], hash_bucket, **{_FIRST_LOAD_NO: range_size}
    )


def _select_stored_columns(df: DataFrame, table: FactTable) -> DataFrame:
    return df.select(*table.columns, "scenario_id", "source_id", LOAD_NO)
