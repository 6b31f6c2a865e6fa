"""Small synthetic result files and tables for tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.options import DEFAULT_OPTIONS, ReadOptions
from gridloom.operators.scan import Scan, scan_folder
from gridloom.schemas import SCHEMAS
from gridloom.sources.folder import discover_files
from gridloom.sources.tables import table_path

START = datetime(2019, 1, 1)

PUMPS = (
    "Time;Pump_North.Flow;Pump_South.Flow;Pump_West.Flow;Pump_North.Fault;Pump_South.Fault;"
    "Pump_North.On;Pump_North.Rating;Pump_North.Gap;Tank_East_2.Inflow;Tank_East_2.Level.max;"
    "Grid_Main.Outage;Objective;\n"
    "0;1.5;1.5;3.5;0;0;1;5;0;1.5;10;0;7;\n"
    "3600;2.5;2.5;2.5;0;0;1;5;;2.5;fault;0;8;\n"
    "7200.5;3.5;3.5;1.5;0;0;1;5;0;3.5;30;0;9;\n"
)

FANS = (
    "Valve_A.Open;Time;Valve_B.Open;Fan_A.Speed;Fan_B.Speed;Fan;unnamed_X.p;UnnamedPump_X.p\n"
    "0;0;1;2;2.0;2;4;4\n"
    "0;60;1;3;3.0;3;5;5\n"
)

BASE_PLAN = (
    "Model;Indicator;Value;Unit;Alias;\n"
    "Pump_North;Installed power;12.5;MW;p_inst;\n"
    " Tank_East_2 ;Capacity;1e3;kg;;\n"
    "Grid;Total cost;1,5;EUR;cost;\n"
    ";Objective;infeasible;NA;obj;\n"
    "Fan_;;-3;;;\n"
)

HIGH_PLAN = "Indicator;Model;Value;Note;unnamed extra\nCapacity;Tank_West;40;draft;x\n"

# Synthetic sample with an intentionally invalid Time value.
BAD_TIME = "Time;Pump_North.Flow\n0;1.5\nsoon;2.5\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def series_file(run: str) -> str:
    return f"{run}_results_rollinghorizon.csv"


def plan_file(run: str) -> str:
    return f"{run}_results_PLAN.csv"


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_and_scan(
    spark: SparkSession,
    folder: Path,
    files: Mapping[str, str],
    options: ReadOptions = DEFAULT_OPTIONS,
) -> Scan:
    path = write_files(folder, files)
    return scan_folder(path, discover_files(spark, path), options)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame; ``schema`` is either a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_readings(
    spark: SparkSession, series: Mapping[tuple, Iterable[tuple]]
) -> DataFrame:
    """Create time series facts, using the input order as the load order.

    ``series`` maps ``(scenario_id, component, zone, parameter)`` to ``(hours, val)`` pairs.
    """
    rows = [
        (at_hour(hours), *key[1:], val, key[0])
        for key, points in series.items()
        for hours, val in points
    ]
    return make_df(
        spark, "timeseries_facts", [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def make_plan_facts(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create plan facts from ``(scenario_id, component, zone, indicator, val)`` tuples given in load order."""
    rows = [
        (row_id, *row[1:], "EUR", None, row[0]) for row_id, row in enumerate(records)
    ]
    return make_df(spark, "plan_facts", rows)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)
