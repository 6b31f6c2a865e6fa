"""Schemas of the tables that the library reads and writes, and constraints on stored rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

RUN_KEY = ["duration", "scenario"]
SERIES_LABELS = ["component", "zone_name", "parameter_name"]
PLAN_LABELS = ["component", "zone_name", "indicator_name"]

# Identifies the source of incoming rows: their run key and their file or batch id.
SOURCE_KEY = [*RUN_KEY, "source_id"]

# Optional column on incoming facts that sets the order of id assignment. Unique and 0-based; gaps are allowed.
LOAD_NO = "load_no"

INSTALLATION_KEY = ["scenario_id", "component", "zone_name"]
SERIES_KEY = ["scenario_id", *SERIES_LABELS]
PLAN_ENTRY_KEY = ["scenario_id", *PLAN_LABELS]

IGNORED = "ignored"
UPLOAD = "upload"
REPLACE = "replace"
SKIP = "skip"

# Placeholder stored for a missing label.
MISSING_LABEL = "nan"

SCHEMAS = {
    "result_files": "file_id bigint, file_path string, modified_at timestamp_ntz",
    "result_lines": "file_id bigint, line_no bigint, line_text string",
    "operator_replies": "file_id bigint, reply string",
    "load_batches": "batch_id bigint, load_mode string, sent_at timestamp_ntz",
    "staged_series": (
        "batch_id bigint, ts timestamp_ntz, component string, zone_name string, "
        "parameter_name string, raw_val string, duration string, scenario string, "
        "received_at timestamp_ntz"
    ),
    "staged_plans": (
        "batch_id bigint, component string, zone_name string, indicator_name string, "
        "raw_val string, unit string, alias_name string, duration string, scenario string, "
        "received_at timestamp_ntz"
    ),
    "scenarios": "scenario_id bigint, duration string, scenario string",
    "timeseries_facts": (
        "reading_id bigint, ts timestamp_ntz, component string, zone_name string, "
        "parameter_name string, val double, scenario_id bigint"
    ),
    "plan_facts": (
        "plan_id bigint, component string, zone_name string, indicator_name string, "
        "val double, unit string, alias_name string, scenario_id bigint"
    ),
}


@dataclass(frozen=True)
class FactTable:
    """Definition of one of the warehouse's two fact tables.

    ``columns`` lists the content columns: everything except the fact id and the scenario id.
    ``max_lengths`` is in characters and also covers the run key.
    """

    kind: str
    name: str
    id_column: str
    columns: tuple[str, ...]
    labels: tuple[str, ...]
    required: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(hash=False)
    default_mode: str
    insert_batch_size: int


RUN_KEY_LENGTHS = {"duration": 50, "scenario": 50}

TIMESERIES = FactTable(
    kind="timeseries",
    name="timeseries_facts",
    id_column="reading_id",
    columns=("ts", *SERIES_LABELS, "val"),
    labels=tuple(SERIES_LABELS),
    required=("ts",),
    max_lengths={**RUN_KEY_LENGTHS, **dict.fromkeys(SERIES_LABELS, 100)},
    default_mode=UPLOAD,
    insert_batch_size=50_000,
)

PLAN = FactTable(
    kind="plan",
    name="plan_facts",
    id_column="plan_id",
    columns=(*PLAN_LABELS, "val", "unit", "alias_name"),
    labels=tuple(PLAN_LABELS),
    required=(),
    max_lengths={
        **RUN_KEY_LENGTHS,
        **dict.fromkeys(PLAN_LABELS, 500),
        "unit": 50,
        "alias_name": 100,
    },
    default_mode=REPLACE,
    insert_batch_size=5_000,
)

FACT_TABLES = (TIMESERIES, PLAN)
