"""Column expressions for parsing file, series and plan model names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.cells import strip_space
from gridloom.schemas import IGNORED, MISSING_LABEL, PLAN, SERIES_LABELS, TIMESERIES

# Naming conventions for result files: the two file suffixes, the series name format
# (Component_Zone.Parameter), and the defaults for a name that lacks a scenario or a zone.
TIMESERIES_SUFFIX = "_results_rollinghorizon.csv"
PLAN_SUFFIX = "_results_PLAN.csv"
SERIES_NAME_PATTERN = r"^([^_]+)_([^.]+)\.(.+)$"
UNKNOWN_SCENARIO = "Unknown"
DEFAULT_ZONE = "Central"


def file_kind(file_name: Column) -> Column:
    """Classify a file as ``timeseries``, ``plan`` or ``ignored`` by its case-sensitive suffix."""
    return (
        F.when(file_name.endswith(TIMESERIES_SUFFIX), TIMESERIES.kind)
        .when(file_name.endswith(PLAN_SUFFIX), PLAN.kind)
        .otherwise(IGNORED)
    )


def parse_run_key(path: Column) -> list[Column]:
    """Extract ``duration`` and ``scenario`` from the first two parts of a file name, excluding its suffix.

    Any further parts are ignored, so ``1y_high`` and ``1y_high_v2`` identify the same run.
    """
    suffix_pattern = rf"(?:{re.escape(TIMESERIES_SUFFIX)}|{re.escape(PLAN_SUFFIX)})\z"
    parts = F.split(
        F.regexp_replace(F.substring_index(path, "/", -1), suffix_pattern, ""), "_", 3
    )
    return [
        F.get(parts, 0).alias("duration"),
        F.coalesce(F.get(parts, 1), F.lit(UNKNOWN_SCENARIO)).alias("scenario"),
    ]


def split_series_name(name: Column) -> list[Column]:
    """Extract ``component``, ``zone_name`` and ``parameter_name``; all are null if the name does not match."""
    return [
        F.nullif(
            F.regexp_extract(name, "(?s)" + SERIES_NAME_PATTERN, group), F.lit("")
        ).alias(label)
        for group, label in enumerate(SERIES_LABELS, start=1)
    ]


def join_series_name() -> Column:
    """Build ``Component_Zone.Parameter`` from a row's label columns."""
    return F.concat("component", F.lit("_"), "zone_name", F.lit("."), "parameter_name")


def component_key(name: Column) -> Column:
    """Return the grouping key used to prune a series.

    The key is the text before the first ``_`` if a ``.`` follows and none precedes it, and otherwise
    the whole name. For example, ``Pump`` is in the same group as ``Pump_North.Flow``.
    """
    has_component = name.rlike(r"^[^_.]*+_[^.]*+\.")
    return F.when(has_component, F.substring_index(name, "_", 1)).otherwise(name)


def is_placeholder_header(name: Column, ignore_case: Column) -> Column:
    """Return whether a header is empty or starts with ``Unnamed``, as produced by spreadsheet exports."""
    return (
        (name == "")
        | name.startswith("Unnamed")
        | (ignore_case & name.rlike("(?i)^unnamed"))
    )


def split_model(model: Column) -> list[Column]:
    """Extract ``component`` and ``zone_name`` from a plan's ``Component`` or ``Component_Zone``."""
    parts = F.split(strip_space(F.coalesce(model, F.lit(MISSING_LABEL))), "_", 2)
    return [
        F.get(parts, 0).alias("component"),
        F.coalesce(F.get(parts, 1), F.lit(DEFAULT_ZONE)).alias("zone_name"),
    ]
