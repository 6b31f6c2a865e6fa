"""Registry of all predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from gridloom.queries import (
    analyses,
    folder,
    ingest,
    learning,
    loads,
    streams,
    transforms,
    warehouse,
)

_MODULES = (ingest, transforms, loads, folder, warehouse, analyses, learning, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
