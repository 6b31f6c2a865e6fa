"""Caching of Column expressions for reuse across query plans.

Building each node of a Column takes several JVM calls, and every ingest or streaming micro-batch needs
the same parsing expressions repeatedly. Columns are immutable and session-independent, so caching is safe.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark.sql import Column

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the results of ``build``, bypassing the cache if any argument is a Column."""
    cached_build = lru_cache(build)

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> Built:
        has_column = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column else cached_build)(*args, **kwargs)

    return wrapper
