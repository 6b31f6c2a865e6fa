"""Helpers for running Spark jobs concurrently and shipping code to executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small ones do not leave the cluster idle.

    Waits for all jobs and returns their results in order. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value into the tasks that call them.

    Executors then need numpy, pandas and pyarrow, but do not need this library installed. The
    functions must not depend on other modules of the library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
