"""Intermediate tables in the cluster's shared checkpoint folder.

A materialised table survives executor loss, truncates lineage, and gives the optimiser actual size
statistics instead of a guess.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridloom.filesystem import ManagedFolder, escape_glob
from gridloom.session import is_local

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may lack one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gridloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return (
        f"{_scope.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Required for long-running streams."""
    folder = ManagedFolder(spark, checkpoint_dir(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table."""
    return write_table(rows, scratch_path(rows.sparkSession, label), *partition_by)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _application_folder(spark: SparkSession) -> str:
    parent = checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = ManagedFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]
