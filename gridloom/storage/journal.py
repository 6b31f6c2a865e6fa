"""The load journal: a commit log of the Parquet folders that make up each warehouse table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from gridloom.filesystem import SharedFolder


@dataclass
class JournalEntry:
    """The state of a warehouse after one load.

    Attributes:
        number: The version number, incremented by every load; 0 is the empty warehouse.
        folders: The data folders of each table: relative paths for owned folders, URIs for shared ones.
        highest_ids: The highest fact id assigned so far, per fact table.
        stream_batches: The id of the last committed micro-batch, per stream.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)


class Journal:
    """A commit log with one file per load. Creating that file commits the load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SharedFolder(spark, path)
        self._latest_seen: int | None = None

    def latest(self) -> JournalEntry:
        """Return a fresh copy of the latest entry."""
        version = self._latest_seen
        if version is None:
            names = [name for name in self._folder.names() if name.endswith(".json")]
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self._folder.exists(_file_name(version + 1)):
            version += 1
        self._latest_seen = version
        return (
            JournalEntry(**json.loads(self._folder.read_text(_file_name(version))))
            if version
            else JournalEntry()
        )

    def append(self, entry: JournalEntry) -> None:
        """Commit a modified copy of ``latest()``. Fails if another writer has committed since it was read."""
        version = entry.number + 1
        text = json.dumps({**asdict(entry), "number": version}, indent=1)
        self._folder.create_text(_file_name(version), text)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
