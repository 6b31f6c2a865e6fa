"""Small-file access to any file system that the Spark session is configured for."""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class SharedFolder:
    """A folder on the cluster's storage, for metadata files of a few kilobytes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path_class(self.path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(self.sizes())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry, keyed by name."""
        statuses = (
            self._fs.listStatus(self._folder) if self._fs.exists(self._folder) else []
        )
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def create(self) -> str:
        """Create the folder if it does not exist, and return its path."""
        self._fs.mkdirs(self._folder)
        return self.path

    def move_to(self, path: str) -> None:
        """Rename this folder or file. Raise ``OSError`` if the target exists or the rename fails."""
        target = self._path_class(path)
        if self._fs.exists(target) or not self._fs.rename(self._folder, target):
            raise OSError(f"cannot move {self.path} to {path}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concat, which HDFS and GCS do without copying data."""
        return self._plain_fs().hasPathCapability(
            self._folder, "fs.capability.paths.concat"
        )

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the folder. By default, check the folder itself."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified, unescaped path, including the file system scheme."""
        return self._fs.makeQualified(self._folder).toString()

    def _child(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def _plain_fs(self) -> Any:
        """Return the raw file system, bypassing the checksum files that Hadoop keeps on local mounts."""
        return (
            self._fs.getRawFileSystem()
            if "getRawFileSystem" in dir(self._fs)
            else self._fs
        )


class ManagedFolder(SharedFolder):
    """A newly created, uniquely named folder. The library never deletes anything else."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "gridloom"
    ) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._new_array = spark.sparkContext._gateway.new_array
        self.create()

    def concatenate(self, name: str, path: str) -> None:
        """Merge the files in subfolder ``name``, sorted by name, into a new file using native concat."""
        statuses = self._fs.listStatus(self._child(name))
        parts = sorted(
            status.getPath().getName() for status in statuses if status.getLen()
        )
        sources = self._new_array(self._path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._child(f"{name}/{part}")
        # HDFS requires the concat target to exist and to be in the same folder as the sources.
        raw_fs = self._plain_fs()
        merged_path = self._child(f"{name}/whole")
        target = self._path_class(path)
        raw_fs.create(merged_path, False).close()
        raw_fs.concat(merged_path, sources)
        raw_fs.mkdirs(target.getParent())
        if raw_fs.exists(target) or not raw_fs.rename(merged_path, target):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._folder)
