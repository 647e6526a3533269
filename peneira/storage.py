"""Path abstraction and basic metadata operations for Hadoop-compatible file systems."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Any

from pyspark.sql import SparkSession

# Paths generated by this process. No other path is ever deleted.
_OWN_PATHS: set[str] = set()


def _hadoop_path(spark: SparkSession, uri: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)


@cache
def _file_system(spark: SparkSession, root: str):
    return _hadoop_path(spark, root).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


@dataclass(frozen=True)
class Location:
    """A file or folder on storage shared by the cluster: ``hdfs://``, ``s3a://``, ``gs://`` or a mount."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return _hadoop_path(self.spark, self.uri)

    @property
    def _file_system(self):
        return _file_system(
            self.spark, re.match(r"([\w+.-]+:(//[^/]*)?)?", self.uri).group() + "/"
        )

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the scheme even on the default file system."""
        return self._file_system.makeQualified(self._path).toString()

    def fresh(self, prefix: str) -> Location:
        """Return a new, unique child path."""
        child = self / f"{prefix}-{uuid.uuid4().hex[:16]}"
        _OWN_PATHS.add(child.uri)
        return child

    def discard(self) -> bool:
        """Delete this folder if this process generated it with ``fresh``. Return True if it no longer exists."""
        if self.uri in _OWN_PATHS:
            self._file_system.delete(self._path, True)
        return not self.exists()

    def relative_to(self, folder: Location) -> str | None:
        """Return this path relative to ``folder``, or None if it is outside that folder."""
        prefix = (folder / "").uri
        return self.uri.removeprefix(prefix) if self.uri.startswith(prefix) else None

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern, or None."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically write a JSON file to this folder, failing if it already exists."""
        temp_file = self.fresh(".draft")
        temp_file.create(json.dumps(content, default=str).encode())
        temp_file.move_to(self / name)

    def move_to(self, destination: Location) -> None:
        """Rename this path, failing if ``destination`` already exists."""
        if destination.exists():
            raise FileExistsError(destination.uri)
        self._file_system.mkdirs(destination._path.getParent())
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")

    def temporary_child(self, prefix: str) -> Location:
        """Create a temporary subfolder. Only that subfolder is deleted when the application exits."""
        child = self.fresh(prefix)
        child._file_system.mkdirs(child._path)
        child._file_system.deleteOnExit(child._path)
        return child
