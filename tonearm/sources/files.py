"""Directory listings and small JSON records on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _file_metadata(entry) -> tuple[str, int, int]:
    return entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            entry.getPath().toString()
            for entry in self._files.globStatus(self._child(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def signature(self) -> str:
        """Return a metadata hash that changes when a file at or directly in this path is added, deleted or modified."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else ()
        )
        return hashlib.sha256(
            repr(sorted(map(_file_metadata, entries))).encode()
        ).hexdigest()

    def read_record(self, name: str) -> dict[str, Any]:
        """Read one JSON record."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write one JSON record atomically. An existing record is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1, default=str).encode())
        finally:
            stream.close()
        self._rename(temp_path, name)

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self._spark, f"{self.path}/{prefix}{uuid.uuid4().hex[:16]}")

    def take_in(self, source: "Folder") -> None:
        """Atomically move a fully written directory into this one. The destination must not already exist."""
        self._files.mkdirs(self._root)
        self._rename(source._root, source.name)

    def _rename(self, source, name: str) -> None:
        if self.has(name) or not self._files.rename(source, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class OwnFolder(Folder):
    """A uniquely named directory owned by the current run. Only these directories are ever deleted."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
