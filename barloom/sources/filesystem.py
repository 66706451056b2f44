"""I/O for small metadata files on any Hadoop-compatible file system. Table data always goes through Spark."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on storage shared by all cluster nodes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read(name))

    def publish_json(self, name: str, content: Any) -> None:
        """Serialize ``content`` as JSON and write it atomically with ``publish``."""
        self.publish(name, json.dumps(content, indent=2).encode())

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of ``parent`` that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/barloom-{uuid.uuid4().hex}")
        self._files.mkdirs(self._entry())
        self._files.deleteOnExit(self._entry())

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Move a staged subfolder to its final location. If it was never written, the result is an empty folder."""
        self._files.mkdirs(self._entry(name))
        self._files.mkdirs(target._entry())
        if not self._files.rename(self._entry(name), target._entry(new_name)):
            raise OSError(
                f"{self.path}/{name} could not be moved to {target.path}/{new_name}"
            )

    def discard(self) -> None:
        """Delete the temporary folder and its contents."""
        self._files.delete(self._entry(), True)
        self._files.cancelDeleteOnExit(self._entry())


class Journal:
    """Append-only log of JSON entries numbered from 1. The latest is the current state, so updates are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> Any | None:
        """Return the latest entry, or None if the journal is empty."""
        length = self._length()
        return self._folder.read_json(self._name(length)) if length else None

    def append(self, entry: Any) -> None:
        """Commit a new entry. Only one writer at a time is supported."""
        self._folder.publish_json(self._name(self._length() + 1), entry)

    def _length(self) -> int:
        """Count the entries by binary search, since listing a long journal is slow."""

        def is_unused(number: int) -> bool:
            return not self._folder.exists(self._name(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
