"""File utilities for any Hadoop-compatible file system. None of these operations deletes files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern))
        ]

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())
