"""Metadata operations on any Hadoop-compatible file system. This module never reads or writes row data."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under this directory recursively. Return 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def check_replaceable(self) -> None:
        """Raise ``FileExistsError`` if the path has contents that do not look like previous Spark output."""
        if (self / "_SUCCESS").exists():
            return
        unexpected = [
            name
            for name in self.names()
            if not name.startswith(("part-", "_")) and "=" not in name
        ]
        if unexpected:
            raise FileExistsError(
                f"{self.path} is not an earlier output and is not replaced: it holds {unexpected[0]}"
            )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in this run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Delete this directory on application exit. Use only on directories the caller just created."""
        self._system.deleteOnExit(self._path)

    def write_json(self, value: Any) -> None:
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
