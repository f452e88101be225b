"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopPath:
    """A path resolved using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def find(self, dir_glob: str, file_glob: str) -> list[tuple[str, str]]:
        """Return (subdirectory, file name) pairs for files matching ``dir_glob/file_glob``."""
        pattern = self._path_class(f"{escape_glob(self.path)}/{dir_glob}/{file_glob}")
        paths = [
            status.getPath().toString()
            for status in self._files.globStatus(pattern) or []
        ]
        return sorted(tuple(path.split("/")[-2:]) for path in paths)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.create(self._path_class(self._location, name), True).close()

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not already exist."""
        target = self._path_class(path)
        if self._files.exists(target):
            raise FileExistsError(path)
        if not self._files.rename(self._location, target):
            raise OSError(f"could not move {self.path} to {path}")

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Fail if it exists."""
        self._create_new()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def temporarily(self) -> Iterator[str]:
        """Create the directory and delete it when the context exits. Fail if it exists."""
        self._create_new()
        try:
            yield self.path
        finally:
            self._files.delete(self._location, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
