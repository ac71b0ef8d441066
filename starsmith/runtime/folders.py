"""Utilities for small files on any file system accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, which may not exist yet. ``uri`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, name: str) -> Any:
        return self._path_class(f"{self.uri}/{name}")

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._files.exists(self._path(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob pattern, in alphabetical order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if ``name`` already exists."""
        temp_path = self._path(f".draft-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self.contains(name) and self._files.rename(
            temp_path, self._path(name)
        )

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child_path = self._path(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(child_path)
        self._files.deleteOnExit(child_path)
        return child_path.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it when the context exits."""
        child_path = self._path(f"{prefix}-{uuid4().hex}")
        try:
            yield child_path.toString()
        finally:
            self._files.delete(child_path, True)

    @contextmanager
    def published_child(self, name: str) -> Iterator[str]:
        """Yield a temporary output path and rename it to ``name`` only if the block succeeds."""
        with self.temporary_child(f"draft-{name}") as temp_path:
            yield temp_path
            if self.contains(name) or not self._files.rename(
                self._path_class(temp_path), self._path(name)
            ):
                raise FileExistsError(f"Could not publish {self.uri}/{name}")
