"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Backslash-escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Files:
    """A wrapper around the Hadoop file system for ``path``. For listings and small metadata files only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it is missing."""
        if not self.is_folder(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def last_names(self, directory: str, pattern: str) -> Iterator[str]:
        """Iterate over names matching a glob pattern in descending order, fetching each lazily from the JVM."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.writing"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_lines(self, path: str, chunk_bytes: int = 8192) -> Iterator[bytes]:
        """Yield a file's lines, including line feeds, reading lazily in chunks."""
        with closing(self._system.open(self._path(path))) as stream:
            remainder = b""
            while chunk := bytes(stream.readNBytes(chunk_bytes)):
                *lines, remainder = (remainder + chunk).split(b"\n")
                yield from (line + b"\n" for line in lines)
            if remainder:
                yield remainder
