"""Versioned, atomic publishing that replaces outputs without overwriting files.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails midway
loses both. Here each write goes to a new version directory and is committed by adding a marker file.
Nothing is deleted, so readers of earlier versions are unaffected. Each output supports only one
writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfward.errors import ConcurrentWriteError, InputError
from shelfward.sources.files import Files
from shelfward.sources.tables import literal_table

PUBLISH_MARKER = "_PUBLISHED"
PARTITION_COLUMN = "partition_key"
_VERSION_DIGITS = 8


class Version(NamedTuple):
    """A single write: its version number, directory and the JSON metadata (``notes``) published with it."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """An output whose current content is its latest published version (``v00000001``, ``v00000002``, ...)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.files = Files(spark, path)
        self.path = self.files.absolute(path)

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in self._numbers():
            marker_path = f"{self._folder(number)}/{PUBLISH_MARKER}"
            if self.files.exists(marker_path):
                yield Version(
                    number,
                    self._folder(number),
                    json.loads(self.files.read_text(marker_path)),
                )

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest published version, raising ``InputError`` if there is none."""
        version = self.latest()
        if version is None:
            raise InputError(f"nothing has been published in {self.path}")
        return version

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict if nothing has been published."""
        version = self.latest()
        return version.notes if version else {}

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield a new version with a copy of the current metadata, and publish it if the block succeeds."""
        base_version = self.latest()
        number = next(self._numbers(), 0) + 1
        version = Version(
            number,
            self._folder(number),
            dict(base_version.notes if base_version else {}),
        )
        yield version
        if self.latest() != base_version:
            raise ConcurrentWriteError(
                f"another job published to {self.path} in the meantime; run again"
            )
        self.files.write_text(
            f"{version.path}/{PUBLISH_MARKER}", json.dumps(version.notes)
        )

    def _numbers(self) -> Iterator[int]:
        """Iterate over all version numbers, including unpublished ones, newest first."""
        return (
            int(name[1:])
            for name in self.files.last_names(
                self.path, "v" + _VERSION_DIGITS * "[0-9]"
            )
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:0{_VERSION_DIGITS}d}"


class PartitionedTable(VersionedFolder):
    """A versioned Parquet table in which each write replaces some partitions and leaves the rest unchanged."""

    def partitions(self, after: int = 0) -> dict[str, str]:
        """Map partition keys to their current paths, optionally only those written ``after`` a given version."""
        versions = self.notes().get("partitions", {})
        return {
            key: f"{self._folder(number)}/{PARTITION_COLUMN}={key}"
            for key, number in versions.items()
            if number > after
        }

    def superseded(self) -> list[str]:
        """Return the paths of older, unreferenced versions for a retention job to expire."""
        current = self.current()
        in_use = set(current.notes["partitions"].values())
        return [
            self._folder(number)
            for number in self._numbers()
            if number < current.number and number not in in_use
        ]

    def read(self, partition_keys: Collection[str] | None = None) -> DataFrame:
        """Read the current data, optionally limited to ``partition_keys``."""
        schema = StructType.fromJson(self.current().notes["schema"])
        paths = [
            path
            for key, path in self.partitions().items()
            if partition_keys is None or key in partition_keys
        ]
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(
        self,
        rows: DataFrame,
        partition: Column,
        emptied: Collection[str] = (),
        **metadata: Any,
    ) -> None:
        """Replace the partitions present in ``rows`` and publish the new version with ``metadata``.

        Partitions in ``emptied`` are cleared even if ``rows`` has no data for them. ``partition`` must
        evaluate to a non-null string that is safe in a directory name.
        """
        with self.staged(rows, partition, emptied) as version:
            version.notes.update(metadata)

    @contextmanager
    def staged(
        self, rows: DataFrame, partition: Column, emptied: Collection[str] = ()
    ) -> Iterator[Version]:
        """Like ``write``, but the block can validate the staged files and raise to abort publishing."""
        with self.next_version() as version:
            rows.withColumn(PARTITION_COLUMN, partition).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(version.path)
            entries = self.files.names(version.path)
            written = {
                name.partition("=")[2]: version.number
                for name in entries
                if "=" in name
            }
            retained = {
                key: number
                for key, number in version.notes.get("partitions", {}).items()
                if key not in emptied
            }
            version.notes.update(
                partitions=retained | written,
                schema=rows.drop(PARTITION_COLUMN).schema.jsonValue(),
            )
            yield version


def repartition_for_write(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by ``partition`` to avoid small files, while still splitting large partitions across tasks."""
    return (
        rows.withColumn("_cluster", partition)
        .hint("rebalance", "_cluster")
        .drop("_cluster")
    )
