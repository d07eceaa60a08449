"""Merge-on-read upsert sink for streams in update mode.

Spark's state store holds each key's aggregates and emits the keys that a batch changed. Each batch
writes only those rows. Readers select the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.sources.publishing import PartitionedTable

BATCH_ID_COLUMN = "changed_in_batch"
DELETED_COLUMN = "deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per combination of ``keys``."""

    storage: PartitionedTable
    keys: Sequence[str]

    def upsert(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Upsert rows by key. A row with ``DELETED_COLUMN`` set to true is a tombstone that deletes its key.

        A replayed batch overwrites its earlier attempt. It is not skipped, since reading it updates the state store.
        """
        versioned_df = df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
        self.storage.write(
            versioned_df, F.lit(str(batch_id)), batch_id=batch_id, **metadata
        )

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        df = self.changed_since(0)
        return (
            df.filter(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df
        ).drop(BATCH_ID_COLUMN, DELETED_COLUMN)

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return the latest row for each key written in ``batch_id`` or later, including ``BATCH_ID_COLUMN``."""
        partitions = [
            name for name in self.storage.partitions() if int(name) >= batch_id
        ]
        df = self.storage.read(partitions).filter(F.col(BATCH_ID_COLUMN) >= batch_id)
        if len(partitions) <= 1:
            return df
        latest_row = F.max_by(
            F.struct(*df.drop(*self.keys).columns), BATCH_ID_COLUMN
        ).alias("newest")
        return df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "newest.*")

    def compact(self) -> None:
        """Keep only the latest row per key so readers can skip deduplication. Stop the stream while compacting."""
        if partitions := self.storage.partitions():
            self.storage.write(
                self.changed_since(0),
                F.lit(max(partitions, key=int)),
                emptied=partitions,
            )
