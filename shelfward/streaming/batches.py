"""Shared streaming helpers for starting queries and writing each batch exactly once.

Records may arrive months late and must still be counted, so no job uses a watermark. State is stored
in RocksDB, so it can exceed available memory. Each write is committed under its batch ID, which makes
it idempotent when Spark replays a batch after a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import lru_cache
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shelfward.runs import in_utc
from shelfward.scale.scratch import settings
from shelfward.sources.publishing import PartitionedTable

Clock = Callable[[], datetime]
Computed = TypeVar("Computed")

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming job's input directory, and the output directory for its checkpoint and tables.

    Without ``every`` a query processes the available files and stops; with a trigger interval such as
    ``"10 minutes"`` it keeps polling. ``files_per_batch`` splits a backlog into several batches.
    ``state_partitions`` is fixed at the first start and defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    incoming: str
    output: str
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def reader(self) -> DataStreamReader:
        """Return a stream reader for the incoming files."""
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def parquet(self, schema: StructType) -> DataFrame:
        """Read the incoming Parquet files as a stream."""
        return self.reader().schema(schema).parquet(self.incoming)

    def ticks(self) -> DataFrame:
        """Return a heartbeat stream of one row per trigger, so a batch runs even without new files."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def table(self, name: str) -> PartitionedTable:
        """Return the job's output table with the given name."""
        return PartitionedTable(self.spark, f"{self.output}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        partition_config = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        with settings(self.spark, _ROCKSDB_STATE_CONFIG | partition_config):
            return (
                writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def once_a_day(
    compute: Callable[[datetime], Computed],
) -> Callable[[datetime], Computed]:
    """Wrap ``compute`` to round its timestamp up to UTC midnight and cache the most recent result.

    Days until expiry are floored, so all timestamps that round to the same midnight give the same count.
    """
    cached_compute = lru_cache(maxsize=1)(compute)

    def wrapper(timestamp: datetime) -> Computed:
        midnight = in_utc(timestamp).replace(hour=0, minute=0, second=0, microsecond=0)
        return cached_compute(
            midnight if midnight == in_utc(timestamp) else midnight + timedelta(days=1)
        )

    return wrapper


def has_batch(table: PartitionedTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.notes().get("batch_id", -1) >= batch_id


def append_batch(
    table: PartitionedTable, rows: DataFrame, batch_id: int, **notes: Any
) -> None:
    """Append the batch to the table as a new partition, unless it is already committed."""
    if not has_batch(table, batch_id):
        table.write(rows, F.lit(str(batch_id)), batch_id=batch_id, **notes)
