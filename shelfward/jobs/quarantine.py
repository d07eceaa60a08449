"""Quarantine invalid input for data owners to inspect. Each run supersedes the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.operators.validation import (
    COLUMN_CHECKS,
    find_malformed_records,
    find_unparseable_rows,
)
from shelfward.sources.publishing import VersionedFolder, repartition_for_write
from shelfward.sources.tables import SupplyTables


def quarantine_unparseable_rows(tables: SupplyTables, path: str) -> str:
    """Write rows with unparseable values to one subfolder per table and return the parent path."""
    with VersionedFolder(tables.visits.sparkSession, path).next_version() as version:
        for table_name, df in tables._asdict().items():
            if any(check.reader for check in COLUMN_CHECKS[table_name]):
                find_unparseable_rows(df, table_name).hint("rebalance").write.parquet(
                    f"{version.path}/{table_name}"
                )
    return version.path


def quarantine_malformed_records(
    files: DataFrame, records: DataFrame, path: str
) -> DataFrame:
    """Write the output of ``find_malformed_records`` partitioned by file name and return the stored records."""
    malformed = find_malformed_records(files, records)
    with VersionedFolder(records.sparkSession, path).next_version() as version:
        repartition_for_write(malformed, F.col("file_name")).write.partitionBy(
            "file_name"
        ).parquet(version.path)
    return (
        records.sparkSession.read.schema(malformed.schema)
        .parquet(version.path)
        .select(*malformed.columns)
    )
