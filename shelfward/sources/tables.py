"""Readers for input tables stored in a Parquet directory or in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfward.errors import InputError
from shelfward.functions.clock import MICROS_PER_DAY, utc_date
from shelfward.functions.parsing import (
    ISO_PATTERN,
    prevent_pushdown,
    is_unparseable,
    iso_date,
    parse_timestamp,
)
from shelfward.functions.sql_text import qualified_table_name
from shelfward.schemas import EXPIRY_TIME, conform_to_schema

DATE_COLUMNS = {"inventory": "expiration_date", "visits": "visit_date"}


def parquet_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    try:
        return spark.read.parquet(f"{directory}/{name}.parquet")
    except AnalysisException as error:
        raise InputError(
            f"cannot read table {name} in {directory}: {error.getMessage()}"
        ) from error


def catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read ``<database>.<name>`` from the catalog, refreshing it first in case another process reloaded it."""
    try:
        spark.catalog.refreshTable(qualified_table_name(database, name))
        return spark.table(qualified_table_name(database, name))
    except AnalysisException as error:
        raise InputError(
            f"cannot read table {database}.{name}: {error.getMessage()}"
        ) from error


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of job metadata from literals, without starting Python workers."""
    structs = [F.struct(*(F.lit(value) for value in row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(schema)))
    )


class SupplyTables(NamedTuple):
    """The three input tables used by the detectors."""

    allocations: DataFrame
    inventory: DataFrame
    visits: DataFrame

    @classmethod
    def read(
        cls,
        reader: Callable[[str], DataFrame],
        table_names: Mapping[str, str] | None = None,
    ) -> SupplyTables:
        """Load each table with ``reader``, applying any name overrides in ``table_names``."""
        return cls(
            *(reader((table_names or {}).get(table, table)) for table in cls._fields)
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        directory: str,
        table_names: Mapping[str, str] | None = None,
    ) -> SupplyTables:
        """Load the tables from a Parquet directory."""
        return cls.read(lambda name: parquet_table(spark, directory, name), table_names)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        table_names: Mapping[str, str] | None = None,
    ) -> SupplyTables:
        """Load the tables from a catalog database."""
        return cls.read(lambda name: catalog_table(spark, database, name), table_names)

    def with_date_patterns(
        self, expiry_patterns: Sequence[str] = (), visit_patterns: Sequence[str] = ()
    ) -> SupplyTables:
        """Return the tables with dates parsed using the given Spark patterns instead of ``yyyy-MM-dd``.

        A value that matches none of its column's patterns is treated as unparseable. If expiry dates include
        a time of day, the expiry detector counts the days up to that time.
        """
        inventory, visits = self.inventory, self.visits
        if expiry_patterns:
            time_of_day = F.pmod(F.unix_micros("_time"), F.lit(MICROS_PER_DAY))
            inventory = (
                _normalize_dates(inventory, "inventory", expiry_patterns)
                .withColumn(EXPIRY_TIME, time_of_day)
                .drop("_time")
            )
        if visit_patterns:
            visits = _normalize_dates(visits, "visits", visit_patterns).drop("_time")
        return self._replace(inventory=inventory, visits=visits)

    def with_date_format(self, pattern: str) -> SupplyTables:
        """Return the tables with all dates parsed using ``pattern`` (e.g. ``dd/MM/yyyy``), falling back to ISO."""
        return self.with_date_patterns([pattern, ISO_PATTERN], [pattern, ISO_PATTERN])

    def unreadable_dates(
        self, known_counts: Mapping[str, int] | None = None
    ) -> dict[str, int]:
        """Count the unparseable values in each of the ``DATE_COLUMNS``. Rows with such values raise no alert.

        Columns already in ``known_counts`` are not scanned again.
        """
        counts = dict(known_counts or {})
        unparseable_dfs = [
            conform_to_schema(getattr(self, table), table, column)
            .filter(is_unparseable(column, iso_date))
            .select(F.lit(column))
            for table, column in DATE_COLUMNS.items()
            if column not in counts
        ]
        if unparseable_dfs:
            counts.update(
                reduce(DataFrame.union, unparseable_dfs)
                .toDF("column")
                .groupBy("column")
                .count()
                .collect()
            )
        return dict.fromkeys(DATE_COLUMNS.values(), 0) | counts


def _normalize_dates(df: DataFrame, table: str, patterns: Sequence[str]) -> DataFrame:
    """Convert dates to ISO strings and add a ``_time`` timestamp. Suffix invalid values so they stay unparseable."""
    column = DATE_COLUMNS[table]
    timestamp = prevent_pushdown(
        F.coalesce(*(parse_timestamp(column, pattern) for pattern in patterns))
    )
    invalid_value = F.concat(column, F.lit(f" (not {' or '.join(patterns)})"))
    parsed_df = conform_to_schema(df, table, column).withColumn("_time", timestamp)
    return parsed_df.withColumn(
        column, F.coalesce(utc_date("_time").cast("string"), invalid_value)
    )
