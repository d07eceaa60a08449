"""Register, replace, list and count the rows of tables in the session catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.errors import LoadError
from shelfward.functions.sql_text import (
    qualified_table_name,
    quote_identifier,
    string_literal,
)
from shelfward.schemas import BIGINT, INT, TEXT, struct_of
from shelfward.sources.publishing import PartitionedTable, VersionedFolder
from shelfward.sources.tables import literal_table

RowCounter = Callable[[DataFrame], int]


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database with the same interface the loader uses for relational databases.

    A replaced table is read back to validate its row count. ``row_counters``, keyed by lowercase table name,
    override that count so callers can collect other metrics in the same scan.
    """

    spark: SparkSession
    name: str
    row_counters: Mapping[str, RowCounter] | None = None

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(qualified_table_name(self.name, table))

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(qualified_table_name(self.name, table))

    def replace(
        self,
        df: DataFrame,
        table: str,
        expected_rows: int | Callable[[], int] | None = None,
    ) -> None:
        """See ``replace_table``."""
        replace_table(
            df,
            self.name,
            table,
            expected_rows,
            (self.row_counters or {}).get(table.lower()),
        )

    def append(self, df: DataFrame, table: str) -> None:
        """See ``append_to_table``."""
        append_to_table(df, self.name, table)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at ``location`` or in Spark's warehouse directory."""
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
    )


def get_table_location(spark: SparkSession, database: str, table: str) -> str:
    """Return the table's data directory under the database location."""
    return (
        f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table.lower()}"
    )


def register_parquet_tables(
    spark: SparkSession, database: str, directory: str, tables: Iterable[str]
) -> None:
    """Register each ``<directory>/<table>.parquet`` as an external table, without copying data."""
    for table in tables:
        spark.catalog.createTable(
            qualified_table_name(database, table),
            f"{directory}/{table}.parquet",
            "parquet",
        )


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    expected_rows: int | Callable[[], int] | None = None,
    count_rows: RowCounter | None = None,
) -> None:
    """Replace the table's contents with ``df``.

    Existing data stays in place until the write completes and the row count matches ``expected_rows``, if given.
    A callable ``expected_rows`` is evaluated after the write and may raise to abort publishing.
    """
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise LoadError(
            f"{name} is not an external table, so replacing it would destroy it; drop it first"
        )
    _ensure_not_job_managed(spark, database, table)

    with VersionedFolder(
        spark, get_table_location(spark, database, table)
    ).next_version() as version:
        df.write.parquet(version.path)
        staged_df = spark.read.schema(df.schema).parquet(version.path)
        if expected_rows is not None:
            expected = expected_rows() if callable(expected_rows) else expected_rows
            actual = count_rows(staged_df) if count_rows else staged_df.count()
            if actual != expected:
                raise LoadError(
                    f"{actual} rows were written for {name}, but {expected} were expected"
                )
    if exists and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {string_literal(version.path)}")
        return
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, version.path, "parquet", df.schema)


def append_to_table(df: DataFrame, database: str, table: str) -> None:
    """Append ``df`` to the table, matching columns by name and filling missing columns with null."""
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    _ensure_not_job_managed(spark, database, table)
    ordered_columns = [
        (
            F.col(quote_identifier(field.name))
            if field.name in df.columns
            else F.lit(None).cast(field.dataType)
        )
        for field in spark.table(name).schema
    ]
    df.select(*ordered_columns).write.insertInto(name)


def list_table_names(spark: SparkSession, database: str) -> DataFrame:
    """Return the database's sorted table names, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").filter(
        ~F.col("isTemporary")
    )
    return tables_df.select(F.col("tableName").alias("table_name")).orderBy(
        "table_name"
    )


def load_all_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a DataFrame for every table in the database, keyed and sorted by table name."""
    return {
        name: spark.table(qualified_table_name(database, name))
        for (name,) in list_table_names(spark, database).collect()
    }


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return ``table_name, position, row_count`` for every table in the database, counted in one query."""
    count_dfs = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
        )
        for position, (name, df) in enumerate(
            load_all_tables(spark, database).items(), start=1
        )
    ]
    if not count_dfs:
        return literal_table(
            spark, [], struct_of(table_name=TEXT, position=INT, row_count=BIGINT)
        )
    return reduce(DataFrame.unionByName, count_dfs)


def _ensure_not_job_managed(spark: SparkSession, database: str, table: str) -> None:
    if PartitionedTable(spark, get_table_location(spark, database, table)).partitions():
        raise LoadError(
            f"{qualified_table_name(database, table)} holds the runs of a job and cannot be loaded into"
        )
