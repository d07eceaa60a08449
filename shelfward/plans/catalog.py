"""List, count and query the source tables through a catalog database."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.jobs.questions import QueryRunner
from shelfward.operators.column_links import find_join_candidates
from shelfward.plans.defaults import EXPORT_TIME, temporary_database
from shelfward.sources.catalog import (
    load_all_tables,
    register_parquet_tables,
    row_counts,
)
from shelfward.sources.tables import catalog_table

SOURCE_TABLES = (
    "allocations",
    "distribution_orders",
    "enrollment_rates",
    "inspection_lots",
    "inventory",
    "shipping_timelines",
    "submissions",
    "visits",
)
ALL_TABLES = (*SOURCE_TABLES, "findings_history", "finding_updates")


def catalog_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each source table, in name order, to verify a load."""
    with _temporary_database(spark, data_dir, SOURCE_TABLES) as database:
        return row_counts(spark, database)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table, including findings and finding updates."""
    with _temporary_database(spark, data_dir, ALL_TABLES) as database:
        return row_counts(spark, database).drop("position")


def sorted_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables sorted by name, with their ordinal positions and row counts."""
    with _temporary_database(spark, data_dir, ALL_TABLES) as database:
        return row_counts(spark, database).orderBy("position")


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "inventory"
) -> DataFrame:
    """Read all rows of the named table through the catalog."""
    with _temporary_database(spark, data_dir, [table]) as database:
        return catalog_table(spark, database, table)


def catalog_column_links(
    spark: SparkSession, data_dir: str, min_containment: float = 0.5
) -> DataFrame:
    """Find candidate join keys across source tables, with containment and uniqueness metrics."""
    with _temporary_database(spark, data_dir, SOURCE_TABLES) as database:
        return find_join_candidates(load_all_tables(spark, database), min_containment)


def adhoc_catalog_questions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Answer supply managers' recurring questions, citing the source row for each answer."""
    with _temporary_database(spark, data_dir, ALL_TABLES) as database:
        return QueryRunner(spark, database).answer(as_of)


@contextmanager
def _temporary_database(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> Iterator[str]:
    """Yield a temporary database of ``tables``. Queries built in the block resolve their files and stay valid after exit."""
    with temporary_database(spark) as database:
        register_parquet_tables(spark, database, data_dir, tables)
        yield database
