"""Default settings and shared helpers for the plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfward.scale.scratch import new_scratch_path
from shelfward.sources.catalog import create_database
from shelfward.sources.findings_table import FindingsTable

# Plans are evaluated as of the export timestamp. For a later export, pass its timestamp as ``as_of``.
EXPORT_TIME = datetime(2025, 11, 13, 8, tzinfo=UTC)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path on shared storage."""
    return output or new_scratch_path(spark, "output")


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database for external tables, yield its name, and drop it on exit."""
    name = f"shelfward_{uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@contextmanager
def findings_table(
    spark: SparkSession, output: str | None, history: DataFrame | None = None
) -> Iterator[FindingsTable]:
    """Yield a findings table without column length limits, optionally seeded with ``history``.

    The data files remain in the output directory, but the table is dropped from the catalog on exit,
    so materialize any results inside the ``with`` block.
    """
    with temporary_database(spark) as database:
        findings = FindingsTable(
            spark,
            database,
            path=f"{resolve_output_dir(spark, output)}/findings",
            enforce_widths=False,
        )
        findings.create()
        if history is not None:
            findings.insert(history)
        yield findings
