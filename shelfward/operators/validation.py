"""Data quality checks that detect invalid input and oversized alert values before they fail a run."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.csv_text import (
    UNCLOSED_QUOTE,
    fails_file,
    raw_fields,
    record_problem,
)
from shelfward.functions.demand import zero_if_null
from shelfward.functions.parsing import (
    ColumnParser,
    prevent_pushdown,
    is_unparseable,
    iso_date,
    plain_decimal,
)
from shelfward.scale.joins import lookup_join
from shelfward.schemas import FINDINGS_WIDTHS, conform_to_schema
from shelfward.sources.tables import SupplyTables


class ColumnCheck(NamedTuple):
    """Validation rule for a column the detectors require. Without a ``reader``, any string is valid."""

    column: str
    reader: ColumnParser | None = None
    stops_strict_run: bool = False

    def unreadable(self) -> Column:
        """Return a predicate that is true when the value is present but cannot be parsed."""
        return is_unparseable(self.column, self.reader) if self.reader else F.lit(False)


COLUMN_CHECKS = {
    "allocations": (ColumnCheck("material_component_batch"),),
    "inventory": (
        ColumnCheck("expiration_date", iso_date),
        ColumnCheck("actual_qty", plain_decimal, stops_strict_run=True),
        ColumnCheck("lot_number"),
    ),
    "visits": (ColumnCheck("visit_date", iso_date, stops_strict_run=True),),
}


def count_invalid_values(tables: SupplyTables) -> DataFrame:
    """Count the rows for each missing or unparseable value in the checked columns."""
    invalid_dfs = [
        _extract_invalid_values(df, table) for table, df in tables._asdict().items()
    ]
    return (
        reduce(DataFrame.unionByName, invalid_dfs)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or("stops").alias("stops_strict_run"),
        )
        .withColumn(
            "problem",
            F.when(F.col("raw_value").isNull(), "missing").otherwise("unreadable"),
        )
        .select(
            "table_name",
            "column_name",
            "raw_value",
            "problem",
            "row_count",
            "stops_strict_run",
        )
    )


def find_unparseable_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the full rows that contain an unparseable value, with a ``reason`` column added."""
    checks = COLUMN_CHECKS[table]
    reasons = [
        F.when(check.unreadable(), f"unreadable {check.column}") for check in checks
    ]
    return (
        conform_to_schema(df, table, *(check.column for check in checks))
        .filter(reduce(or_, (check.unreadable() for check in checks)))
        .withColumn("reason", F.concat_ws(", ", *reasons))
    )


def check_column_widths(counts: DataFrame) -> DataFrame:
    """Check each string column of ``alert_counts`` against its maximum width in the findings table."""
    width_metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(width).alias("width"),
            F.max(F.length(name)).alias("longest"),
            zero_if_null(F.sum(F.when(F.length(name) > width, F.col("alerts")))).alias(
                "too_long"
            ),
        )
        for name, width in FINDINGS_WIDTHS.items()
        if name in counts.columns
    ]
    column_stats = counts.agg(F.array(*width_metrics).alias("columns")).select(
        F.inline("columns")
    )
    return column_stats.withColumn("fits", F.col("too_long") == 0)


def find_malformed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return raw CSV records that do not conform to their file's header, validating each independently.

    ``files`` has ``file_name`` and ``header_line``; only files the loader would ingest are checked.
    ``records`` has ``record_id``, ``file_name`` and ``record_text``.
    """
    file_name = F.col("file_name")
    expected_field_counts = files.filter(
        file_name.endswith(".csv")
        & ~file_name.contains("/")
        & F.col("header_line").isNotNull()
    ).select(
        file_name, F.array_size(raw_fields("header_line")).alias("expected_fields")
    )
    return (
        lookup_join(
            records.filter(F.col("record_text") != ""),
            expected_field_counts,
            "file_name",
            "inner",
        )
        .withColumn("fields", prevent_pushdown(raw_fields("record_text")))
        .withColumn("problem", record_problem("fields", F.col("expected_fields")))
        .filter(F.col("problem").isNotNull())
        .select(
            "record_id",
            "file_name",
            "record_text",
            "expected_fields",
            F.when(F.col("problem") != UNCLOSED_QUOTE, F.array_size("fields")).alias(
                "found_fields"
            ),
            "problem",
            fails_file("problem").alias("fails_file"),
        )
    )


def _extract_invalid_values(df: DataFrame, table: str) -> DataFrame:
    checks = COLUMN_CHECKS[table]
    invalid_conditions = {
        check: F.col(check.column).isNull() | check.unreadable() for check in checks
    }
    check_results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("raw_value"),
            invalid_conditions[check].alias("faulty"),
            (F.col(check.column).isNotNull() & check.stops_strict_run).alias("stops"),
        )
        for check in checks
    ]
    return (
        conform_to_schema(df, table, *(check.column for check in checks))
        .filter(reduce(or_, invalid_conditions.values()))
        .select(F.lit(table).alias("table_name"), F.inline(F.array(*check_results)))
        .filter("faulty")
    )
