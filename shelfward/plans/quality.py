"""Data quality checks for source issues that cause failed runs, missed alerts or false alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.jobs.quarantine import (
    quarantine_malformed_records,
    quarantine_unparseable_rows,
)
from shelfward.operators import reconciliation, validation
from shelfward.operators.alerts import alert_counts
from shelfward.operators.trial_names import resolve_trial_names
from shelfward.plans.defaults import EXPORT_TIME, resolve_output_dir
from shelfward.policy import LENIENT
from shelfward.sources.tables import SupplyTables, parquet_table


def detector_input_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows with unparseable dates or quantities, and count all missing and unparseable values."""
    tables = SupplyTables.from_parquet(spark, data_dir)
    quarantine_unparseable_rows(
        tables, f"{resolve_output_dir(spark, output)}/unreadable_rows"
    )
    return validation.count_invalid_values(tables)


def findings_width_check(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Check whether the run's alerts fit the text column widths of the findings table."""
    return validation.check_column_widths(
        alert_counts(SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT)
    )


def csv_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records from the CSV extracts so that the data owners can fix them."""
    files = parquet_table(spark, data_dir, "extract_files")
    records = parquet_table(spark, data_dir, "extract_records")
    return quarantine_malformed_records(
        files, records, f"{resolve_output_dir(spark, output)}/malformed_records"
    )


def trial_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match free-text trial names from the enrollment and regulatory trackers to inventory trials."""
    enrollment_names = parquet_table(spark, data_dir, "enrollment_rates").selectExpr(
        "trial_alias AS raw_name"
    )
    submission_names = parquet_table(spark, data_dir, "submissions").selectExpr(
        "clinical_study_v AS raw_name"
    )
    return resolve_trial_names(
        enrollment_names.unionByName(submission_names),
        parquet_table(spark, data_dir, "inventory"),
    )


def allocation_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots on open orders that are missing from inventory or over-allocated."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return reconciliation.reconcile_allocation_stock(allocations, inventory, LENIENT)


def order_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order mismatches between the allocations table and the distribution report."""
    allocations = parquet_table(spark, data_dir, "allocations")
    orders = parquet_table(spark, data_dir, "distribution_orders")
    return reconciliation.reconcile_order_status(allocations, orders, LENIENT)


def lot_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory lots with inconsistent lot number formatting or conflicting expiry dates."""
    return reconciliation.find_lot_record_conflicts(
        parquet_table(spark, data_dir, "inventory")
    )


def alerts_hidden_by_spelling(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find expiry alerts missed because a lot number or order status differs in case or whitespace."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return reconciliation.find_alerts_missed_by_formatting(
        allocations, inventory, as_of, LENIENT
    )
