"""Shelf-life extension plans: technical, regulatory and logistics checks, and the combined verdict."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import extension
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.sources.tables import parquet_table


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text timelines into shipping lead times per country, in days."""
    return extension.shipping_lead_times(
        parquet_table(spark, data_dir, "shipping_timelines")
    )


def extension_technical_check(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Check whether each expiring lot's material has been re-evaluated before."""
    lots = (
        _load_expiring_lots(spark, data_dir, as_of)
        .select("lot_number", "material_number")
        .distinct()
    )
    return extension.technical_check(
        lots, parquet_table(spark, data_dir, "inspection_lots")
    )


def extension_regulatory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extension approval status and supporting submission for each trial and country with stock."""
    markets = extension.stocked_markets(parquet_table(spark, data_dir, "inventory"))
    return extension.regulatory_check(
        markets, parquet_table(spark, data_dir, "submissions")
    )


def approvals_hidden_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved extensions that the regulatory check misses because the trial name is misspelled."""
    inventory = parquet_table(spark, data_dir, "inventory")
    return extension.find_misspelled_approvals(
        inventory, parquet_table(spark, data_dir, "submissions")
    )


def extension_logistics_check(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Check whether remaining shelf life covers the shipping lead time for each expiring lot and country."""
    timelines = parquet_table(spark, data_dir, "shipping_timelines")
    return extension.logistics_check(
        _load_expiring_lots(spark, data_dir, as_of), timelines, as_of
    )


def extension_verdicts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    lot: str | None = None,
) -> DataFrame:
    """Determine extension eligibility per expiring lot and country, optionally filtered to one ``lot``."""
    lots = _load_expiring_lots(spark, data_dir, as_of)
    return extension.extension_verdicts(
        lots if lot is None else lots.filter(lots.lot_number == lot),
        parquet_table(spark, data_dir, "inspection_lots"),
        parquet_table(spark, data_dir, "submissions"),
        parquet_table(spark, data_dir, "shipping_timelines"),
        as_of,
    )


def _load_expiring_lots(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return extension.expiring_lots(parquet_table(spark, data_dir, "inventory"), as_of)
