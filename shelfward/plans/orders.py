"""Site order plans: deadlines, delivery performance, lot quality and dependencies between orders."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import delivery_risk, lot_links, orders
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.sources.tables import parquet_table


def orders_past_ship_by_date(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find open order lines whose lot's ship-by date is earlier than the date the site needs it."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return orders.find_orders_past_ship_by_date(
        allocations, inventory, _load_orders(spark, data_dir), as_of
    )


def overdue_order_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count open orders past their requested delivery date, by trial and age band."""
    return orders.compute_overdue_order_aging(_load_orders(spark, data_dir), as_of)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transit times and on-time delivery counts per trial and month."""
    return orders.compute_delivery_performance(_load_orders(spark, data_dir))


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability of late delivery for each recent or open order."""
    sites = parquet_table(spark, data_dir, "enrollment_rates")
    timelines = parquet_table(spark, data_dir, "shipping_timelines")
    return delivery_risk.predict_late_delivery_risk(
        _load_orders(spark, data_dir), sites, timelines, cutoff
    )


def lot_release_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocated lot's quality decision as of the order date."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inspections = parquet_table(spark, data_dir, "inspection_lots")
    return orders.get_lot_release_as_of_order(
        allocations, _load_orders(spark, data_dir), inspections
    )


def rejected_lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rejected lots to all downstream lots packed from them and count the affected open orders."""
    allocations = parquet_table(spark, data_dir, "allocations")
    return lot_links.trace_rejected_lots(
        allocations, parquet_table(spark, data_dir, "inspection_lots")
    )


def competing_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group open orders that share lots and must therefore be reallocated together."""
    return lot_links.group_competing_orders(
        parquet_table(spark, data_dir, "allocations")
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, data_dir, "distribution_orders")
