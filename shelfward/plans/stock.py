"""Stock risks not covered by the alerts, plus reallocation, transfer and replenishment plans."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import estimates, rebalancing, stock
from shelfward.operators.shortfall import compute_stock_cover
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.policy import LENIENT
from shelfward.sources.tables import parquet_table


def expiry_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Aggregate each trial's reserved and unreserved stock that expires within 90 days."""
    inventory = parquet_table(spark, data_dir, "inventory")
    return stock.compute_expiry_exposure(
        inventory, parquet_table(spark, data_dir, "allocations"), as_of, LENIENT
    )


def current_stockouts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find positions in active trials that are already out of stock and therefore raise no shortfall alert."""
    return stock.find_current_stockouts(
        *_load_inventory_and_visits(spark, data_dir), as_of, LENIENT
    )


def usable_stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find shortfalls after excluding stock that is damaged, on hold, issued or too close to expiry to ship."""
    return stock.compute_usable_stock_cover(
        *_load_inventory_and_visits(spark, data_dir), as_of, LENIENT
    )


def country_stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute stock cover per country, using that country's visits instead of trial-wide demand."""
    return stock.compute_country_stock_cover(
        *_load_inventory_and_visits(spark, data_dir), as_of, LENIENT
    )


def booked_visits_at_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    packages_per_visit: int = 2,
) -> DataFrame:
    """Find booked visits that in-country stock cannot cover, and list the materials in short supply."""
    policy = replace(LENIENT, packages_per_visit=packages_per_visit)
    return stock.find_booked_visits_at_risk(
        *_load_inventory_and_visits(spark, data_dir), as_of, policy
    )


def expiry_waste_projection(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Project the stock that will expire unused at the current rate, assuming first-expired, first-out (FEFO)."""
    return stock.project_expiry_waste(
        *_load_inventory_and_visits(spark, data_dir), as_of, LENIENT
    )


def approx_shelf_life_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute approximate quantiles of remaining shelf life per warehouse."""
    return estimates.shelf_life_quantiles(
        parquet_table(spark, data_dir, "inventory"), as_of
    )


def reallocation_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find a later-expiring lot of the same material for each open order line on an expiring lot."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return rebalancing.find_reallocation_candidates(
        allocations, inventory, as_of, LENIENT
    )


def transfer_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Plan transfers between a trial's warehouses to bring understocked positions up to eight weeks of cover."""
    cover = compute_stock_cover(
        *_load_inventory_and_visits(spark, data_dir), as_of, LENIENT
    )
    return rebalancing.build_transfer_plan(cover, LENIENT)


def replenishment_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute each shortfall's order quantity after planned transfers, and the days left to place the order."""
    timelines = parquet_table(spark, data_dir, "shipping_timelines")
    return rebalancing.compute_replenishment_orders(
        *_load_inventory_and_visits(spark, data_dir), timelines, as_of, LENIENT
    )


def _load_inventory_and_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return parquet_table(spark, data_dir, "inventory"), parquet_table(
        spark, data_dir, "visits"
    )
