"""Detection plans: current alerts, their underlying metrics and triage rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.operators import expiry, replay, shortfall, triage
from shelfward.operators.alerts import alert_counts
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.policy import LENIENT
from shelfward.sources.tables import SupplyTables, parquet_table


def expiry_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Flag lots on open orders that have expired or expire within 90 days, with severity and recommended action."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return expiry.expiry_alerts(allocations, inventory, as_of, LENIENT)


def shortfall_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Flag stock with under eight weeks of cover at recent visit rates, with severity and recommended action."""
    inventory = parquet_table(spark, data_dir, "inventory")
    visits = parquet_table(spark, data_dir, "visits")
    return shortfall.shortfall_predictions(inventory, visits, as_of, LENIENT)


def open_allocated_lots(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the location, quantity and remaining shelf life of lots allocated to open orders."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return expiry.open_allocated_lots(allocations, inventory, as_of, LENIENT)


def trial_consumption_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute weekly package consumption per trial from the last three months of visits."""
    return shortfall.compute_consumption_rates(
        parquet_table(spark, data_dir, "visits"), as_of, LENIENT
    )


def stock_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net stock on hand per trial, warehouse and material."""
    stock = shortfall.get_stock_on_hand(
        parquet_table(spark, data_dir, "inventory"), LENIENT
    )
    return stock.withColumn("total_stock", F.col("total_stock").cast("double"))


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute weeks of cover for every stock position, at risk or not, and flag those using the default rate."""
    inventory = parquet_table(spark, data_dir, "inventory")
    visits = parquet_table(spark, data_dir, "visits")
    return shortfall.compute_stock_cover(inventory, visits, as_of, LENIENT).select(
        *shortfall.POSITION_KEYS,
        F.col("total_stock").cast("double"),
        "packages_per_week",
        "default_rate",
        "weeks_of_cover",
    )


def daily_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME, days: int = 21
) -> DataFrame:
    """Simulate alerts for upcoming daily runs, assuming stock, orders and visits do not change."""
    return replay.replay_daily_runs(
        SupplyTables.from_parquet(spark, data_dir), as_of, days, LENIENT
    )


def alert_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count alerts by trial and warehouse, with trial subtotals and a grand total."""
    return triage.alert_rollup(
        alert_counts(SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT)
    )


def most_urgent_lots(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME, top: int = 5
) -> DataFrame:
    """Return the ``top`` unexpired allocated lots per warehouse, ranked by earliest expiry."""
    allocations = parquet_table(spark, data_dir, "allocations")
    inventory = parquet_table(spark, data_dir, "inventory")
    return triage.most_urgent_lots(allocations, inventory, as_of, LENIENT, top)


def trial_risk_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Rank all trials by supply risk, with their alert, patient and open order counts."""
    return triage.trial_risk_scorecard(
        SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT
    )
