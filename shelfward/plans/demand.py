"""Demand plans: enrollment trends, patient counts and visit forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import enrollment, estimates, forecast
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.policy import LENIENT
from shelfward.sources.tables import parquet_table

# Month starts in the export year that are followed by at least eight weeks of visit data.
BACKTEST_TIMES = tuple(
    datetime(2025, month, 1, 8, tzinfo=UTC) for month in range(1, 10)
)


def enrollment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the twelve-month enrollment lists into new patient counts per site and month."""
    return enrollment.enrollment_by_month(
        parquet_table(spark, data_dir, "enrollment_rates")
    )


def enrollment_shortfall(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    packages_per_patient: float = 20.0,
) -> DataFrame:
    """Predict stockouts within eight weeks from recent enrollment instead of visits."""
    rates = parquet_table(spark, data_dir, "enrollment_rates")
    inventory = parquet_table(spark, data_dir, "inventory")
    return enrollment.enrollment_shortfall(
        rates, inventory, as_of, LENIENT, packages_per_patient
    )


def enrollment_spikes(
    spark: SparkSession, data_dir: str, min_enrolled: int = 5, min_ratio: float = 2.0
) -> DataFrame:
    """Detect monthly enrollment spikes per trial, the usual cause of stockouts."""
    rates = parquet_table(spark, data_dir, "enrollment_rates")
    return enrollment.detect_enrollment_spikes(rates, min_enrolled, min_ratio)


def approx_rolling_patients(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Estimate distinct patients per trial over a rolling window (three months by default)."""
    return estimates.rolling_patient_counts(
        parquet_table(spark, data_dir, "visits"), months
    )


def demand_backtest(
    spark: SparkSession, data_dir: str, checks: Sequence[datetime] = BACKTEST_TIMES
) -> DataFrame:
    """Backtest the consumption rate predicted on past dates against the actual demand that followed."""
    return forecast.backtest_demand(
        parquet_table(spark, data_dir, "visits"), checks, LENIENT
    )


def visit_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the model's eight-week visit forecast per trial, with the flat-rate baseline and actuals."""
    return forecast.forecast_visits(parquet_table(spark, data_dir, "visits"), cutoff)
