"""Approximate aggregates that use mergeable sketches to avoid shuffling the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import days_until, instant, month_key
from shelfward.functions.parsing import iso_date

# 2^13 registers give a standard error of about 1%.
SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def rolling_patient_counts(visits: DataFrame, window_months: int = 3) -> DataFrame:
    """Count visits and distinct patients over the last ``window_months`` months, per trial and month with a visit.

    Visit counts are exact. Patient counts are HyperLogLog estimates, from one sketch per trial and month.
    """
    sketches = (
        visits.select(
            "trial_alias",
            "patient",
            F.trunc(iso_date("visit_date"), "month").alias("month"),
        )
        .filter(F.col("patient").isNotNull())
        .groupBy("trial_alias", "month")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("patient"), SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn(
            "months_later", F.explode(F.lit(list(range(window_months))))
        )
        .groupBy(
            "trial_alias",
            month_key(F.add_months("month", "months_later")).alias("visit_month"),
        )
        .agg(
            F.sum("visits").alias("window_visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
            (F.min("months_later") == 0).alias("has_visits"),
        )
        .filter("has_visits AND visit_month IS NOT NULL")
        .drop("has_visits")
    )


def shelf_life_quantiles(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return each warehouse's count of holdings with an expiry date and their approximate p10, p50 and p90 days to expiry."""
    quantiles = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}
    return (
        inventory.withColumn(
            "days", days_until(iso_date("expiration_date"), instant(as_of))
        )
        .groupBy(F.col("warehouse_name").alias("location"))
        .agg(
            F.count("days").alias("holdings"),
            F.percentile_approx(
                "days", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("days"),
        )
        .filter(F.col("holdings") > 0)
        .select(
            "location",
            "holdings",
            *(F.get("days", index).alias(name) for index, name in enumerate(quantiles)),
        )
    )
