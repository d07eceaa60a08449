"""Predict the probability that an order reaches its site late, based on past deliveries."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import utc_date_literal
from shelfward.functions.demand import zero_if_null, safe_ratio
from shelfward.functions.parsing import iso_date
from shelfward.operators.extension import shipping_lead_times
from shelfward.operators.models import fit_logistic
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import materialize

log = logging.getLogger(__name__)

# A country's quoted lead time is a prior with the weight of this many observed deliveries.
QUOTE_WEIGHT = 5


def predict_late_delivery_risk(
    orders: DataFrame, sites: DataFrame, timelines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict ``late_risk`` for each order placed on or after ``cutoff``, with the actual ``late`` label if known.

    The model is trained only on orders placed and delivered before ``cutoff``. It compares an order's
    requested lead time with the typical transit time to its country, and accounts for the weekday.
    ``sites`` is any table with ``site_id`` and ``country``. If the training data lacks either class, no
    model is fitted: a warning is logged, and every order gets the smoothed overall late-delivery rate.
    """
    orders_with_country = materialize(
        lookup_join(_deduplicate_orders(orders), _site_countries(sites), "site_id")
    )
    is_training_row = (F.col("ordered") < utc_date_literal(cutoff)) & (
        F.col("delivered") < utc_date_literal(cutoff)
    )
    features = _features()
    transit_estimates = materialize(
        _estimate_log_transit_days(
            orders_with_country.filter(is_training_row), timelines
        )
    )
    features_df = lookup_join(
        orders_with_country, transit_estimates, "country"
    ).withColumns(features)

    # Aggregate orders with the same label and features into one weighted row, so the training set stays small at any volume.
    training_df = materialize(
        features_df.filter(is_training_row)
        .groupBy("late", *features)
        .agg(F.count("*").alias("orders"))
    )
    class_counts = dict(training_df.groupBy("late").sum("orders").collect())
    late_count = class_counts.get(True, 0)
    total_count = sum(class_counts.values())
    if 0 < late_count < total_count:
        risk = fit_logistic(training_df, list(features), label="late", weight="orders")
    else:
        log.warning(
            "%d of %d past deliveries were late, so all orders get the same score",
            late_count,
            total_count,
        )
        risk = F.lit((late_count + 1) / (total_count + 2))
    return features_df.filter(F.col("ordered") >= utc_date_literal(cutoff)).select(
        "order_number", "late", risk.alias("late_risk")
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_number")
        .agg(
            F.min("site_id").alias("site_id"),
            F.min(iso_date("order_date")).alias("ordered"),
            F.min(iso_date("requested_delivery_date")).alias("requested"),
            F.min(iso_date("actual_delivery_date")).alias("delivered"),
        )
        .dropna(subset=["order_number", "ordered", "requested"])
        .withColumn("late", F.col("delivered") > F.col("requested"))
    )


def _site_countries(sites: DataFrame) -> DataFrame:
    return sites.groupBy("site_id").agg(
        F.mode("country", deterministic=True).alias("country")
    )


def _estimate_log_transit_days(
    deliveries: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Estimate mean log transit days per country, shrinking towards the quoted lead time when observations are few."""
    observed = deliveries.filter("delivered >= ordered").select(
        "country", _log_days("delivered").alias("log_days"), F.lit(1).alias("weight")
    )
    quoted = shipping_lead_times(timelines).select(
        F.col("country_name").alias("country"),
        F.log1p("mean_days").alias("log_days"),
        F.lit(QUOTE_WEIGHT).alias("weight"),
    )
    # Sum as decimals so that scores do not depend on row order.
    weighted_sum = F.sum(F.col("log_days").cast("decimal(8,6)") * F.col("weight"))
    transit_times = observed.unionByName(quoted).dropna()
    return transit_times.groupBy("country").agg(
        safe_ratio(weighted_sum, F.sum("weight")).alias("usual")
    )


def _features() -> dict[str, Column]:
    log_requested_days = _log_days("requested")
    is_unknown_route = F.col("usual").isNull()
    return {
        "margin": zero_if_null(log_requested_days - F.col("usual")),
        "unknown_route": is_unknown_route.cast("double"),
        "allowed_on_unknown_route": F.when(
            is_unknown_route, log_requested_days
        ).otherwise(0.0),
        **{
            f"weekday_{day}": (F.weekday("ordered") == day).cast("double")
            for day in range(1, 7)
        },
    }


def _log_days(end_date_column: str) -> Column:
    return F.log1p(F.greatest(F.datediff(end_date_column, "ordered"), F.lit(0)))
