"""Site order operators: ship-by deadlines, overdue aging, delivery performance and lot release status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.clock import utc_date_literal, month_key
from shelfward.functions.demand import zero_if_null
from shelfward.functions.grading import is_open
from shelfward.functions.parsing import is_on_or_after, iso_date
from shelfward.operators.expiry import open_allocations
from shelfward.policy import STRICT, Policy
from shelfward.scale.joins import lookup_join
from shelfward.scale.ordering import histogram_quantile

# Usage decision codes: A = accepted, B = accepted with restrictions, C = rejected.
# For same-day decisions, the alphabetically last code takes precedence.
ACCEPTED_CODES = ("A", "B")
REJECTED_CODE = "C"


def get_open_order_lines(allocations: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Return the distinct non-null ``order_id, batch_lot`` pairs of open orders."""
    order_lines = open_allocations(allocations, policy).select("order_id", "batch_lot")
    return order_lines.filter(
        "order_id IS NOT NULL AND batch_lot IS NOT NULL"
    ).distinct()


def find_orders_past_ship_by_date(
    allocations: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Find open order lines whose lot has a ship-by date earlier than the date the site needs it."""
    ship_by_epoch_day = F.try_subtract(
        F.unix_date(iso_date("expiration_date")), zero_if_null("dnsa")
    )
    deadlines = inventory.groupBy(F.col("lot_number").alias("batch_lot")).agg(
        F.date_from_unix_date(F.min(ship_by_epoch_day).try_cast("int")).alias("ship_by")
    )
    requested_dates = (
        orders.filter(
            is_on_or_after("requested_delivery_date", utc_date_literal(as_of))
        )
        .groupBy(F.col("order_number").alias("order_id"))
        .agg(F.max(iso_date("requested_delivery_date")).alias("needed_on"))
    )
    return (
        lookup_join(
            lookup_join(
                get_open_order_lines(allocations, policy),
                deadlines,
                "batch_lot",
                "inner",
            ),
            requested_dates,
            "order_id",
        )
        .withColumn("needed_on", F.coalesce("needed_on", utc_date_literal(as_of)))
        .withColumn("days_over", F.datediff("needed_on", "ship_by"))
        .filter(F.col("ship_by") < F.col("needed_on"))
    )


def compute_overdue_order_aging(
    orders: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Count open, undelivered orders past their requested date, by trial and age band."""
    age = F.col("age")
    age_band = (
        F.when(age < 30, "1-29")
        .when(age < 60, "30-59")
        .when(age <= 90, "60-90")
        .otherwise("91+")
    )
    return (
        orders.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.min("trial_alias").alias("trial_alias"),
            F.datediff(
                utc_date_literal(as_of), F.min(iso_date("requested_delivery_date"))
            ).alias("age"),
            (
                F.bool_or(is_open("status", policy))
                & (F.count("actual_delivery_date") == 0)
            ).alias("outstanding"),
        )
        .filter(F.col("outstanding") & (age > 0))
        .groupBy("trial_alias", age_band.alias("age_band"))
        .agg(F.count("*").alias("overdue_orders"), F.max(age).alias("oldest_days"))
    )


def compute_delivery_performance(orders: DataFrame) -> DataFrame:
    """Compute delivery counts, on-time counts and transit days per trial and order month.

    The exact median is computed from a histogram with one row per distinct transit time.
    """
    group_keys = ["trial_alias", "order_month"]
    histogram = (
        orders.filter(F.col("actual_delivery_date") >= F.col("order_date"))
        .distinct()
        .select(
            "trial_alias",
            iso_date("order_date").alias("ordered"),
            iso_date("requested_delivery_date").alias("requested"),
            iso_date("actual_delivery_date").alias("delivered"),
        )
        .dropna(subset=["ordered", "requested", "delivered"])
        .withColumns(
            {
                "order_month": month_key("ordered"),
                "days": F.datediff("delivered", "ordered"),
            }
        )
        .groupBy(*group_keys, "days")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delivered") <= F.col("requested")).alias("on_time"),
        )
        .withColumn(
            "orders_so_far",
            F.sum("orders").over(Window.partitionBy(*group_keys).orderBy("days")),
        )
        .withColumn("deliveries", F.sum("orders").over(Window.partitionBy(*group_keys)))
    )
    return histogram.groupBy(*group_keys, "deliveries").agg(
        F.sum("on_time").alias("on_time"),
        (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias(
            "mean_transit_days"
        ),
        histogram_quantile(0.5, "days", "orders_so_far", "deliveries").alias(
            "median_transit_days"
        ),
    )


def get_lot_release_as_of_order(
    allocations: DataFrame, orders: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Join each order line to its lot's latest quality decision as of the order date.

    Decisions and order dates are unioned into one timeline per lot, with at most one row per day
    regardless of order count. The latest decision is forward-filled and joined back on lot and day.
    """
    order_dates = orders.groupBy(F.col("order_number").alias("order_id")).agg(
        F.min(iso_date("order_date")).alias("day")
    )
    order_lots = allocations.selectExpr(
        "order_id", "material_component_batch AS batch_lot"
    ).distinct()
    order_lines = lookup_join(order_lots, order_dates, "order_id", "inner").filter(
        "batch_lot IS NOT NULL AND day IS NOT NULL"
    )
    decisions = inspections.filter(
        F.col("usage_decision_code").isin(*ACCEPTED_CODES, REJECTED_CODE)
    ).select(
        F.col("batch_number").alias("batch_lot"),
        iso_date("usage_decision_date").alias("day"),
        F.ascii("usage_decision_code").alias("code"),
    )
    lot_window = Window.partitionBy("batch_lot").orderBy("day")
    effective_decisions = (
        decisions.dropna()
        .unionByName(order_lines.drop("order_id"), allowMissingColumns=True)
        .groupBy("batch_lot", "day")
        .agg(F.char(F.max("code")).alias("code"))
        .select(
            "batch_lot",
            "day",
            F.last("code", ignorenulls=True).over(lot_window).alias("decision_code"),
            F.max(F.when(F.col("code").isNotNull(), F.col("day")))
            .over(lot_window)
            .alias("decided_on"),
        )
    )
    return (
        lookup_join(order_lines, effective_decisions, ["batch_lot", "day"])
        .withColumnRenamed("day", "order_date")
        .withColumn(
            "released", F.col("decision_code").isin(*ACCEPTED_CODES).eqNullSafe(True)
        )
    )
