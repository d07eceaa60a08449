"""Detect lots that are allocated to open orders and near or past their expiry date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import days_until, instant, next_midnight
from shelfward.functions.demand import zero_if_null
from shelfward.functions.grading import expiry_recommendation, expiry_severity, is_open
from shelfward.functions.parsing import (
    is_on_or_before,
    iso_date,
    plain_decimal,
    parse_column,
    require_parseable,
)
from shelfward.policy import EXPIRY_ALERT, STRICT, Policy
from shelfward.scale.joins import salted_join
from shelfward.schemas import EXPIRY_TIME, conform_to_schema, select_required_columns

ORDER_LINE_INPUTS = (
    "material_component_batch",
    "trial_alias",
    "material_description",
    "order_id",
    "order_status",
)
HOLDING_INPUTS = ("lot_number", "warehouse_name", "expiration_date", "actual_qty")


def open_allocations(allocations: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Filter allocations to open (unshipped) orders and rename the lot column to ``batch_lot``."""
    open_df = allocations.filter(is_open("order_status", policy))
    return open_df.withColumnRenamed("material_component_batch", "batch_lot")


def horizon_end(as_of: datetime, policy: Policy = STRICT) -> Column:
    """Return the latest expiry date that raises an alert at ``as_of``."""
    return F.date_add(next_midnight(instant(as_of)), policy.expiry_horizon_days)


def inventory_holdings(inventory: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Parse inventory rows into ``batch_lot, location, expiry_date, quantity``, keeping ``EXPIRY_TIME`` if present."""
    return conform_to_schema(inventory, "inventory", *HOLDING_INPUTS).select(
        F.col("lot_number").alias("batch_lot"),
        F.col("warehouse_name").alias("location"),
        iso_date("expiration_date").alias("expiry_date"),
        parse_column("actual_qty", plain_decimal, policy.strict)
        .cast("double")
        .alias("quantity"),
        *{EXPIRY_TIME}.intersection(inventory.columns),
    )


def expiring_holdings(
    inventory: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return the ``inventory_holdings`` that expire within the horizon or expired at any time in the past."""
    inventory = conform_to_schema(inventory, "inventory", *HOLDING_INPUTS)
    if policy.strict:
        require_parseable(inventory, "actual_qty", plain_decimal)
    expiring = inventory_holdings(
        inventory.filter(
            is_on_or_before("expiration_date", horizon_end(as_of, policy))
        ),
        policy,
    )
    if EXPIRY_TIME in expiring.columns:
        return expiring.filter(
            _days_until_expiry(expiring, instant(as_of)) <= policy.expiry_horizon_days
        )
    return expiring


def allocated_lots(
    allocations: DataFrame, lot_holdings: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Join each open allocation to every holding of its lot.

    An allocation does not identify a specific holding, so the join fans out to all of them. Quantities
    are therefore duplicated in the result and must not be summed.
    """
    order_lines = open_allocations(
        select_required_columns(allocations, "allocations", *ORDER_LINE_INPUTS), policy
    )
    return salted_join(order_lines, lot_holdings, "batch_lot")


def count_pairs_per_lot(
    allocations: DataFrame, lot_holdings: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Count the ``pairs`` that ``allocated_lots`` returns per lot, multiplying counts to avoid materializing them."""
    order_line_counts = (
        open_allocations(allocations, policy)
        .groupBy("batch_lot")
        .agg(F.count("*").alias("order_lines"))
    )
    holding_counts = lot_holdings.groupBy("batch_lot").agg(
        F.count("*").alias("holdings")
    )
    return order_line_counts.join(holding_counts, "batch_lot").selectExpr(
        "batch_lot", "order_lines * holdings AS pairs"
    )


def open_allocated_lots(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Return the locations and days until expiry of all lots allocated to open orders, whether or not they are at risk."""
    lots = allocated_lots(allocations, inventory_holdings(inventory, policy), policy)
    return lots.select(
        "batch_lot",
        "trial_alias",
        "material_description",
        "expiry_date",
        _days_until_expiry(lots, instant(as_of)).alias("days_until_expiry"),
        "location",
        "quantity",
        "order_id",
        "order_status",
    )


def with_urgency(lots: DataFrame, now: Column, policy: Policy = STRICT) -> DataFrame:
    """Add ``days_until_expiry`` and ``severity`` to rows whose ``expiry_date`` is within the horizon."""
    lots_with_days = lots.withColumn("days_until_expiry", _days_until_expiry(lots, now))
    return lots_with_days.withColumn(
        "severity", expiry_severity("days_until_expiry", policy)
    )


def expiry_alert_columns(policy: Policy = STRICT) -> list[Column | str]:
    """Return the expiry alert columns to select from ``allocated_lots`` after applying ``with_urgency``."""
    action = expiry_recommendation("severity", "batch_lot", "days_until_expiry", policy)
    return [
        F.lit(EXPIRY_ALERT).alias("alert_type"),
        "severity",
        "trial_alias",
        "location",
        "batch_lot",
        "material_description",
        "expiry_date",
        "days_until_expiry",
        zero_if_null("quantity").alias("current_quantity"),
        "order_id",
        "order_status",
        action.alias("recommended_action"),
    ]


def alerts_on_holdings(
    allocations: DataFrame,
    expiring: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Build alerts by joining allocations to ``expiring_holdings``. ``allocations`` may be a streaming DataFrame."""
    lots = allocated_lots(allocations, expiring, policy)
    return with_urgency(lots, instant(as_of), policy).select(
        *expiry_alert_columns(policy)
    )


def expiry_alerts(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Return one alert, with its severity, per open allocation and expiring holding of its lot."""
    return alerts_on_holdings(
        allocations, expiring_holdings(inventory, as_of, policy), as_of, policy
    )


def distinct_expiry_recommendations(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Return the distinct recommendations of ``expiry_alerts``. They are not order-specific, so a semi join avoids fan-out."""
    lot_expiry_dates = (
        expiring_holdings(inventory, as_of, policy)
        .drop("location", "quantity")
        .distinct()
    )
    allocated = lot_expiry_dates.join(
        open_allocations(allocations, policy).select("batch_lot").distinct(),
        "batch_lot",
        "semi",
    )
    recommendation_keys = ("batch_lot", "severity", "days_until_expiry")
    lot_severities = (
        with_urgency(allocated, instant(as_of), policy)
        .select(*recommendation_keys)
        .distinct()
    )
    action = expiry_recommendation("severity", "batch_lot", "days_until_expiry", policy)
    return lot_severities.withColumn("recommended_action", action)


def _days_until_expiry(lots: DataFrame, now: Column) -> Column:
    if EXPIRY_TIME in lots.columns:
        now = F.timestamp_micros(F.unix_micros(now) - F.col(EXPIRY_TIME))
    return days_until("expiry_date", now)
