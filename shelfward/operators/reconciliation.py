"""Reconciliation checks for source data inconsistencies that cause missed or false alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import instant
from shelfward.functions.demand import zero_if_null
from shelfward.functions.grading import is_open
from shelfward.functions.parsing import iso_date, whole_number
from shelfward.functions.spelling import normalize_text, trim_padding
from shelfward.operators.expiry import expiring_holdings, open_allocations, with_urgency
from shelfward.operators.stock import with_quantity
from shelfward.policy import STRICT, Policy
from shelfward.scale.joins import salted_join, lookup_join


def reconcile_allocation_stock(
    allocations: DataFrame, inventory: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Return lots on open orders that are missing from inventory or over-allocated."""
    allocated_by_lot = (
        open_allocations(allocations, policy)
        .filter(F.col("batch_lot").isNotNull())
        .groupBy("batch_lot")
        .agg(
            F.count_distinct("order_id").alias("open_orders"),
            zero_if_null(F.sum("allocated_qty")).alias("allocated"),
        )
    )
    stock_by_lot = _sum_stock_by_lot(inventory, policy).withColumnRenamed(
        "lot_number", "batch_lot"
    )
    on_hand = F.col("on_hand")
    problem = F.when(on_hand.isNull(), "unknown_lot").when(
        F.col("allocated") > on_hand, "over_allocated"
    )
    return (
        allocated_by_lot.join(stock_by_lot, "batch_lot", "left")
        .withColumns({"on_hand": on_hand.cast("double"), "problem": problem})
        .filter(F.col("problem").isNotNull())
    )


def reconcile_order_status(
    allocations: DataFrame, orders: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Return orders that are present, or marked as open, in only one of the two tables."""
    flag_cols = ("open_in_allocations", "open_in_report")

    def select_open_flag(
        df: DataFrame, order_col: str, status_col: str, flag_col: str
    ) -> DataFrame:
        return df.select(
            F.col(order_col).alias("order_id"),
            is_open(status_col, policy).eqNullSafe(True).alias(flag_col),
        )

    open_in_allocations, open_in_report = map(F.col, flag_cols)
    problem = (
        F.when(open_in_report.isNull(), "not_in_report")
        .when(open_in_allocations.isNull(), "not_allocated")
        .when(open_in_allocations != open_in_report, "status_differs")
    )
    return (
        select_open_flag(allocations, "order_id", "order_status", flag_cols[0])
        .unionByName(
            select_open_flag(orders, "order_number", "status", flag_cols[1]),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(*(F.bool_or(flag_col).alias(flag_col) for flag_col in flag_cols))
        .withColumn("problem", problem)
        .filter("order_id IS NOT NULL AND problem IS NOT NULL")
    )


def find_lot_record_conflicts(inventory: DataFrame) -> DataFrame:
    """Return inventory lots with inconsistent lot number formatting or conflicting expiry dates."""
    return (
        inventory.filter(trim_padding("lot_number") != "")
        .select(
            normalize_text("lot_number").alias("lot_key"),
            "lot_number",
            iso_date("expiration_date").alias("expiry_date"),
        )
        .groupBy("lot_key")
        .agg(
            F.count_distinct("lot_number").alias("spellings"),
            F.count_distinct("expiry_date").alias("expiry_dates"),
            F.min("expiry_date").alias("earliest_expiry"),
            F.max("expiry_date").alias("latest_expiry"),
        )
        .filter("spellings > 1 OR expiry_dates > 1")
    )


def find_alerts_missed_by_formatting(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Return expiry alerts missed only because a lot number or status differs in case or padding."""
    is_open_normalized = normalize_text("order_status").isin(
        *(normalize_text(F.lit(status)) for status in policy.open_statuses)
    )
    order_lines = allocations.filter(is_open_normalized).select(
        "order_id",
        "order_status",
        F.col("material_component_batch").alias("allocated_lot"),
        normalize_text("material_component_batch").alias("lot_key"),
    )
    expiring_stock = expiring_holdings(inventory, as_of, policy)
    lot_variants = (
        expiring_stock.select("batch_lot")
        .distinct()
        .withColumn("lot_key", normalize_text("batch_lot"))
    )
    missed_lines = (
        lookup_join(
            order_lines, lot_variants.filter("lot_key <> ''"), "lot_key", "inner"
        )
        .withColumn("lot_misspelt", F.col("allocated_lot") != F.col("batch_lot"))
        .withColumn("status_misspelt", ~is_open("order_status", policy))
        .filter("lot_misspelt OR status_misspelt")
        .drop("lot_key")
    )
    return with_urgency(
        salted_join(missed_lines, expiring_stock, "batch_lot"), instant(as_of), policy
    )


def reconcile_gateway_stock(
    gateway: DataFrame, inventory: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Return lots whose stock in the logistics partner's extract differs from inventory or has available > total."""
    total_qty = whole_number("Quantity Total")
    gateway_stock = (
        gateway.groupBy(F.col("Lot ID (Client)").alias("lot_number"))
        .agg(
            zero_if_null(F.sum(total_qty)).alias("gateway_qty"),
            F.count_if(whole_number("Quantity Available") > total_qty).alias(
                "impossible_rows"
            ),
        )
        .filter(F.col("lot_number").isNotNull())
    )
    return (
        gateway_stock.join(_sum_stock_by_lot(inventory, policy), "lot_number", "left")
        .select(
            "lot_number",
            "gateway_qty",
            zero_if_null("on_hand").cast("double").alias("inventory_qty"),
            (F.col("gateway_qty") - zero_if_null("on_hand"))
            .cast("double")
            .alias("difference"),
            "impossible_rows",
        )
        .filter("difference <> 0 OR impossible_rows > 0")
    )


def _sum_stock_by_lot(inventory: DataFrame, policy: Policy) -> DataFrame:
    return (
        with_quantity(inventory, policy)
        .groupBy("lot_number")
        .agg(zero_if_null(F.sum("quantity")).alias("on_hand"))
    )
