"""Stock rebalancing: lot reallocation, warehouse transfers and replenishment orders for any remaining shortfall."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.clock import date_after_weeks, utc_date_literal, instant
from shelfward.functions.demand import zero_if_null
from shelfward.functions.parsing import iso_date
from shelfward.operators.expiry import horizon_end, open_allocations
from shelfward.operators.extension import shipping_lead_times
from shelfward.operators.shortfall import (
    POSITION_KEYS,
    POSITION_COLUMN_MAPPING,
    find_shortfalls,
    compute_stock_cover,
)
from shelfward.operators.stock import USABLE, sum_quantity_where, with_quantity
from shelfward.policy import STRICT, Policy
from shelfward.scale.joins import lookup_join
from shelfward.scale.ordering import with_running_aggregate
from shelfward.scale.scratch import materialize, stored


def find_reallocation_candidates(
    allocations: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Find a substitute lot for each open order line on an expiring lot.

    The substitute is the lot of the same material with enough usable stock and the earliest expiry
    after the horizon. Lines are evaluated independently, so several may get the same substitute.
    """
    lots = materialize(
        with_quantity(inventory.filter(F.col("lot_number").isNotNull()), policy)
        .groupBy(F.col("lot_number").alias("batch_lot"))
        .agg(
            F.min(iso_date("expiration_date")).alias("expiry_date"),
            F.min("material_number").alias("material_number"),
            sum_quantity_where(F.col("package_status") == USABLE).alias("available"),
        )
    )
    is_expiring = F.col("expiry_date") <= horizon_end(as_of, policy)
    order_lines = open_allocations(allocations, policy).filter(
        F.col("order_id").isNotNull()
    )
    expiring_lines = materialize(
        lookup_join(order_lines, lots.filter(is_expiring), "batch_lot", "inner")
        .groupBy("order_id", "batch_lot", "material_number")
        .agg(F.greatest(F.max("allocated_qty"), F.lit(1)).alias("needed"))
    )
    substitutes = _find_best_sufficient_lot(
        expiring_lines.select("material_number", "needed"), lots.filter(~is_expiring)
    )
    return lookup_join(
        expiring_lines, substitutes, ["material_number", "needed"]
    ).select(
        "order_id",
        "batch_lot",
        "needed",
        F.col("best.batch_lot").alias("substitute_lot"),
        F.col("best.expiry_date").alias("substitute_expiry"),
        F.col("best.available").cast("double").alias("substitute_qty"),
    )


def build_transfer_plan(stock_cover: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Plan transfers of surplus stock to cover the shortfalls in ``compute_stock_cover`` through the horizon.

    The largest deficits are filled first, from the largest surpluses. For each trial and material,
    the cumulative sums of deficits and of surpluses define two sets of intervals, and each overlap
    is a transfer. Window partitions contain one row per warehouse.
    """
    has_surplus = F.col("surplus") > 0
    quantity = F.abs("surplus")
    material_window = Window.partitionBy("trial_alias", "material")
    quantity_window = material_window.orderBy(quantity.desc(), "location")
    interval_end = F.when(
        has_surplus, F.sum(F.when(has_surplus, quantity)).over(quantity_window)
    ).otherwise(F.sum(F.when(~has_surplus, quantity)).over(quantity_window))
    reverse_window = material_window.orderBy(F.desc("stretch_end"), "location")
    return (
        stock_cover.dropna(subset=["trial_alias", "location", "material"])
        .withColumn("surplus", _surplus(policy))
        .filter(F.col("surplus") != 0)
        .withColumn("stretch_end", interval_end)
        .select(
            "trial_alias",
            "material",
            F.last(F.when(has_surplus, F.col("location")), ignorenulls=True)
            .over(reverse_window)
            .alias("from_location"),
            F.last(F.when(~has_surplus, F.col("location")), ignorenulls=True)
            .over(reverse_window)
            .alias("to_location"),
            (
                F.col("stretch_end")
                - zero_if_null(F.lead("stretch_end").over(reverse_window))
            ).alias("packages"),
        )
        .filter(
            "from_location IS NOT NULL AND to_location IS NOT NULL AND packages > 0"
        )
        .withColumn("packages", F.col("packages").cast("bigint"))
    )


def compute_replenishment_orders(
    inventory: DataFrame,
    visits: DataFrame,
    timelines: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Compute each shortfall's packages ``to_order``, net of ``build_transfer_plan``, and the days left to order.

    ``days_to_order`` allows for the maximum quoted lead time. If it is negative, an order placed today
    arrives after the stock-out.
    """
    position_keys = list(POSITION_KEYS)
    stock_cover = stored(compute_stock_cover(inventory, visits, as_of, policy))
    transfers = build_transfer_plan(stock_cover, policy).withColumnRenamed(
        "to_location", "location"
    )
    incoming = transfers.groupBy(position_keys).agg(
        F.sum("packages").alias("transferred")
    )
    countries = (
        inventory.withColumnsRenamed(POSITION_COLUMN_MAPPING)
        .groupBy(position_keys)
        .agg(F.min("country").alias("country"))
    )
    max_lead_times = shipping_lead_times(timelines).selectExpr(
        "country_name AS country", "max_days AS lead_days"
    )
    shortfalls = (
        find_shortfalls(stock_cover, policy)
        .join(countries, position_keys)
        .join(incoming, position_keys, "left")
    )
    deficit = -_surplus(policy).cast("bigint")
    stockout_date = date_after_weeks(instant(as_of), "weeks_of_cover")
    return lookup_join(shortfalls, max_lead_times, "country").select(
        *POSITION_KEYS,
        "severity",
        stockout_date.alias("projected_shortage_date"),
        deficit.alias("needed"),
        zero_if_null("transferred").alias("transferred"),
        (deficit - zero_if_null("transferred")).alias("to_order"),
        "country",
        "lead_days",
        (F.datediff(stockout_date, utc_date_literal(as_of)) - F.col("lead_days")).alias(
            "days_to_order"
        ),
    )


def _surplus(policy: Policy) -> Column:
    """Return a position's stock minus its demand over the horizon, in whole packages."""
    return F.floor("total_stock") - F.ceil(
        policy.shortfall_horizon_weeks * F.col("packages_per_week")
    )


def _find_best_sufficient_lot(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Find the earliest-expiring lot with enough stock (``best``) per material and ``needed`` quantity.

    Requests and lots are unioned and sorted by descending quantity, so every sufficient lot sorts at
    or before the request. A running minimum then avoids comparing every request with every lot.
    """
    candidate_lots = lots.filter(F.col("available") >= 1).select(
        "material_number",
        F.floor("available").alias("size"),
        F.struct("expiry_date", "batch_lot", "available").alias("offer"),
    )
    quantities = (
        candidate_lots.unionByName(
            requests.withColumn("size", F.col("needed")), allowMissingColumns=True
        )
        .groupBy("material_number", "size")
        .agg(F.min("offer").alias("offer"), F.max("needed").alias("needed"))
    )
    best_lots = with_running_aggregate(
        quantities,
        "best",
        F.min,
        "offer",
        order=[F.desc("size")],
        keys=["material_number"],
    )
    return best_lots.select("material_number", "needed", "best")
