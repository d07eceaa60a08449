"""Stock risks not covered by the expiry and shortfall detectors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.clock import utc_date_literal, days_until, instant
from shelfward.functions.demand import (
    zero_if_null,
    rate_or_default,
    safe_ratio,
    weekly_consumption,
    weeks_of_cover,
)
from shelfward.functions.grading import expiry_severity, shortfall_severity
from shelfward.functions.parsing import (
    is_on_or_after,
    is_on_or_before,
    iso_date,
    plain_decimal,
    parse_column,
)
from shelfward.operators.expiry import horizon_end, open_allocations
from shelfward.operators.shortfall import (
    POSITION_KEYS,
    POSITION_COLUMN_MAPPING,
    count_active_months,
    compute_consumption_rates,
    compute_net_stock,
    filter_recent_visits,
    with_weeks_of_cover,
    with_trial_demand,
)
from shelfward.policy import STRICT, Policy
from shelfward.scale.joins import lookup_join
from shelfward.scale.ordering import with_running_aggregate
from shelfward.scale.scratch import stored

USABLE = "Usable"


def with_quantity(inventory: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Add ``quantity`` by parsing ``actual_qty`` as an exact decimal."""
    return inventory.withColumn(
        "quantity", parse_column("actual_qty", plain_decimal, policy.strict)
    )


def sum_quantity_where(condition: Column) -> Column:
    """Return an aggregate expression summing ``quantity`` over rows matching ``condition``, or 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col("quantity"))))


def compute_expiry_exposure(
    inventory: DataFrame,
    allocations: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
) -> DataFrame:
    """Sum reserved and free expiring stock by trial and urgency band. Stock is counted once, not per order."""
    days_until_expiry = days_until(iso_date("expiration_date"), instant(as_of))
    band = F.when(F.col("days") < 0, "EXPIRED").otherwise(
        expiry_severity("days", policy)
    )
    expiring_lots = (
        with_quantity(
            inventory.filter(
                is_on_or_before("expiration_date", horizon_end(as_of, policy))
            ),
            policy,
        )
        .withColumn("days", days_until_expiry)
        .groupBy(
            "trial_alias", band.alias("band"), F.col("lot_number").alias("batch_lot")
        )
        .agg(F.sum("quantity").alias("quantity"))
    )
    reserved_lots = (
        open_allocations(allocations, policy)
        .select("batch_lot", F.lit(True).alias("reserved"))
        .distinct()
    )
    return (
        lookup_join(expiring_lots, reserved_lots, "batch_lot")
        .groupBy("trial_alias", "band")
        .agg(
            F.count("batch_lot").alias("lots"),
            sum_quantity_where(F.col("reserved")).cast("double").alias("reserved_qty"),
            sum_quantity_where(F.col("reserved").isNull())
            .cast("double")
            .alias("free_qty"),
        )
    )


def find_current_stockouts(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return out-of-stock positions for trials with recent visits, with the material's stock at other warehouses."""
    positions = compute_net_stock(inventory, policy)
    total_stock = F.col("total_stock")
    material_keys = ["trial_alias", "material"]
    other_warehouse_stock = (
        positions.filter(total_stock > 0)
        .groupBy(*material_keys)
        .agg(F.sum(total_stock).alias("elsewhere"))
    )
    rates = compute_consumption_rates(visits, as_of, policy)
    stockouts = lookup_join(
        positions.filter(total_stock <= 0),
        rates,
        "trial_alias",
        "inner",
        nulls_match=True,
    )
    return lookup_join(
        stockouts, other_warehouse_stock, material_keys, nulls_match=True
    ).select(
        *POSITION_KEYS,
        total_stock.cast("double").alias("net_stock"),
        "total_patients",
        "packages_per_week",
        zero_if_null("elsewhere").cast("double").alias("stock_elsewhere"),
    )


def compute_usable_stock_cover(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return positions with a shortfall when only shippable stock is counted.

    ``hidden`` flags shortfalls that are masked when damaged, on-hold, issued and near-expiry stock is included.
    """
    days_until_expiry = F.datediff(iso_date("expiration_date"), utc_date_literal(as_of))
    is_usable = (F.col("package_status") == USABLE) & (
        days_until_expiry >= zero_if_null("dnsa")
    )
    positions = (
        with_quantity(inventory, policy)
        .withColumnsRenamed(POSITION_COLUMN_MAPPING)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum("quantity").alias("total_stock"),
            F.greatest(sum_quantity_where(is_usable), F.lit(0)).alias("usable_stock"),
        )
        .filter(F.col("total_stock") > 0)
    )
    stock_cover = with_weeks_of_cover(
        with_trial_demand(positions, compute_consumption_rates(visits, as_of, policy)),
        policy,
    )
    return stock_cover.select(
        *POSITION_KEYS,
        F.col("total_stock").cast("double"),
        F.col("usable_stock").cast("double"),
        "packages_per_week",
        weeks_of_cover("usable_stock", "packages_per_week").alias("usable_weeks"),
        (F.col("weeks_of_cover") >= policy.shortfall_horizon_weeks).alias("hidden"),
    ).filter(F.col("usable_weeks") < policy.shortfall_horizon_weeks)


def compute_country_stock_cover(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Compute weeks of cover per trial, country and material, using country-level visit rates."""
    demand = (
        filter_recent_visits(visits, as_of, policy)
        .filter(F.col("country").isNotNull())
        .groupBy("trial_alias", "country")
        .agg(
            weekly_consumption(
                safe_ratio(F.count("*"), count_active_months()), policy
            ).alias("packages_per_week")
        )
    )
    cover_weeks = F.col("weeks_of_cover")
    return (
        _with_country_stock(demand, inventory, policy)
        .select(
            "trial_alias",
            "country",
            "material_number",
            F.col("country_stock").cast("double"),
            "packages_per_week",
        )
        .withColumn(
            "weeks_of_cover", weeks_of_cover("country_stock", "packages_per_week")
        )
        .withColumn(
            "severity",
            F.when(
                cover_weeks < policy.shortfall_horizon_weeks,
                shortfall_severity(cover_weeks, policy),
            ),
        )
    )


def find_booked_visits_at_risk(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return booked visits that country stock cannot cover in date order, with the materials each would lack."""
    market_keys = ["trial_alias", "country"]
    upcoming_visits = visits.filter(
        is_on_or_after("visit_date", utc_date_literal(as_of))
    )
    bookings = stored(
        upcoming_visits.select(
            *market_keys, "patient", iso_date("visit_date").alias("visit_date")
        )
        .dropna()
        .distinct()
    )
    ranked_bookings = with_running_aggregate(
        bookings,
        "position",
        F.sum,
        F.lit(1),
        order=["visit_date", "patient"],
        keys=market_keys,
    )
    stock_by_market = (
        _with_country_stock(bookings.select(market_keys).distinct(), inventory, policy)
        .groupBy(market_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("material_number", "country_stock"))
            ).alias("shelf")
        )
    )
    shortages = F.filter(
        "shelf",
        lambda material: material["country_stock"]
        < F.col("position") * policy.packages_per_visit,
    )
    bookings_with_stock = lookup_join(
        ranked_bookings, stock_by_market, market_keys, "inner"
    ).withColumn("short_materials", shortages["material_number"])
    return bookings_with_stock.drop("shelf").filter("size(short_materials) > 0")


def project_expiry_waste(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Project used and wasted stock per expiry date under first-expired, first-out (FEFO) consumption.

    Cumulative waste is the running maximum of the excess of cumulative stock over cumulative demand.
    Two window functions compute it without iterating over dates. Each window has one row per expiry date.
    """
    stock = (
        with_quantity(inventory, policy)
        .groupBy("trial_alias", "material_number", "expiration_date")
        .agg(F.sum("quantity").alias("quantity"))
        .select(
            "trial_alias",
            "material_number",
            iso_date("expiration_date").alias("expiry_date"),
            "quantity",
        )
        .dropna()
        .filter(F.col("quantity") > 0)
    )
    days_until_expiry = F.greatest(
        F.datediff("expiry_date", utc_date_literal(as_of)), F.lit(0)
    )
    expiry_window = Window.partitionBy("trial_alias", "material_number").orderBy(
        "expiry_date"
    )
    wasted_qty = F.col("wasted_so_far") - zero_if_null(
        F.lag("wasted_so_far").over(expiry_window)
    )
    return (
        lookup_join(
            stock, compute_consumption_rates(visits, as_of, policy), "trial_alias"
        )
        .withColumn(
            "demand_by_expiry",
            F.floor(
                days_until_expiry * rate_or_default("packages_per_week", policy) / 7
            ),
        )
        .withColumn(
            "excess", F.sum("quantity").over(expiry_window) - F.col("demand_by_expiry")
        )
        .withColumn(
            "wasted_so_far", F.greatest(F.max("excess").over(expiry_window), F.lit(0))
        )
        .select(
            "trial_alias",
            "material_number",
            "expiry_date",
            F.col("quantity").cast("double"),
            "demand_by_expiry",
            (F.col("quantity") - wasted_qty).cast("double").alias("used"),
            wasted_qty.cast("double").alias("wasted"),
        )
    )


def _with_country_stock(
    markets: DataFrame, inventory: DataFrame, policy: Policy
) -> DataFrame:
    """Expand each trial and country to one row per trial material and add ``country_stock``, floored at 0."""
    stock_keys = ["trial_alias", "country", "material_number"]
    stock = (
        with_quantity(inventory, policy)
        .groupBy(*stock_keys)
        .agg(F.sum("quantity").alias("stock"))
    )
    materials = inventory.select("trial_alias", "material_number").dropna().distinct()
    market_stock = lookup_join(materials, markets, "trial_alias", "inner").join(
        stock, stock_keys, "left"
    )
    return market_stock.withColumn("country_stock", F.greatest("stock", F.lit(0)))
