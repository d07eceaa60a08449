"""Shortfall detector: predict stockouts from recent patient visit rates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import date_after_weeks, utc_date_literal, instant
from shelfward.functions.demand import (
    lookback_start,
    rate_or_default,
    safe_ratio,
    weekly_consumption,
    weeks_of_cover,
)
from shelfward.functions.grading import shortfall_recommendation, shortfall_severity
from shelfward.functions.parsing import (
    is_on_or_after,
    iso_date,
    plain_decimal,
    parse_column,
    require_parseable,
)
from shelfward.policy import SHORTFALL_PREDICTION, STRICT, Policy
from shelfward.scale.joins import lookup_join
from shelfward.schemas import select_required_columns

# A stock position is the inventory of one material for one trial at one warehouse.
POSITION_KEYS = ("trial_alias", "location", "material")
POSITION_COLUMN_MAPPING = {"warehouse_name": "location", "description": "material"}


def filter_recent_visits(
    visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return visits since the lookback start, including future bookings, with ``visit_date`` cast to a date."""
    is_recent = is_on_or_after(
        "visit_date", lookback_start(utc_date_literal(as_of), policy)
    )
    if policy.strict:
        require_parseable(visits, "visit_date", iso_date)
    return visits.filter(is_recent).withColumn(
        "visit_date", F.col("visit_date").try_cast("date")
    )


def count_active_months() -> Column:
    """Return an aggregate expression counting calendar months with a visit. Partial months count in full."""
    return F.count_distinct(F.trunc("visit_date", "month"))


def compute_consumption_rates(
    visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Compute patient count, visit count and weekly package consumption for each trial with recent visits."""
    visits = select_required_columns(
        visits, "visits", "trial_alias", "patient", "visit_date"
    )
    return _aggregate_rates(
        filter_recent_visits(visits, as_of, policy), F.count("*"), policy
    )


def aggregate_visits(visits: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Pre-aggregate daily ``visits`` per trial and each patient's latest visit date, for rates over any lookback."""
    visit_date = parse_column("visit_date", iso_date, policy.strict).alias("visit_date")
    valid_visits = visits.select("trial_alias", "patient", visit_date).filter(
        "visit_date IS NOT NULL"
    )
    trial_and_patient_rows_sql = "inline(array(struct(string(NULL) AS patient, 1L AS visits), struct(patient, 0L AS visits)))"
    return merge_visit_aggregates(
        valid_visits.selectExpr("trial_alias", "visit_date", trial_and_patient_rows_sql)
    )


def merge_visit_aggregates(visit_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates produced by ``aggregate_visits``."""
    date_key = F.when(F.col("patient").isNull(), F.col("visit_date")).alias("own_day")
    agg_exprs = F.max("visit_date").alias("visit_date"), F.sum("visits").alias("visits")
    return (
        visit_aggregates.groupBy("trial_alias", "patient", date_key)
        .agg(*agg_exprs)
        .drop("own_day")
    )


def compute_rates_from_aggregates(
    visit_aggregates: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Compute the same rates as ``compute_consumption_rates`` from merged or unmerged ``aggregate_visits`` output."""
    recent_visits = visit_aggregates.filter(
        F.col("visit_date") >= lookback_start(utc_date_literal(as_of), policy)
    )
    return _aggregate_rates(recent_visits, F.sum("visits"), policy)


def compute_net_stock(inventory: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Compute the exact ``total_stock`` per position, including expired, reserved and negative quantities."""
    return (
        select_required_columns(
            inventory,
            "inventory",
            "trial_alias",
            *POSITION_COLUMN_MAPPING,
            "actual_qty",
        )
        .withColumnsRenamed(POSITION_COLUMN_MAPPING)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum(parse_column("actual_qty", plain_decimal, policy.strict)).alias(
                "total_stock"
            )
        )
    )


def get_stock_on_hand(inventory: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Return positions with positive stock. Out-of-stock positions raise no alert; see ``find_current_stockouts``."""
    return compute_net_stock(inventory, policy).filter(F.col("total_stock") > 0)


def with_trial_demand(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add trial-level demand to each position with a null-safe left join on ``trial_alias``."""
    return lookup_join(positions, rates, "trial_alias", nulls_match=True)


def with_weeks_of_cover(positions: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Add ``weeks_of_cover``, using the default rate where ``packages_per_week`` is null."""
    rate = rate_or_default("packages_per_week", policy)
    return positions.withColumns(
        {
            "default_rate": F.col("packages_per_week").isNull(),
            "packages_per_week": rate,
            "weeks_of_cover": weeks_of_cover("total_stock", rate),
        }
    )


def compute_stock_cover(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return each in-stock position with its trial's demand and its weeks of cover."""
    rates = compute_consumption_rates(visits, as_of, policy)
    return with_weeks_of_cover(
        with_trial_demand(get_stock_on_hand(inventory, policy), rates), policy
    )


def find_shortfalls(stock_cover: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Filter to positions with ``weeks_of_cover`` below the shortfall horizon and add ``severity``."""
    shortfalls = stock_cover.filter(
        F.col("weeks_of_cover") < policy.shortfall_horizon_weeks
    )
    return shortfalls.withColumn(
        "severity", shortfall_severity("weeks_of_cover", policy)
    )


def shortfall_alert_columns(
    run_timestamp: Column, policy: Policy = STRICT
) -> list[Column | str]:
    """Return the shortfall alert columns to select from the output of ``find_shortfalls``."""
    action = shortfall_recommendation(
        "severity", "trial_alias", "location", "weeks_of_cover", policy
    )
    return [
        F.lit(SHORTFALL_PREDICTION).alias("alert_type"),
        "severity",
        "trial_alias",
        "location",
        F.col("material").alias("material_description"),
        F.col("total_stock").cast("double").alias("current_quantity"),
        F.col("packages_per_week").alias("weekly_consumption_rate"),
        F.col("weeks_of_cover").alias("weeks_until_stockout"),
        date_after_weeks(run_timestamp, "weeks_of_cover").alias(
            "projected_shortage_date"
        ),
        "total_patients",
        "visits_per_month",
        action.alias("recommended_action"),
    ]


def predict_shortfalls_from_stock(
    stock: DataFrame, rates: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Build shortfall alerts from the outputs of ``get_stock_on_hand`` and ``compute_consumption_rates``."""
    shortfalls = find_shortfalls(
        with_weeks_of_cover(with_trial_demand(stock, rates), policy), policy
    )
    return shortfalls.select(*shortfall_alert_columns(instant(as_of), policy))


def shortfall_predictions(
    inventory: DataFrame, visits: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return one alert, with severity, per position projected to run out within the horizon."""
    rates = compute_consumption_rates(visits, as_of, policy)
    return predict_shortfalls_from_stock(
        get_stock_on_hand(inventory, policy), rates, as_of, policy
    )


def _aggregate_rates(
    recent_visits: DataFrame, total_visits: Column, policy: Policy
) -> DataFrame:
    return (
        recent_visits.groupBy("trial_alias")
        .agg(
            F.count_distinct("patient").alias("total_patients"),
            total_visits.alias("total_visits"),
            count_active_months().alias("active_months"),
        )
        .withColumn("visits_per_month", safe_ratio("total_visits", "active_months"))
        .withColumn("packages_per_week", weekly_consumption("visits_per_month", policy))
    )
