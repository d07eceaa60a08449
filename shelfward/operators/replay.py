"""Replay multiple daily runs against one snapshot in a single pass over the tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import instant, utc_date
from shelfward.functions.demand import lookback_start, safe_ratio, weekly_consumption
from shelfward.operators import expiry, shortfall
from shelfward.policy import STRICT, Policy
from shelfward.runs import in_utc
from shelfward.schemas import select_required_columns
from shelfward.sources.tables import SupplyTables

REPLAY_COLUMNS = (
    "run_timestamp",
    "alert_type",
    "severity",
    "trial_alias",
    "location",
    "batch_lot",
    "material_description",
    "order_id",
    "days_until_expiry",
    "current_quantity",
    "weeks_until_stockout",
    "projected_shortage_date",
)


def replay_daily_runs(
    tables: SupplyTables,
    first_run: datetime,
    days: int,
    policy: Policy = STRICT,
    later_visits: bool = True,
) -> DataFrame:
    """Return alerts for ``days`` daily runs starting at ``first_run``, holding stock, orders and visits constant.

    Each join runs once; rows are exploded by run date only after the last shuffle.
    To backtest without look-ahead bias, disable ``later_visits`` so each run excludes visits after its date.
    """
    if days < 1:
        raise ValueError("a replay covers at least one day")
    run_timestamps = [
        in_utc(first_run) + timedelta(days=offset) for offset in range(days)
    ]
    exploded_runs = F.explode(F.array(*map(instant, run_timestamps)))
    expiry_alerts = _replay_expiry(tables, exploded_runs, run_timestamps[-1], policy)
    shortfall_alerts = _replay_shortfalls(
        tables, exploded_runs, run_timestamps[0], policy, later_visits
    )
    return expiry_alerts.unionByName(shortfall_alerts, allowMissingColumns=True).select(
        *REPLAY_COLUMNS
    )


def _replay_expiry(
    tables: SupplyTables, exploded_runs: Column, last_run: datetime, policy: Policy
) -> DataFrame:
    expiring_stock = expiry.expiring_holdings(tables.inventory, last_run, policy)
    lots = expiry.allocated_lots(tables.allocations, expiring_stock, policy)
    return (
        expiry.with_urgency(
            lots.withColumn("run_timestamp", exploded_runs),
            F.col("run_timestamp"),
            policy,
        )
        .filter(F.col("days_until_expiry") <= policy.expiry_horizon_days)
        .select("run_timestamp", *expiry.expiry_alert_columns(policy))
    )


def _replay_shortfalls(
    tables: SupplyTables,
    exploded_runs: Column,
    first_run: datetime,
    policy: Policy,
    later_visits: bool,
) -> DataFrame:
    visits = select_required_columns(
        tables.visits, "visits", "trial_alias", "visit_date"
    )
    visit_date = F.col("visit_date")
    run_date = utc_date("run_timestamp")
    rates_by_run = (
        shortfall.filter_recent_visits(visits, first_run, policy)
        .groupBy("trial_alias", "visit_date")
        .count()
        .withColumn("run_timestamp", exploded_runs)
        .filter(
            (visit_date >= lookback_start(run_date, policy))
            & ((visit_date <= run_date) | later_visits)
        )
        .groupBy("trial_alias", "run_timestamp")
        .agg(
            safe_ratio(F.sum("count"), shortfall.count_active_months()).alias(
                "visits_per_month"
            )
        )
        .groupBy("trial_alias")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("run_timestamp", "visits_per_month"))
            ).alias("rates")
        )
    )
    positions = (
        shortfall.with_trial_demand(
            shortfall.get_stock_on_hand(tables.inventory, policy), rates_by_run
        )
        .withColumn("run_timestamp", exploded_runs)
        .withColumn("visits_per_month", F.try_element_at("rates", "run_timestamp"))
        .withColumn("packages_per_week", weekly_consumption("visits_per_month", policy))
        .withColumn("total_patients", F.lit(None).cast("bigint"))
    )
    shortfalls = shortfall.find_shortfalls(
        shortfall.with_weeks_of_cover(positions, policy), policy
    )
    return shortfalls.select(
        "run_timestamp",
        *shortfall.shortfall_alert_columns(F.col("run_timestamp"), policy),
    )
