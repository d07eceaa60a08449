"""Backtesting of the flat-rate demand rule, and a regression forecast that improves on it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import utc_date_literal, instant, utc_date
from shelfward.functions.demand import lookback_start, safe_ratio, weekly_consumption
from shelfward.functions.parsing import iso_date
from shelfward.operators.models import fit_linear
from shelfward.policy import STRICT, Policy
from shelfward.runs import in_utc
from shelfward.scale.scratch import materialize

log = logging.getLogger(__name__)

# Model features are a trial's visit counts in these windows, in days before the forecast origin.
LOOKBACK_WINDOWS = ((0, 14), (14, 28), (28, 56), (56, 112))
# Interval between the historical forecast origins used for training, going back to the first visit.
ORIGIN_SPACING_DAYS = 28


def backtest_demand(
    visits: DataFrame, cutoffs: Sequence[datetime], policy: Policy = STRICT
) -> DataFrame:
    """Compare weekly demand predicted from the visits reported by each cutoff with the actual demand after it.

    Visits are pre-aggregated by day and by the first cutoff at which they had been reported, so only
    those counts are exploded across cutoffs.
    """
    cutoff_literals = [instant(cutoff) for cutoff in sorted(set(map(in_utc, cutoffs)))]
    known_since = F.coalesce(
        *(F.when(F.col("reported_at") <= cutoff, cutoff) for cutoff in cutoff_literals)
    )
    horizon_weeks = policy.shortfall_horizon_weeks
    min_visit_date = lookback_start(utc_date(cutoff_literals[0]), policy).cast("string")
    daily_counts = _count_daily_visits(
        visits.filter(F.col("visit_date") >= min_visit_date),
        known_since.alias("known_since"),
    )

    day = F.col("day")
    check_date = F.col("check_date")
    known_in_lookback = (F.col("known_since") <= F.col("check")) & (
        day >= lookback_start(check_date, policy)
    )
    in_horizon = (day >= check_date) & (F.datediff(day, check_date) < 7 * horizon_weeks)
    visits_per_month = safe_ratio(F.sum("known"), F.count_if(F.col("known") > 0))
    return (
        daily_counts.withColumn("check", F.explode(F.array(*cutoff_literals)))
        .withColumn("check_date", utc_date("check"))
        .filter(known_in_lookback | in_horizon)
        .groupBy("trial_alias", "check_date", F.trunc(day, "month"))
        .agg(
            _sum_visits_where(known_in_lookback).alias("known"),
            _sum_visits_where(in_horizon).alias("followed"),
        )
        .groupBy("trial_alias", "check_date")
        .agg(
            F.sum("known").alias("known_visits"),
            weekly_consumption(visits_per_month, policy).alias("predicted_weekly"),
            (F.sum("followed") * policy.packages_per_visit / horizon_weeks).alias(
                "actual_weekly"
            ),
        )
        .filter(F.col("known_visits") > 0)
        .withColumn("ratio", safe_ratio("actual_weekly", "predicted_weekly"))
    )


def forecast_visits(
    visits: DataFrame, cutoff: datetime, horizon_days: int = 56
) -> DataFrame:
    """Forecast each trial's visit count for the ``horizon_days`` from ``cutoff``, using only earlier visits.

    A single linear model is trained on the full history of all trials, with lagged visit counts as
    features. Unlike a flat rate, it tracks trials that are ramping up or winding down. The result also
    includes the flat ``baseline_visits`` and ``actual_visits`` to date, for comparison. If no visit is
    more than one horizon old, there is no training data: a warning is logged and the forecast falls
    back to the baseline.
    """
    day_number = F.col("day_number")
    days_from_origin = F.col("day_number") - F.col("origin")
    feature_conditions = {
        f"days_{min_lag}_to_{max_lag}": days_from_origin.between(-max_lag, -min_lag - 1)
        for min_lag, max_lag in LOOKBACK_WINDOWS
    }
    features = materialize(
        _count_daily_visits(visits)
        .withColumn("day_number", F.datediff("day", utc_date_literal(cutoff)))
        .withColumn(
            "origin",
            F.explode(F.array_append(_training_origins(day_number, horizon_days), 0)),
        )
        .groupBy("trial_alias", "origin")
        .agg(
            F.bool_or(days_from_origin < 0).alias("started"),
            _sum_visits_where(days_from_origin.between(-horizon_days, -1)).alias(
                "baseline_visits"
            ),
            _sum_visits_where(days_from_origin.between(0, horizon_days - 1)).alias(
                "actual_visits"
            ),
            *(
                _sum_visits_where(condition).alias(name)
                for name, condition in feature_conditions.items()
            ),
        )
        .filter("started")
    )

    # Fit the residual from the baseline, so a model with no signal falls back to the baseline.
    # Variance scales with the count, so weight the examples to keep the largest trial from dominating.
    predicted = baseline = F.col("baseline_visits")
    training_data = features.filter("origin < 0").withColumns(
        {"change": F.col("actual_visits") - baseline, "weight": 1 / (baseline + 5)}
    )
    if training_data.isEmpty():
        log.warning(
            "no visit is over %d days old, so the forecast is the flat rate",
            horizon_days,
        )
    else:
        predicted = baseline + fit_linear(
            training_data, list(feature_conditions), label="change", weight="weight"
        )
    return features.filter("origin = 0").select(
        "trial_alias",
        "baseline_visits",
        "actual_visits",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_visits"),
    )


def _training_origins(day_number: Column, horizon_days: int) -> Column:
    """Return the training origins whose lookback or horizon contains ``day_number``, all in days from the cutoff."""
    max_lookback = max(horizon_days, LOOKBACK_WINDOWS[-1][1])
    latest_origin = (
        day_number
        + max_lookback
        - F.pmod(day_number + max_lookback + horizon_days, F.lit(ORIGIN_SPACING_DAYS))
    )
    candidates = F.sequence(
        latest_origin,
        latest_origin - max_lookback - horizon_days,
        F.lit(-ORIGIN_SPACING_DAYS),
    )
    return F.filter(
        candidates,
        lambda origin: (origin > day_number - horizon_days) & (origin <= -horizon_days),
    )


def _count_daily_visits(visits: DataFrame, *keys: Column) -> DataFrame:
    """Count visits per trial, ``day`` and ``keys``. Unparseable dates yield a null ``day`` that matches no filter."""
    trial_visits = visits.filter(F.col("trial_alias").isNotNull())
    daily_counts = trial_visits.groupBy("trial_alias", "visit_date", *keys).agg(
        F.count("*").alias("visits")
    )
    return daily_counts.withColumn("day", iso_date("visit_date"))


def _sum_visits_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("visits")).otherwise(0))
