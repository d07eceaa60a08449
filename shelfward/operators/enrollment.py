"""Estimate demand from patient enrollment, a leading indicator of visits."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.demand import safe_ratio, weeks_of_cover
from shelfward.functions.parsing import whole_number
from shelfward.operators.shortfall import (
    POSITION_KEYS,
    find_shortfalls,
    get_stock_on_hand,
    with_trial_demand,
)
from shelfward.policy import STRICT, Policy
from shelfward.runs import in_utc


def enrollment_by_month(enrollment_rates: DataFrame) -> DataFrame:
    """Explode the manually maintained lists of twelve counts into one row per site and month.

    A malformed entry does not shift the later months. Duplicate or revised rows are deduplicated by
    taking each month's maximum, never the sum. This happens per site and year, before the explode.
    """
    site_year_keys = ["trial_alias", "country", "site_id", "report_year"]
    entries = [F.get("entries", month) for month in range(12)]
    counts = [
        F.when(entry.rlike(r"\A *[0-9]{1,9} *\z"), entry.try_cast("bigint"))
        for entry in entries
    ]
    return (
        enrollment_rates.filter(F.col("report_year").isNotNull())
        .withColumn("entries", F.split("monthly_counts", ","))
        .groupBy(*site_year_keys)
        .agg(F.array(*map(F.max, counts)).alias("counts"))
        .select(*site_year_keys, F.posexplode("counts").alias("position", "enrolled"))
        .select(
            *site_year_keys, (F.col("position") + 1).alias("month_number"), "enrolled"
        )
        .filter(F.col("enrolled").isNotNull())
    )


def enrollment_shortfall(
    enrollment_rates: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    policy: Policy = STRICT,
    packages_per_patient: float = 20,
) -> DataFrame:
    """Return the stock positions projected to run out within the horizon, based on enrollment in the last full months."""
    as_of = in_utc(as_of)
    recent_months = [
        divmod(12 * as_of.year + as_of.month - 2 - offset, 12)
        for offset in range(policy.lookback_months)
    ]
    is_recent = reduce(
        or_,
        (
            (F.col("report_year") == year) & (F.col("month_number") == month + 1)
            for year, month in recent_months
        ),
    )
    weekly_demand = (
        F.col("recent_enrolled")
        / policy.lookback_months
        * packages_per_patient
        / policy.weeks_per_month
    )
    demand = (
        enrollment_by_month(enrollment_rates)
        .filter(is_recent)
        .groupBy("trial_alias")
        .agg(F.sum("enrolled").alias("recent_enrolled"))
        .withColumn("weekly_demand", weekly_demand)
    )
    stock_cover = with_trial_demand(
        get_stock_on_hand(inventory, policy), demand
    ).withColumn("weeks_of_cover", weeks_of_cover("total_stock", "weekly_demand"))
    return find_shortfalls(stock_cover, policy).select(
        *POSITION_KEYS,
        F.col("total_stock").cast("double"),
        "recent_enrolled",
        "weekly_demand",
        F.col("weeks_of_cover").alias("weeks_until_stockout"),
        "severity",
    )


def detect_enrollment_spikes(
    enrollment_rates: DataFrame, min_enrolled: int = 5, min_ratio: float = 2
) -> DataFrame:
    """Return the months in which a trial enrolled at least ``min_ratio`` times the mean of the previous three months."""
    month_index = F.col("report_year").cast("decimal(20,0)") * 12 + F.col(
        "month_number"
    )
    trailing_window = (
        Window.partitionBy("trial_alias").orderBy(month_index).rangeBetween(-3, -1)
    )
    return (
        enrollment_by_month(enrollment_rates)
        .groupBy("trial_alias", "report_year", "month_number")
        .agg(F.sum("enrolled").alias("enrolled"))
        .withColumn("prior_enrolled", F.sum("enrolled").over(trailing_window))
        .withColumn("ratio", safe_ratio(3 * F.col("enrolled"), "prior_enrolled"))
        .filter((F.col("enrolled") >= min_enrolled) & (F.col("ratio") >= min_ratio))
    )


def plan_attainment(country_enrollment: DataFrame) -> DataFrame:
    """Sum forecast, planned and actual enrollment per trial, parsed from the country extract's string columns."""
    totals = (
        F.sum(whole_number(f"total_enrolled_{name}")).alias(name)
        for name in ("forecast", "planned", "actual")
    )
    return (
        country_enrollment.groupBy("trial_alias")
        .agg(F.count_distinct("country_name").alias("countries"), *totals)
        .withColumn("attainment", safe_ratio("actual", "planned"))
    )
