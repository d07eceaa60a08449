"""Expressions that derive consumption rates from visits and weeks of cover from stock.

Calculations use doubles and a fixed operation order, because severities depend on exact comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfward.functions.parsing import as_column
from shelfward.policy import Policy


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def lookback_start(today: Column | str, policy: Policy) -> Column:
    """Return the inclusive start date of the visit lookback window for the consumption rate."""
    return F.add_months(today, -policy.lookback_months)


def weekly_consumption(visits_per_month: Column | str, policy: Policy) -> Column:
    """Convert visits per month to packages consumed per week."""
    return (
        as_column(visits_per_month) * policy.packages_per_visit / policy.weeks_per_month
    )


def rate_or_default(packages_per_week: Column | str, policy: Policy) -> Column:
    """Return the rate, falling back to the policy's conservative default for trials without recent visits."""
    return F.coalesce(packages_per_week, F.lit(float(policy.default_weekly_rate)))


def weeks_of_cover(stock: Column | str, packages_per_week: Column | str) -> Column:
    """Return the number of weeks the stock lasts at the given consumption rate."""
    return safe_ratio(stock, packages_per_week)
