"""Severity classification and recommended actions."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfward.functions.parsing import as_column
from shelfward.policy import CRITICAL, HIGH, MEDIUM, SEVERITIES, Policy, ActionTemplates

# Placeholder for a null trial or location in a recommended action.
MISSING_NAME = "None"


def is_open(status: Column | str, policy: Policy) -> Column:
    """Check whether an order status is open (not yet shipped). The match is exact and case-sensitive."""
    return as_column(status).isin(*policy.open_statuses)


def expiry_severity(days: Column | str, policy: Policy) -> Column:
    """Classify the severity of a lot within the expiry horizon by its days until expiry."""
    return _classify_severity(
        as_column(days), policy.expiry_critical_days, policy.expiry_high_days
    )


def shortfall_severity(weeks: Column | str, policy: Policy) -> Column:
    """Classify the severity of stock within the shortfall horizon by its unrounded weeks of cover."""
    return _classify_severity(
        as_column(weeks), policy.shortfall_critical_weeks, policy.shortfall_high_weeks
    )


def severity_rank(severity: Column | str) -> Column:
    """Rank a severity from 1 (most severe) to 3 (least severe). Unknown values map to null."""
    return F.nullifzero(
        F.array_position(F.lit(list(SEVERITIES)), as_column(severity))
    ).cast("int")


def severity_from_rank(rank: Column | str) -> Column:
    """Map a rank to its severity. Inverse of ``severity_rank``."""
    return F.get(F.lit(list(SEVERITIES)), as_column(rank) - 1)


def expiry_recommendation(
    severity: Column | str, lot: Column | str, days: Column | str, policy: Policy
) -> Column:
    """Build the recommended action for an expiring lot."""
    return _format_by_severity(severity, policy.expiry_wording, lot=lot, days=days)


def shortfall_recommendation(
    severity: Column | str,
    trial: Column | str,
    location: Column | str,
    weeks: Column | str,
    policy: Policy,
) -> Column:
    """Build the recommended action for a stock shortfall."""
    return _format_by_severity(
        severity,
        policy.shortfall_wording,
        trial=trial,
        location=location,
        weeks=format_one_decimal(weeks),
    )


def format_one_decimal(number: Column | str) -> Column:
    """Format to one decimal place, rounding the exact binary value half-even: 0.25 gives 0.2 and 0.35 gives 0.3."""
    return F.call_function("format_number", as_column(number), F.lit("0.0"))


def _classify_severity(
    value: Column, critical_threshold: float, high_threshold: float
) -> Column:
    return (
        F.when(value < critical_threshold, CRITICAL)
        .when(value < high_threshold, HIGH)
        .otherwise(MEDIUM)
    )


def _format_by_severity(
    severity: Column | str, templates: ActionTemplates, **values: Column | str
) -> Column:
    severity = as_column(severity)
    substitutions = {
        name: F.coalesce(as_column(value).cast("string"), F.lit(MISSING_NAME))
        for name, value in values.items()
    }
    return (
        F.when(
            severity == CRITICAL, _render_template(templates.critical, substitutions)
        )
        .when(severity == HIGH, _render_template(templates.high, substitutions))
        .otherwise(_render_template(templates.medium, substitutions))
    )


def _render_template(template: str, substitutions: dict[str, Column]) -> Column:
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder is not None:
            parts.append(substitutions[placeholder])
    return F.concat(*parts)
