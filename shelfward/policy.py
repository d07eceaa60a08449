"""Business rules for the two detectors: thresholds, consumption assumptions and message templates."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

EXPIRY_ALERT = "EXPIRY_ALERT"
SHORTFALL_PREDICTION = "SHORTFALL_PREDICTION"
ALERT_TYPES = (EXPIRY_ALERT, SHORTFALL_PREDICTION)

CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
SEVERITIES = (CRITICAL, HIGH, MEDIUM)


class ActionTemplates(NamedTuple):
    """Recommended action templates for each severity, with ``{placeholders}``."""

    critical: str
    high: str
    medium: str


# These templates match the exact wording that report consumers expect.
EXPIRY_TEMPLATES = ActionTemplates(
    critical="URGENT: Expedite shipment or reallocate batch {lot} immediately - expires in {days} days",
    high="Plan shipment for batch {lot} within 2 weeks - expires in {days} days",
    medium="Monitor batch {lot} - expires in {days} days",
)
SHORTFALL_TEMPLATES = ActionTemplates(
    critical="URGENT: Initiate emergency order for {trial} at {location} - stockout in {weeks} weeks",
    high="Expedite regular order for {trial} at {location} - stockout in {weeks} weeks",
    medium="Plan replenishment for {trial} at {location} - stockout in {weeks} weeks",
)


@dataclass(frozen=True)
class Policy:
    """Risk detection settings. Derive variants with ``dataclasses.replace``.

    With ``strict``, an unparseable quantity or visit date fails the job, since skipping it could hide
    a risk. Otherwise such values are treated as null. Unparseable expiry dates never fail a job.
    """

    open_statuses: tuple[str, ...] = ("Released", "In Progress", "Created")

    expiry_critical_days: int = 30
    expiry_high_days: int = 60
    expiry_horizon_days: int = 90
    expiry_wording: ActionTemplates = EXPIRY_TEMPLATES

    lookback_months: int = 3
    packages_per_visit: int = 2
    weeks_per_month: float = 4.33
    default_weekly_rate: float = 10.0

    shortfall_critical_weeks: float = 2
    shortfall_high_weeks: float = 4
    shortfall_horizon_weeks: float = 8
    shortfall_wording: ActionTemplates = SHORTFALL_TEMPLATES

    strict: bool = True

    def __post_init__(self) -> None:
        if (
            not self.expiry_critical_days
            <= self.expiry_high_days
            <= self.expiry_horizon_days
        ):
            raise ValueError(
                "expiry thresholds must rise from critical to high to the horizon"
            )
        if (
            not self.shortfall_critical_weeks
            <= self.shortfall_high_weeks
            <= self.shortfall_horizon_weeks
        ):
            raise ValueError(
                "shortfall thresholds must rise from critical to high to the horizon"
            )
        if (
            min(self.packages_per_visit, self.weeks_per_month, self.default_weekly_rate)
            <= 0
        ):
            raise ValueError("consumption assumptions must be above zero")


STRICT = Policy()
LENIENT = Policy(strict=False)
