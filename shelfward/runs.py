"""Identifiers and timestamps for monitoring runs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime

RUN_ID_PREFIX = "WD-"


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


@dataclass(frozen=True)
class Run:
    """A monitoring run. Detection, stored findings and the report all share its timestamp, ``at``.

    Rerunning a job with an equal ``Run`` is a retry. ``label`` distinguishes runs with the same timestamp.
    """

    at: datetime
    label: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch("([a-z][a-z0-9]*)?", self.label):
            raise ValueError(
                f"a run label is a lower-case letter, then letters or digits: {self.label!r}"
            )
        object.__setattr__(self, "at", in_utc(self.at))

    @classmethod
    def from_key(cls, key: str) -> Run:
        """Parse a storage key into a ``Run``."""
        timestamp_str, microseconds, label = re.fullmatch(
            r"(\d+_\d+)(?:_(\d+))?(?:_(\w+))?", key
        ).groups()
        run_time = datetime.strptime(timestamp_str, "%Y%m%d_%H%M%S").replace(
            microsecond=int(microseconds or 0)
        )
        return cls(run_time, label or "")

    @property
    def run_id(self) -> str:
        """The identifier shown in reports, such as ``WD-2025-11-13-080000``."""
        return f"{RUN_ID_PREFIX}{self.at:%Y-%m-%d-%H%M%S}"

    @property
    def key(self) -> str:
        """The run's storage key, such as ``20251113_080000``. Keys sort chronologically."""
        microseconds = f"{self.at:%f}" if self.at.microsecond else ""
        return "_".join(
            part
            for part in (f"{self.at:%Y%m%d_%H%M%S}", microseconds, self.label)
            if part
        )
