"""Plan registry used by the CLI to look up plans by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from shelfward.plans import (
    catalog,
    demand,
    detection,
    extension,
    history,
    monitoring,
    orders,
    quality,
    steps,
    stock,
)

PLAN_MODULES = (
    detection,
    monitoring,
    history,
    stock,
    extension,
    demand,
    orders,
    quality,
    catalog,
    steps,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name and in module order."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
