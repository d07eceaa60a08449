"""Parse ``name=value`` command-line settings into plan arguments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from shelfward.errors import InputError
from shelfward.runs import utc_now

_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    datetime: datetime.fromisoformat,
}


def parse_plan_arguments(plan: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Convert the settings to keyword arguments using the plan's type hints.

    List values are comma-separated. Timestamp and filter defaults specific to the sample export are never used:
    ``as_of`` defaults to now, filters default to off, and any other timestamp is required.
    """
    hints = {
        name: hint
        for name, hint in get_type_hints(plan).items()
        if name not in ("spark", "data_dir", "return")
    }
    kwargs = {name: None for name, hint in hints.items() if NoneType in get_args(hint)}
    if "as_of" in hints:
        kwargs["as_of"] = utc_now()
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        try:
            kwargs[name] = _read(raw_value, hints[name])
        except (KeyError, ValueError) as error:
            raise InputError(
                f"cannot use {setting!r}; {plan.__name__} has the parameters {list(hints)}"
            ) from error
    datetime_params = {
        name for name, hint in hints.items() if datetime in (hint, *get_args(hint))
    }
    if missing_params := datetime_params - kwargs.keys():
        raise InputError(f"{plan.__name__} needs a time for {sorted(missing_params)}")
    return kwargs


def _read(raw_value: str, hint: Any) -> Any:
    if get_origin(hint) is UnionType:
        return _read(raw_value, get_args(hint)[0]) if raw_value else None
    if get_origin(hint) in (tuple, Sequence):
        return tuple(_read(part, get_args(hint)[0]) for part in raw_value.split(","))
    return _PARSERS[hint](raw_value)
