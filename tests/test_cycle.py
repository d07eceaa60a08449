"""Tests for the monitoring cycle: single runs, daily scheduling, CSV input and relational databases."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from shelfward.functions.parsing import is_unparseable
from shelfward.jobs import daily
from shelfward.runs import Run
from tests.support import (
    NOW,
    make_allocation_row,
    holding,
    make_supply_tables,
    table,
    make_visit_row,
)

THREE_RUNS = [Run(NOW + timedelta(days=day)) for day in range(3)]


@pytest.fixture
def tables(spark):
    return make_supply_tables(
        spark,
        [make_allocation_row("007")],
        [holding("007", "2025-12-14", "1")],
        [make_visit_row()],
    )


@pytest.fixture
def export(tables, tmp_path):
    for name, df in tables._asdict().items():
        df.write.parquet(str(tmp_path / "export" / f"{name}.parquet"))
    return str(tmp_path / "export")


@pytest.mark.parametrize(
    ("start_hour", "days"),
    [(6, [13, 14, 15]), (8, [14, 15]), (14, [14, 15])],
    ids=["before", "at", "after"],
)
def test_schedule_runs_at_startup_then_daily(start_hour, days):
    start = NOW.replace(hour=start_hour)
    run_times = [run.at for run in daily.daily_runs(start, date(2025, 11, 15))]
    assert run_times == [start, *(NOW.replace(day=day) for day in days)]


def test_scheduler_waits_only_for_future_runs():
    with patch.object(daily, "utc_now", return_value=NOW + timedelta(hours=23)), patch(
        "time.sleep"
    ) as mock_sleep:
        assert list(daily.yield_when_due(THREE_RUNS[:2])) == THREE_RUNS[:2]
    assert [call.args for call in mock_sleep.call_args_list] == [(0,), (3600,)]
