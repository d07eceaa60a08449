"""Schedule one run at startup and one per day, resuming where a previous process stopped."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame

from shelfward.jobs.cycle import run_cycle
from shelfward.operators.report import SUMMARY_FIELDS, run_summaries
from shelfward.policy import STRICT, Policy
from shelfward.runs import Run, in_utc, utc_now
from shelfward.schemas import BIGINT, TEXT, TIMESTAMP, struct_of
from shelfward.sources.findings_table import FindingsTable
from shelfward.sources.reports import ReportFolder
from shelfward.sources.tables import SupplyTables, literal_table

log = logging.getLogger(__name__)


def daily_runs(
    start: datetime, last_day: date, hour: int = 8, minute: int = 0
) -> Iterator[Run]:
    """Yield a run at ``start``, then one at ``hour:minute`` UTC each day through ``last_day``."""
    start = in_utc(start)
    yield Run(start)
    base_time = start.replace(hour=hour, minute=minute, second=0, microsecond=0)
    for day_offset in range((last_day - start.date()).days + 1):
        if (scheduled_at := base_time + timedelta(days=day_offset)) > start:
            yield Run(scheduled_at)


def yield_when_due(runs: Iterable[Run]) -> Iterator[Run]:
    """Sleep until each run's scheduled time, then yield it. Overdue runs are yielded immediately."""
    for run in runs:
        time.sleep(max(0.0, (run.at - utc_now()).total_seconds()))
        yield run


def run_all(
    runs: Iterable[Run],
    read_tables: Callable[[], SupplyTables],
    findings: FindingsTable,
    reports: ReportFolder,
    policy: Policy = STRICT,
) -> list[Run]:
    """Execute each run that has no report yet, rereading the tables each time, and return the failed runs.

    A run writes its report last, so the report is the only completion marker needed. If the latest stored
    run was interrupted before writing its report, it is resumed first, even if it is not in ``runs``.
    Failures are logged and do not block later runs; calling this again retries them.
    """
    latest_run = findings.latest_run()
    interrupted_runs = (
        [latest_run] if latest_run and not reports.summary(latest_run) else []
    )
    failed_runs = []
    for run in chain(
        interrupted_runs, (run for run in runs if run not in interrupted_runs)
    ):
        if reports.summary(run):
            log.info("run %s is finished already", run.run_id)
            continue
        try:
            run_cycle(read_tables(), findings, reports, run, policy)
        except Exception:
            log.exception("run %s failed", run.run_id)
            failed_runs.append(run)
    return failed_runs


def summarize_runs(
    runs: Iterable[Run], findings: FindingsTable, reports: ReportFolder
) -> DataFrame:
    """Return one row per run with its stored finding counts by severity and its number of complete reports."""
    reported_runs = reports.runs()
    expected_runs_df = literal_table(
        findings.spark,
        [(run.at.isoformat(), run.run_id, reported_runs.count(run)) for run in runs],
        struct_of(run_timestamp=TIMESTAMP, run_id=TEXT, reports=BIGINT),
    )
    summary_df = expected_runs_df.join(
        run_summaries(findings.read()), "run_timestamp", "left"
    ).fillna(0)
    return summary_df.select("run_timestamp", "run_id", *SUMMARY_FIELDS, "reports")
