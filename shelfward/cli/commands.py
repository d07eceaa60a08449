"""Subcommand handlers. Each handler's docstring is used as its help text, and it may return an exit status."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfward.cli.parameters import parse_plan_arguments
from shelfward.errors import InputError, LoadError
from shelfward.functions.parsing import ISO_PATTERN
from shelfward.jobs import cycle, daily, load
from shelfward.jobs.follow_up import Outbox, merge_status_updates
from shelfward.jobs.questions import QueryRunner
from shelfward.jobs.register import RiskRegister
from shelfward.operators.history import search
from shelfward.operators.shipments import SHIPMENT_COLUMN_PARSERS
from shelfward.plans.index import get_all_plans
from shelfward.runs import Run, utc_now
from shelfward.sources.catalog import create_database, row_counts
from shelfward.sources.database import Database, DatabaseFindings
from shelfward.sources.findings_table import FindingsTable
from shelfward.sources.publishing import PartitionedTable
from shelfward.sources.reports import ReportFolder
from shelfward.sources.tables import SupplyTables, catalog_table, parquet_table
from shelfward.streaming import alerts, extracts, follow_up, visits
from shelfward.streaming.batches import Feed

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

# Credentials for --jdbc-url come from these environment variables to keep them out of the process list.
LOGIN_VARIABLES = {"user": "SHELFWARD_DB_USER", "password": "SHELFWARD_DB_PASSWORD"}
STREAM_NAMES = (
    "monitor",
    "expiry-alerts",
    "visit-dedup",
    "monthly-demand",
    "status",
    "escalations",
    "shipments",
)


def load_command(spark: SparkSession, options: Options) -> int:
    """Load a folder of CSV extracts, one table per file, and list the tables with their row counts."""
    create_database(spark, options.database)
    exit_status = _load_folder(spark, options, options.database)
    _print_counts(
        {
            table.table_name: table.row_count
            for table in row_counts(spark, options.database).collect()
        }
    )
    return exit_status


def load_into_database_command(spark: SparkSession, options: Options) -> int:
    """Load a folder of CSV extracts straight into a relational database, and list all of its tables."""
    database = _get_jdbc_database(spark, options)
    exit_status = _load_folder(spark, options, database)
    _print_counts(database.row_counts())
    return exit_status


def setup_command(spark: SparkSession, options: Options) -> None:
    """Create the findings table unless it exists, import a history if one is given, and verify it."""
    findings = _get_findings_table(spark, options)
    if options.history:
        log.info(
            "imported %d findings", findings.insert(spark.read.parquet(options.history))
        )
    findings.describe().show(len(findings.read().columns), truncate=False)


def run_command(spark: SparkSession, options: Options) -> None:
    """Run one monitoring cycle. Rerunning with the same --as-of resumes that run, or skips it if complete."""
    tables = _tables(spark, options)
    reports = ReportFolder(spark, options.reports)
    result = cycle.run_cycle(
        tables,
        _get_findings_table(spark, options),
        reports,
        _build_run(options),
        options.policy,
    )
    print(reports.location(result.run))


def run_from_csv_command(spark: SparkSession, options: Options) -> None:
    """Load a folder of CSV extracts, run the cycle, store the findings and write a report."""
    findings = _get_findings_table(spark, options)
    reports = ReportFolder(spark, options.reports)
    result = cycle.run_from_extracts(
        options.folder,
        options.database,
        findings,
        reports,
        _build_run(options),
        options.policy,
        _table_names(options),
    )
    print(reports.location(result.run))


def run_in_database_command(spark: SparkSession, options: Options) -> None:
    """Run the cycle on the tables of a relational database, append the findings there, and write the report."""
    database = _get_jdbc_database(spark, options)
    reports = ReportFolder(spark, options.reports)
    result = cycle.run_in_database(
        DatabaseFindings(
            database, options.findings_table, enforce_widths=not options.allow_long_text
        ),
        reports,
        _build_run(options),
        options.policy,
        _apply_date_patterns(
            SupplyTables.read(database.read, _table_names(options)), options
        ),
        options.quarantine and PartitionedTable(spark, options.quarantine),
    )
    print(reports.location(result.run))


def copy_to_database_command(spark: SparkSession, options: Options) -> None:
    """Copy catalog tables into a relational database, under the same names."""
    database = _get_jdbc_database(spark, options)
    write_table = database.append if options.mode == "append" else database.replace
    for name in options.tables:
        if options.mode == "fail" and database.has_table(name):
            raise LoadError(f"the database has a table {name} already")
        log.info(
            "copied %d rows of %s",
            write_table(catalog_table(spark, options.database, name), name),
            name,
        )


def daily_command(spark: SparkSession, options: Options) -> int:
    """Run the cycle at --start and then daily. Rerunning with the same --start resumes the schedule."""
    if options.no_wait and options.last_day is None:
        raise InputError("--no-wait needs a --last-day")
    runs = daily.daily_runs(
        options.start or utc_now(),
        options.last_day or date.max,
        options.hour,
        options.minute,
    )
    failed_runs = daily.run_all(
        runs if options.no_wait else daily.yield_when_due(runs),
        lambda: _tables(spark, options),
        _get_findings_table(spark, options),
        ReportFolder(spark, options.reports),
        options.policy,
    )
    return 1 if failed_runs else 0


def stream_command(spark: SparkSession, options: Options) -> None:
    """Process the files that have arrived in a folder; with --every, keep watching it."""
    feed = Feed(
        spark, options.incoming, options.output, options.files_per_batch, options.every
    )
    read_table = _table_reader(spark, options)
    policy = options.policy
    clock = utc_now if options.as_of is None else lambda: options.as_of
    match options.job:
        case "monitor":
            sinks = _get_findings_table(spark, options), ReportFolder(
                spark, f"{options.output}/reports"
            )
            query = alerts.start_monitor(feed, read_table, *sinks, policy, clock)
        case "expiry-alerts":
            query = alerts.start_expiry_alerts(feed, read_table, policy, clock)
        case "visit-dedup":
            query = visits.start_visit_dedup(feed)
        case "monthly-demand":
            query = visits.start_monthly_demand(feed, policy)
        case "status":
            query = follow_up.start_finding_status(feed)
        case "escalations":
            query = follow_up.start_escalations(
                feed, _get_findings_table(spark, options).read, clock=clock
            )
        case _:
            query = extracts.start_extract_ingest(feed, SHIPMENT_COLUMN_PARSERS)
    query.awaitTermination()


def search_command(spark: SparkSession, options: Options) -> None:
    """Search the stored findings. Only the runs in the time range are read."""
    filters = {
        name: getattr(options, name)
        for name in ("alert_type", "severities", "trial", "acknowledged")
    }
    _save_or_show(
        search(
            _get_findings_table(spark, options).read(options.since, options.until),
            **filters,
        ),
        options,
    )


def merge_status_command(spark: SparkSession, options: Options) -> None:
    """Merge a Parquet table of email and acknowledgement updates into the findings."""
    updated_count = merge_status_updates(
        _get_findings_table(spark, options), spark.read.parquet(options.updates)
    )
    log.info("%d findings changed", updated_count)


def outbox_command(spark: SparkSession, options: Options) -> None:
    """Write a message per trial for the last run's unsent findings, and mark them as sent."""
    messages = Outbox(spark, options.folder).send_latest_run(
        _get_findings_table(spark, options)
    )
    log.info("the outbox holds %d messages for the last run", messages.count())


def register_command(spark: SparkSession, options: Options) -> None:
    """Merge unprocessed runs into the risk register."""
    changed = RiskRegister(spark, options.folder).merge(
        _get_findings_table(spark, options).read(since=options.since)
    )
    log.info("the register %s", "was updated" if changed else "is up to date")


def rebuild_reports_command(spark: SparkSession, options: Options) -> None:
    """Regenerate the report for every stored run."""
    rebuilt_reports = ReportFolder(spark, options.reports).rebuild(
        _get_findings_table(spark, options).read()
    )
    log.info("rebuilt %d reports", rebuilt_reports.count())


def ask_command(spark: SparkSession, options: Options) -> None:
    """Run a read-only SQL query over the loaded tables."""
    _save_or_show(QueryRunner(spark, options.database).ask(options.sql), options)


def query_command(spark: SparkSession, options: Options) -> None:
    """Run one of the predefined plans over a folder of Parquet tables."""
    plan = get_all_plans()[options.name]
    _save_or_show(
        plan(spark, options.data, **parse_plan_arguments(plan, options.parameters)),
        options,
    )


def _load_folder(
    spark: SparkSession, options: Options, database: str | Database
) -> int:
    rules = load.LoadRules(options.mode, not options.as_text, options.skip_faulty)
    summary = load.summarize_loads(
        load.manifest(spark, load.load_folder(spark, options.folder, database, rules))
    )
    summary.show(truncate=False)
    return summary.first().exit_status


def _print_counts(counts: Mapping[str, int]) -> None:
    for table, row_count in counts.items():
        print(f"{table}\t{row_count}")


def _build_run(options: Options) -> Run:
    return Run(options.as_of or utc_now())


def _table_names(options: Options) -> dict[str, str]:
    return {table: getattr(options, f"{table}_table") for table in SupplyTables._fields}


def _table_reader(spark: SparkSession, options: Options) -> Callable[[str], DataFrame]:
    table_names = _table_names(options)
    if options.data:
        return lambda table: parquet_table(spark, options.data, table_names[table])
    return lambda table: catalog_table(spark, options.database, table_names[table])


def _tables(spark: SparkSession, options: Options) -> SupplyTables:
    return _apply_date_patterns(
        SupplyTables.read(_table_reader(spark, options)), options
    )


def _apply_date_patterns(tables: SupplyTables, options: Options) -> SupplyTables:
    defaults = [options.date_format, ISO_PATTERN] if options.date_format else []
    return tables.with_date_patterns(
        options.expiry_pattern or defaults, options.visit_pattern or defaults
    )


def _get_findings_table(spark: SparkSession, options: Options) -> FindingsTable:
    create_database(spark, options.database)
    enforce_widths = not options.allow_long_text
    findings = FindingsTable(
        spark, options.database, options.findings_table, enforce_widths=enforce_widths
    )
    if findings.create():
        log.info("created the table %s", findings.name)
    return findings


def _get_jdbc_database(spark: SparkSession, options: Options) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    partition_exprs = dict(setting.partition("=")[::2] for setting in options.split_by)
    return Database(
        spark, options.jdbc_url, credentials, options.connections, partition_exprs
    )


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)
