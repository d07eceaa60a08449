"""Findings history plans: search, trend analysis and follow-up actions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.clock import file_timestamp, iso_timestamp, run_id
from shelfward.jobs.follow_up import Outbox, merge_status_updates
from shelfward.jobs.register import RiskRegister
from shelfward.operators import follow_up, history
from shelfward.operators.alerts import alert_counts
from shelfward.operators.report import SUMMARY_FIELDS
from shelfward.plans.defaults import EXPORT_TIME, findings_table, resolve_output_dir
from shelfward.policy import CRITICAL, EXPIRY_ALERT, HIGH, LENIENT
from shelfward.scale.scratch import stored
from shelfward.sources.reports import ReportFolder
from shelfward.sources.tables import SupplyTables, parquet_table


def findings_lookup(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = datetime(2025, 10, 20, tzinfo=UTC),
    until: datetime | None = datetime(2025, 11, 10, tzinfo=UTC),
    alert_type: str | None = EXPIRY_ALERT,
    severities: tuple[str, ...] | None = (CRITICAL, HIGH),
    trial: str | None = "ST-1000000-KVA",
    acknowledged: bool | None = False,
) -> DataFrame:
    """Search the history by run time, type, severity, trial and acknowledgement; ``None`` disables a filter."""
    matches = history.search(
        _load_history(spark, data_dir),
        since,
        until,
        alert_type,
        severities,
        trial,
        acknowledged,
    )
    return matches.select(
        "id",
        "run_timestamp",
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "batch_lot",
        "expiry_date",
        "days_until_expiry",
        "current_quantity",
        "recommended_action",
    )


def history_report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the JSON report for every past run and return one summary row per report."""
    reports = ReportFolder(spark, f"{resolve_output_dir(spark, output)}/reports")
    return reports.rebuild(_load_history(spark, data_dir)).select(
        "run_timestamp",
        run_id("run_timestamp").alias("run_id"),
        file_timestamp("run_timestamp").alias("file_stamp"),
        iso_timestamp("run_timestamp").alias("run_time_text"),
        *SUMMARY_FIELDS,
    )


def findings_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per trial and run, with the change from the previous run."""
    return history.compute_run_trend(_load_history(spark, data_dir))


def findings_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expiry findings by order to show how long each order has been flagged."""
    return history.aggregate_findings_by_order(_load_history(spark, data_dir))


def alert_changes_since_last_run(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Diff current alerts against the latest stored run, labeling each risk new, worse, better, same or gone."""
    current_alerts = alert_counts(
        SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT
    )
    return history.diff_alerts(
        history.last_run(_load_history(spark, data_dir)), current_alerts
    )


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group findings that recur in consecutive runs into episodes with a first and last run."""
    return history.find_risk_episodes(_load_history(spark, data_dir))


def risk_register_upsert(
    spark: SparkSession,
    data_dir: str,
    first_merged_day: datetime = datetime(2025, 11, 11, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Build a risk register from runs before ``first_merged_day``, then upsert that day and the remaining runs.

    The final batch is merged twice to exercise idempotency.
    """
    findings = _load_history(spark, data_dir)
    register = RiskRegister(spark, f"{resolve_output_dir(spark, output)}/register")
    next_day = first_merged_day + timedelta(days=1)
    for since, until in [
        (None, first_merged_day),
        (first_merged_day, next_day),
        *2 * [(next_day, None)],
    ]:
        register.merge(history.search(findings, since, until))
    return register.read()


def finding_status_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge email and acknowledgement updates into the stored findings and return their status."""
    with findings_table(spark, output, _load_history(spark, data_dir)) as findings:
        merge_status_updates(
            findings, parquet_table(spark, data_dir, "finding_updates")
        )
        return stored(
            findings.read().select(
                "id", "email_sent", "acknowledged", "acknowledged_by", "acknowledged_at"
            )
        )


def acknowledgement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acknowledgement counts and latency by alert type and severity."""
    updates = parquet_table(spark, data_dir, "finding_updates")
    return follow_up.compute_acknowledgement_latency(
        _load_history(spark, data_dir), updates
    )


def email_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one message per trial for the latest run's unsent findings, mark them as sent, and list the messages."""
    with findings_table(spark, output, _load_history(spark, data_dir)) as findings:
        outbox = Outbox(spark, f"{resolve_output_dir(spark, output)}/outbox")
        return stored(outbox.send_latest_run(findings))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, data_dir, "findings_history")
