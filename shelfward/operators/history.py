"""Queries over the findings of past runs.

Every run writes new findings for an ongoing risk. These operators first aggregate the history to one
row per run and risk or trial, so window partition size is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfward.functions.clock import instant
from shelfward.functions.grading import severity_from_rank, severity_rank
from shelfward.functions.json_text import parse_json_object, string_field
from shelfward.functions.parsing import prevent_pushdown
from shelfward.operators.alerts import RISK_KEY_COLUMNS
from shelfward.policy import CRITICAL, EXPIRY_ALERT, SEVERITIES
from shelfward.scale.joins import lookup_join
from shelfward.scale.ordering import with_running_aggregate
from shelfward.scale.scratch import materialize, stored


def search(
    findings: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    alert_type: str | None = None,
    severities: Collection[str] | None = None,
    trial: str | None = None,
    acknowledged: bool | None = None,
) -> DataFrame:
    """Return findings that match all given filters. ``since`` is inclusive and ``until`` is exclusive."""
    if since is not None:
        findings = findings.filter(F.col("run_timestamp") >= instant(since))
    if until is not None:
        findings = findings.filter(F.col("run_timestamp") < instant(until))
    if severities is not None:
        findings = findings.filter(F.col("severity").isin(list(severities)))
    for column, value in {
        "alert_type": alert_type,
        "trial_alias": trial,
        "acknowledged": acknowledged,
    }.items():
        if value is not None:
            findings = findings.filter(F.col(column) == value)
    return findings


def last_run(findings: DataFrame) -> DataFrame:
    """Return the findings from the latest run."""
    latest_timestamp = findings.select(F.max("run_timestamp")).scalar()
    return findings.filter(F.col("run_timestamp") == latest_timestamp)


def assign_run_numbers(findings: DataFrame) -> DataFrame:
    """Return each distinct ``run_timestamp`` with a chronological ``run_number`` starting at 1."""
    runs = findings.select("run_timestamp").distinct()
    return stored(
        with_running_aggregate(
            runs, "run_number", F.sum, F.lit(1), order=["run_timestamp"]
        )
    )


def compute_run_trend(findings: DataFrame) -> DataFrame:
    """Compute zero-filled finding counts per trial and run, and the change from the previous run."""
    counts = materialize(
        findings.groupBy("trial_alias", "run_timestamp").agg(
            F.count("*").alias("findings"), F.count_if(_is_critical()).alias("critical")
        )
    )
    runs = assign_run_numbers(counts)
    run_numbers = F.explode(F.sequence(F.lit(1), F.lit(runs.count())))
    trial_runs = lookup_join(
        counts.select("trial_alias").distinct().withColumn("run_number", run_numbers),
        runs,
        "run_number",
    )
    previous_count = F.lag("findings").over(
        Window.partitionBy("trial_alias").orderBy("run_number")
    )
    return (
        lookup_join(
            trial_runs, counts, ["trial_alias", "run_timestamp"], nulls_match=True
        )
        .fillna(0, ["findings", "critical"])
        .withColumn("findings_change", F.col("findings") - previous_count)
        .drop("run_number")
    )


def aggregate_findings_by_order(findings: DataFrame) -> DataFrame:
    """Summarize how often and how long each order was flagged, using the JSON details of expiry findings.

    The same details repeat across runs, so rows are grouped first to avoid reparsing the JSON.
    Each group collects at most one timestamp per run, regardless of its finding count.
    """
    flagged = (
        findings.filter(F.col("alert_type") == EXPIRY_ALERT)
        .groupBy("details", "batch_lot")
        .agg(
            F.count("*").alias("findings"),
            F.collect_set("run_timestamp").alias("run_times"),
            F.max(F.struct("run_timestamp", "id")).alias("latest"),
        )
        .withColumn("parsed", prevent_pushdown(parse_json_object("details")))
        .withColumns(
            {key: string_field("parsed", key) for key in ("order_id", "order_status")}
        )
        .filter(F.col("order_id").isNotNull())
        .select("*", F.posexplode("run_times").alias("place", "run_time"))
    )
    return flagged.groupBy("order_id").agg(
        F.sum(F.when(F.col("place") == 0, F.col("findings"))).alias("findings"),
        F.count_distinct("batch_lot").alias("lots"),
        F.count_distinct("run_time").alias("runs"),
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
        F.max(F.struct("latest", "order_status"))["order_status"].alias("last_status"),
    )


def diff_alerts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Classify how each risk changed between two sets of alerts, comparing its highest severity in each."""

    def select_severity_rank(alerts: DataFrame, rank_column: str) -> DataFrame:
        valid_alerts = alerts.filter(F.col("severity").isin(*SEVERITIES))
        return valid_alerts.select(
            *RISK_KEY_COLUMNS, severity_rank("severity").alias(rank_column)
        )

    previous_rank = F.col("before")
    current_rank = F.col("now")
    change_type = (
        F.when(previous_rank.isNull(), "new")
        .when(current_rank.isNull(), "gone")
        .when(current_rank < previous_rank, "worse")
        .when(current_rank > previous_rank, "better")
        .otherwise("same")
    )
    return (
        select_severity_rank(previous, "before")
        .unionByName(select_severity_rank(current, "now"), allowMissingColumns=True)
        .groupBy(*RISK_KEY_COLUMNS)
        .agg(F.min("before").alias("before"), F.min("now").alias("now"))
        .select(
            *RISK_KEY_COLUMNS,
            severity_from_rank(previous_rank).alias("severity_before"),
            severity_from_rank(current_rank).alias("severity_now"),
            change_type.alias("movement"),
        )
    )


def find_risk_episodes(findings: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive runs that report a risk (gaps and islands).

    A day without a run does not end an episode.
    """
    runs = assign_run_numbers(findings)
    occurrences = findings.groupBy(*RISK_KEY_COLUMNS, "run_timestamp").agg(
        F.bool_or(_is_critical()).alias("critical")
    )
    runs_missed = F.col("run_number") - F.row_number().over(
        Window.partitionBy(*RISK_KEY_COLUMNS).orderBy("run_number")
    )
    return (
        lookup_join(occurrences, runs, "run_timestamp", "inner")
        .withColumn("runs_missed", runs_missed)
        .groupBy(*RISK_KEY_COLUMNS, "runs_missed")
        .agg(
            F.min("run_timestamp").alias("first_run"),
            F.max("run_timestamp").alias("last_run"),
            F.count("*").alias("runs"),
            F.min(F.when(F.col("critical"), F.col("run_timestamp"))).alias(
                "first_critical"
            ),
            (F.max("run_number") == runs.count()).alias("ongoing"),
        )
        .drop("runs_missed")
    )


def build_register_entries(
    findings: DataFrame, register: DataFrame | None = None
) -> DataFrame:
    """Aggregate findings to one row per risk, optionally merging with a ``register`` built from other runs."""
    occurrences = (
        findings.groupBy(*RISK_KEY_COLUMNS, F.col("run_timestamp").alias("last_seen"))
        .agg(
            F.max("id").alias("finding_id"),
            F.max_by("severity", "id").alias("severity"),
        )
        .withColumns({"first_seen": F.col("last_seen"), "runs_seen": F.lit(1)})
    )
    if register is not None:
        occurrences = occurrences.unionByName(register.select(*occurrences.columns))
    latest = F.max(F.struct("last_seen", "finding_id", "severity"))
    return occurrences.groupBy(*RISK_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        F.sum("runs_seen").alias("runs_seen"),
        latest["severity"].alias("severity"),
        latest["finding_id"].alias("finding_id"),
    )


def _is_critical() -> Column:
    return F.col("severity") == CRITICAL
