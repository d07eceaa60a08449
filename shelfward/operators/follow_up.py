"""Post-run follow-up on findings: emails, acknowledgements and escalations.

Updates are delivered at least once and may arrive out of order, so these operators depend only on the
set of updates and their event times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import hours_between
from shelfward.operators.alerts import BUCKET_COLUMNS
from shelfward.policy import CRITICAL
from shelfward.scale.joins import lookup_join
from shelfward.scale.ordering import histogram_quantile, with_running_aggregate

EMAIL_SENT = "email_sent"
ACKNOWLEDGED = "acknowledged"
REOPENED = "reopened"

MESSAGE_ENTRY_COLUMNS = ("id", "alert_type", "severity", "recommended_action")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a known type and non-null ``finding_id`` and ``event_at``."""
    is_known_type = F.col("update_type").isin(EMAIL_SENT, ACKNOWLEDGED, REOPENED)
    return updates.filter(
        is_known_type & F.col("finding_id").isNotNull() & F.col("event_at").isNotNull()
    )


def finding_status(updates: DataFrame) -> DataFrame:
    """Derive the current status of each finding referenced in the updates.

    The latest acknowledgement or reopen event sets the status, with ties broken by highest ``update_id``;
    ``decided`` is false if there is neither. The ``updates`` column is a raw row count, so deduplicate
    the input before relying on it.
    """
    decision = F.struct("event_at", "update_id", "update_type", "actor")
    is_acknowledged = F.col("decision.update_type").eqNullSafe(ACKNOWLEDGED)
    return (
        filter_valid_updates(updates)
        .groupBy("finding_id")
        .agg(
            F.count("*").alias("updates"),
            F.bool_or(_is_update_type(EMAIL_SENT)).alias("email_sent"),
            F.max(F.when(~_is_update_type(EMAIL_SENT), decision)).alias("decision"),
        )
        .select(
            "finding_id",
            "updates",
            "email_sent",
            is_acknowledged.alias("acknowledged"),
            F.when(is_acknowledged, F.col("decision.actor")).alias("acknowledged_by"),
            F.when(is_acknowledged, F.col("decision.event_at")).alias(
                "acknowledged_at"
            ),
            F.col("decision").isNotNull().alias("decided"),
        )
    )


def response_times(updates: DataFrame) -> DataFrame:
    """Return one ``finding_id, emailed_at, answered_at`` row per email or acknowledgement event."""
    return (
        filter_valid_updates(updates)
        .filter(~_is_update_type(REOPENED))
        .select(
            "finding_id",
            F.when(_is_update_type(EMAIL_SENT), F.col("event_at")).alias("emailed_at"),
            F.when(_is_update_type(ACKNOWLEDGED), F.col("event_at")).alias(
                "answered_at"
            ),
        )
    )


def first_responses(event_times: DataFrame) -> DataFrame:
    """Aggregate ``response_times`` to the earliest email and acknowledgement timestamps per finding."""
    return event_times.groupBy("finding_id").agg(
        *(F.min(name).alias(name) for name in ("emailed_at", "answered_at"))
    )


def filter_critical_findings(findings: DataFrame) -> DataFrame:
    """Return ``finding_id, trial_alias, alert_type`` for critical findings, which are eligible for escalation."""
    critical = findings.filter(F.col("severity") == CRITICAL)
    return critical.select(F.col("id").alias("finding_id"), "trial_alias", "alert_type")


def with_response_deadline(responses: DataFrame, timeout: timedelta) -> DataFrame:
    """Filter ``first_responses`` to emailed findings, adding a ``deadline`` and whether each was ``answered`` by it."""
    deadline = F.timestamp_micros(
        F.unix_micros("emailed_at") + timeout // timedelta(microseconds=1)
    )
    emailed = responses.filter("emailed_at IS NOT NULL").withColumn(
        "deadline", deadline
    )
    return emailed.withColumn(
        "answered", F.expr("(answered_at <= deadline) IS TRUE")
    ).drop("answered_at")


def compute_acknowledgement_latency(
    findings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the acknowledged count and exact median and p90 latency per alert type and severity."""
    first_acks = first_responses(
        response_times(updates.filter(_is_update_type(ACKNOWLEDGED)))
    )
    latency_hours = hours_between(
        "run_timestamp", F.least("acknowledged_at", "answered_at")
    )
    histogram = (
        findings.join(first_acks.withColumnRenamed("finding_id", "id"), "id", "left")
        .withColumn("hours", latency_hours)
        .groupBy(*BUCKET_COLUMNS, "hours")
        .agg(F.count("*").alias("rows"), F.count("hours").alias("waits"))
    )
    cumulative = with_running_aggregate(
        histogram, "waits_so_far", F.sum, "waits", order=["hours"], keys=BUCKET_COLUMNS
    )
    totals = cumulative.groupBy(*BUCKET_COLUMNS).agg(
        F.sum("rows").alias("findings"), F.sum("waits").alias("acknowledged")
    )
    return (
        lookup_join(cumulative, totals, BUCKET_COLUMNS, "inner", nulls_match=True)
        .groupBy(*BUCKET_COLUMNS, "findings", "acknowledged")
        .agg(
            histogram_quantile(0.5, "hours", "waits_so_far", "acknowledged").alias(
                "median_hours"
            ),
            histogram_quantile(0.9, "hours", "waits_so_far", "acknowledged").alias(
                "p90_hours"
            ),
        )
    )


def build_trial_messages(findings: DataFrame) -> DataFrame:
    """Build one message per run and trial, with its entry count and the lowest finding ID as ``message_id``."""
    grouped = findings.groupBy("run_timestamp", "trial_alias")
    return grouped.agg(
        F.min("id").alias("message_id"), F.count("*").alias("total_entries")
    )


def build_message_entries(findings: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one message entry row per finding, which avoids collecting a large trial's entries into an array."""
    entries = lookup_join(
        findings, messages, ["run_timestamp", "trial_alias"], "inner", nulls_match=True
    )
    return entries.select("message_id", *MESSAGE_ENTRY_COLUMNS)


def _is_update_type(update_type: str) -> Column:
    return F.col("update_type") == update_type
