"""Build the nested report consumed by the email system: a summary and six alert lists.

A report is a single JSON document unless it is large enough to paginate. Each page is a complete document
with the full run summary and a subset of the entries, so no task has to hold an entire list in memory.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfward.functions.clock import instant, iso_timestamp, run_id
from shelfward.functions.json_text import parse_json_object
from shelfward.operators.alerts import BUCKETS, summary_counts
from shelfward.policy import EXPIRY_ALERT, SEVERITIES, SHORTFALL_PREDICTION
from shelfward.runs import Run, in_utc
from shelfward.scale.joins import lookup_join
from shelfward.schemas import BIGINT, DATE, DOUBLE, FINDINGS, TEXT, struct_of

ENTRIES_PER_PAGE = 10_000


class RunSummary(NamedTuple):
    """Total and per-severity alert counts for a run."""

    total_alerts: int
    critical: int
    high: int
    medium: int

    @classmethod
    def of(cls, alerts: DataFrame) -> RunSummary:
        """Build a summary by counting ``alerts``."""
        return cls(*alerts.agg(*summary_counts()).first())


# Report layout: section names, summary fields, and the ordered entry fields for each alert type.
SECTIONS = {
    EXPIRY_ALERT: "expiry_alerts",
    SHORTFALL_PREDICTION: "shortfall_predictions",
}
SUMMARY_FIELDS = RunSummary._fields
ENTRY_FIELDS = {
    EXPIRY_ALERT: (
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "batch_lot",
        "material_description",
        "expiry_date",
        "days_until_expiry",
        "current_quantity",
        "details",
        "recommended_action",
    ),
    SHORTFALL_PREDICTION: (
        "alert_type",
        "severity",
        "trial_alias",
        "location",
        "material_description",
        "current_quantity",
        "weekly_consumption_rate",
        "weeks_until_stockout",
        "projected_shortage_date",
        "details",
        "recommended_action",
    ),
}


def run_summaries(findings: DataFrame) -> DataFrame:
    """Aggregate findings into summary counts per ``run_timestamp``."""
    return findings.groupBy("run_timestamp").agg(*summary_counts())


def build_report_pages(
    findings: DataFrame, summaries: DataFrame, entries_per_page: int = ENTRIES_PER_PAGE
) -> DataFrame:
    """Return ``run_timestamp`` and a ``page`` struct per report page for each run in ``summaries``."""
    run_identifiers = run_id("run_timestamp"), iso_timestamp("run_timestamp")
    return _paginate_findings(
        lookup_join(findings, summaries, "run_timestamp", "inner"),
        summaries,
        *run_identifiers,
        entries_per_page,
    )


def build_run_pages(
    findings: DataFrame,
    run_timestamp: datetime,
    summary: RunSummary,
    entries_per_page: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Build the report pages for a single run. A run with no findings gets one page with six empty lists."""
    header_cols = {"run_timestamp": instant(run_timestamp)} | {
        name: F.lit(count) for name, count in summary._asdict().items()
    }
    header_df = findings.sparkSession.range(1, numPartitions=1).withColumns(header_cols)
    run_identifiers = F.lit(Run(run_timestamp).run_id), F.lit(
        in_utc(run_timestamp).replace(tzinfo=None).isoformat()
    )
    return _paginate_findings(
        findings.withColumns(header_cols), header_df, *run_identifiers, entries_per_page
    )


def report_schema() -> StructType:
    """Return the schema for reading report pages. Both alert types share one entry struct, with dates as strings."""
    field_names = dict.fromkeys(
        name for fields in ENTRY_FIELDS.values() for name in fields
    )
    field_types = {
        name: TEXT if FINDINGS[name].dataType == DATE else FINDINGS[name].dataType
        for name in field_names
    }
    field_types["details"] = struct_of(
        order_id=TEXT, order_status=TEXT, total_patients=BIGINT, visits_per_month=DOUBLE
    )
    section_schema = struct_of(
        **{
            severity.lower(): ArrayType(struct_of(**field_types))
            for severity in SEVERITIES
        }
    )
    return struct_of(
        run_id=TEXT,
        run_timestamp=TEXT,
        summary=struct_of(**dict.fromkeys(SUMMARY_FIELDS, BIGINT)),
        **dict.fromkeys(SECTIONS.values(), section_schema),
    )


def explode_report_entries(pages: DataFrame) -> DataFrame:
    """Flatten loaded report pages into one row per entry, with its report header, section and bucket."""
    section_buckets = [
        (SECTIONS[alert_type], severity.lower()) for alert_type, severity in BUCKETS
    ]
    bucket_structs_sql = ", ".join(
        f"struct('{section}' AS section, '{bucket}' AS bucket, {section}.{bucket} AS entries)"
        for section, bucket in section_buckets
    )
    return (
        pages.selectExpr(
            "run_id",
            "run_timestamp",
            "summary.*",
            f"inline(array({bucket_structs_sql}))",
        )
        .select("*", F.inline("entries"))
        .drop("entries")
    )


def _paginate_findings(
    findings: DataFrame,
    summaries: DataFrame,
    run_id_col: Column,
    timestamp_col: Column,
    entries_per_page: int,
) -> DataFrame:
    """Hash-partition findings with run summary columns into pages by ``id``, so identical alerts are distributed too."""
    num_pages = F.greatest(F.ceil(F.col("total_alerts") / entries_per_page), F.lit(1))
    paged_findings = findings.withColumns(
        {
            "page_number": F.pmod(F.xxhash64("id"), num_pages),
            "details": parse_json_object("details"),
        }
    )
    first_pages = summaries.withColumn("page_number", F.lit(0))
    page = F.struct(
        run_id_col.alias("run_id"),
        timestamp_col.alias("run_timestamp"),
        F.struct(*SUMMARY_FIELDS).alias("summary"),
        *(
            _build_section(alert_type).alias(section)
            for alert_type, section in SECTIONS.items()
        ),
    )
    return (
        paged_findings.unionByName(first_pages, allowMissingColumns=True)
        .repartition("run_timestamp", "page_number")
        .groupBy("run_timestamp", "page_number", *SUMMARY_FIELDS)
        .agg(page.alias("page"))
        .select("run_timestamp", "page")
    )


def _build_section(alert_type: str) -> Column:
    entries_sql = f"collect_list(struct({', '.join(ENTRY_FIELDS[alert_type])}))"
    severity_exprs = (
        f"{entries_sql} FILTER (WHERE alert_type = '{alert_type}' AND severity = '{severity}') AS {severity.lower()}"
        for severity in SEVERITIES
    )
    return F.expr(f"struct({', '.join(severity_exprs)})")
