"""Individual detector and report steps, each run over full tables.

Use these to debug an unexpected or missing alert by finding the step that dropped or changed its rows.
They call the same functions as the detectors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.functions import clock, demand, parsing
from shelfward.operators import alerts, expiry, report, shortfall
from shelfward.operators.shortfall import POSITION_KEYS
from shelfward.plans import detection
from shelfward.plans.defaults import EXPORT_TIME
from shelfward.policy import EXPIRY_ALERT, LENIENT, SHORTFALL_PREDICTION
from shelfward.sources.tables import SupplyTables, parquet_table


def open_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter allocations to open orders."""
    return expiry.open_allocations(
        parquet_table(spark, data_dir, "allocations"), LENIENT
    )


def quantity_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed quantity of each inventory row."""
    quantity = parsing.plain_decimal("actual_qty").cast("double").alias("quantity")
    return parquet_table(spark, data_dir, "inventory").select(
        "lot_number", "actual_qty", quantity
    )


def lenient_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed expiry date of each inventory row. Unparseable dates become null."""
    expiry_date = parsing.iso_date("expiration_date").alias("expiry_date")
    return parquet_table(spark, data_dir, "inventory").select(
        "lot_number", "expiration_date", expiry_date
    )


def days_until_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute the whole days until expiry for each inventory row."""
    holdings = expiry.inventory_holdings(
        parquet_table(spark, data_dir, "inventory"), LENIENT
    )
    return holdings.withColumn(
        "days_until_expiry", clock.days_until("expiry_date", clock.instant(as_of))
    )


def expiry_horizon_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Filter inventory to rows that have expired or expire within the horizon."""
    return expiry.expiring_holdings(
        parquet_table(spark, data_dir, "inventory"), as_of, LENIENT
    )


def expiry_severity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Assign a severity to each expiring inventory row, whether or not it is allocated to an order."""
    return expiry.with_urgency(
        expiry_horizon_filter(spark, data_dir, as_of), clock.instant(as_of), LENIENT
    )


def allocation_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join open allocations to inventory and select the eight columns used by the expiry detector."""
    holdings = expiry.inventory_holdings(
        parquet_table(spark, data_dir, "inventory"), LENIENT
    )
    return expiry.allocated_lots(
        parquet_table(spark, data_dir, "allocations"), holdings, LENIENT
    )


def allocation_inventory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per lot produced by joining open allocations to inventory."""
    holdings = expiry.inventory_holdings(
        parquet_table(spark, data_dir, "inventory"), LENIENT
    )
    return expiry.count_pairs_per_lot(
        parquet_table(spark, data_dir, "allocations"), holdings, LENIENT
    )


def expiry_recommendation(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the distinct recommended actions for expiring lots."""
    allocations, inventory = (
        parquet_table(spark, data_dir, name) for name in ("allocations", "inventory")
    )
    return expiry.distinct_expiry_recommendations(
        allocations, inventory, as_of, LENIENT
    )


def expiry_alert_record(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Format expiry alerts as report entries, with order fields in the ``details`` struct."""
    return _to_report_entries(
        detection.expiry_alerts(spark, data_dir, as_of), EXPIRY_ALERT
    )


def strict_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse visit dates and flag the values that would fail a strict run."""
    return parquet_table(spark, data_dir, "visits").select(
        "trial_alias",
        "visit_date",
        parsing.iso_date("visit_date").alias("visit_day"),
        parsing.is_unparseable("visit_date", parsing.iso_date).alias(
            "stops_strict_run"
        ),
    )


def recent_visit_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the recent visits used to compute the consumption rate."""
    visits = parquet_table(spark, data_dir, "visits").select(
        "trial_alias", "patient", "visit_date"
    )
    return shortfall.filter_recent_visits(visits, as_of, LENIENT)


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per trial and calendar month. Missing or unparseable dates get a null month."""
    month = clock.month_key(parsing.iso_date("visit_date")).alias("visit_month")
    visits = parquet_table(spark, data_dir, "visits")
    return visits.groupBy("trial_alias", month).agg(F.count("*").alias("visits"))


def trial_visit_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count recent visits and distinct patients per trial."""
    rates = detection.trial_consumption_rates(spark, data_dir, as_of)
    return rates.select("trial_alias", "total_patients", "total_visits")


def safe_ratio(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute recent visits per patient for each trial, or null if the patient count is zero."""
    counts = trial_visit_counts(spark, data_dir, as_of)
    return counts.withColumn(
        "visits_per_patient", demand.safe_ratio("total_visits", "total_patients")
    )


def visits_per_active_month(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Average each trial's recent visits over the calendar months with at least one visit."""
    rates = detection.trial_consumption_rates(spark, data_dir, as_of)
    return rates.select("trial_alias", "active_months", "visits_per_month")


def weekly_consumption(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Convert each trial's visits per month to packages per week."""
    rates = detection.trial_consumption_rates(spark, data_dir, as_of)
    return rates.select("trial_alias", "visits_per_month", "packages_per_week")


def positive_stock_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions with positive net stock. The shortfall detector ignores all others."""
    return shortfall.get_stock_on_hand(
        parquet_table(spark, data_dir, "inventory"), LENIENT
    ).select(*POSITION_KEYS)


def stock_demand_left_join(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Left-join stock positions to trial demand, which is null for trials without recent visits."""
    rates = detection.trial_consumption_rates(spark, data_dir, as_of)
    return shortfall.with_trial_demand(
        detection.stock_by_location(spark, data_dir), rates
    )


def null_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each stock position's consumption rate and whether the default was used."""
    cover = detection.stock_cover(spark, data_dir, as_of)
    return cover.select(*POSITION_KEYS, "packages_per_week", "default_rate")


def weeks_of_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute the weeks of cover for each stock position."""
    return detection.stock_cover(spark, data_dir, as_of).select(
        *POSITION_KEYS, "weeks_of_cover"
    )


def shortfall_severity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Assign a severity to each stock position with a shortfall."""
    return shortfall.find_shortfalls(weeks_of_cover(spark, data_dir, as_of), LENIENT)


def shortfall_horizon_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the stock positions projected to run out before the horizon."""
    return shortfall_severity(spark, data_dir, as_of).drop("severity")


def projected_shortage_date(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute the projected stockout date for each shortfall."""
    shortage_date = clock.date_after_weeks(clock.instant(as_of), "weeks_of_cover")
    return shortfall_horizon_filter(spark, data_dir, as_of).withColumn(
        "projected_shortage_date", shortage_date
    )


def shortfall_recommendation(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each shortfall's recommended action with the exact weeks, which its text rounds to one decimal."""
    predictions = detection.shortfall_predictions(spark, data_dir, as_of)
    return predictions.select("severity", "weeks_until_stockout", "recommended_action")


def shortfall_alert_record(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Format shortfall predictions as report entries, with demand fields in the ``details`` struct."""
    return _to_report_entries(
        detection.shortfall_predictions(spark, data_dir, as_of), SHORTFALL_PREDICTION
    )


def alerts_union(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Union both alert types, filling missing columns with null."""
    return _detect_alerts(spark, data_dir, as_of).drop("details")


def details_json(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each alert's risk key and the JSON string stored as its ``details``."""
    return _detect_alerts(spark, data_dir, as_of).select(
        *alerts.RISK_KEY_COLUMNS, "details"
    )


def severity_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute the total and per-severity alert counts for the report summary."""
    counts = alerts.alert_counts(
        SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT
    )
    return counts.agg(*alerts.summary_counts(alerts_per_row="alerts"))


def alert_bucket_split(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count the alerts in each of the six (alert type, severity) buckets."""
    counts = alerts.alert_counts(
        SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT
    )
    return alerts.fill_missing_buckets(
        counts.groupBy(*alerts.BUCKET_COLUMNS).agg(F.sum("alerts").alias("alerts"))
    )


def alert_bucket_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the report pages of every stored run to JSON, each with its six alert lists."""
    findings = parquet_table(spark, data_dir, "findings_history")
    pages = report.build_report_pages(findings, report.run_summaries(findings))
    return pages.select(
        "page.run_id", F.to_json("page", {"ignoreNullFields": "false"}).alias("page")
    )


def iso_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored finding's run timestamp and due date as the ISO strings used in the report."""
    return parquet_table(spark, data_dir, "findings_history").select(
        "id",
        clock.iso_timestamp("run_timestamp").alias("run_time_text"),
        alerts.due_date().cast("string").alias("due_date_text"),
    )


def run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored finding's run ID from its run timestamp."""
    findings = parquet_table(spark, data_dir, "findings_history")
    return findings.select("id", clock.run_id("run_timestamp").alias("run_id"))


def _detect_alerts(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return alerts.detect_alerts(
        SupplyTables.from_parquet(spark, data_dir), as_of, LENIENT
    )


def _to_report_entries(alerts_df: DataFrame, alert_type: str) -> DataFrame:
    with_details = alerts_df.withColumn(
        "details", F.struct(*alerts.DETAIL_FIELDS[alert_type])
    )
    return with_details.select(*report.ENTRY_FIELDS[alert_type])
