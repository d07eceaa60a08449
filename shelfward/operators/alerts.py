"""Combine expiry and shortfall alerts into one table and aggregate their counts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import instant
from shelfward.functions.json_text import details_json
from shelfward.operators.expiry import (
    ORDER_LINE_INPUTS,
    expiring_holdings,
    expiry_alerts,
    open_allocations,
    with_urgency,
)
from shelfward.operators.shortfall import shortfall_predictions
from shelfward.policy import (
    ALERT_TYPES,
    EXPIRY_ALERT,
    SEVERITIES,
    SHORTFALL_PREDICTION,
    STRICT,
    Policy,
)
from shelfward.scale.joins import lookup_join
from shelfward.schemas import TEXT, select_required_columns, struct_of
from shelfward.sources.tables import SupplyTables, literal_table

# Alerts with equal values in these columns describe the same risk, within a run or across runs.
RISK_KEY_COLUMNS = (
    "alert_type",
    "trial_alias",
    "location",
    "batch_lot",
    "material_description",
)

BUCKET_COLUMNS = ("alert_type", "severity")
BUCKETS = tuple(product(ALERT_TYPES, SEVERITIES))

DETAIL_FIELDS = {
    EXPIRY_ALERT: ("order_id", "order_status"),
    SHORTFALL_PREDICTION: ("total_patients", "visits_per_month"),
}


def with_details(alerts: DataFrame, alert_type: str) -> DataFrame:
    """Replace the columns specific to ``alert_type`` with a JSON string column, ``details``."""
    fields = DETAIL_FIELDS[alert_type]
    return alerts.withColumn("details", details_json(*fields)).drop(*fields)


def union_alerts(expiry: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Union both alert types into the findings schema, keeping duplicates and filling missing columns with null."""
    return with_details(expiry, EXPIRY_ALERT).unionByName(
        with_details(shortfall, SHORTFALL_PREDICTION), allowMissingColumns=True
    )


def detect_alerts(
    tables: SupplyTables, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return all expiry and shortfall alerts at ``as_of``."""
    return union_alerts(
        expiry_alerts(tables.allocations, tables.inventory, as_of, policy),
        shortfall_predictions(tables.inventory, tables.visits, as_of, policy),
    )


def alert_counts(
    tables: SupplyTables, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Count the ``alerts`` that ``detect_alerts`` returns per risk key and severity, with weeks until stockout for shortfalls.

    Allocations and holdings are pre-aggregated before the join, so a lot with m allocations and
    n holdings costs one multiplication instead of m * n rows.
    """
    order_line_counts = (
        open_allocations(
            select_required_columns(
                tables.allocations, "allocations", *ORDER_LINE_INPUTS
            ),
            policy,
        )
        .groupBy("batch_lot", "trial_alias", "material_description")
        .agg(F.count("*").alias("order_lines"))
    )
    holding_counts = (
        with_urgency(
            expiring_holdings(tables.inventory, as_of, policy), instant(as_of), policy
        )
        .groupBy("batch_lot", "location", "severity")
        .agg(F.count("*").alias("holdings"))
    )
    expiry = lookup_join(
        order_line_counts, holding_counts, "batch_lot", "inner"
    ).withColumns(
        {
            "alert_type": F.lit(EXPIRY_ALERT),
            "alerts": F.col("order_lines") * F.col("holdings"),
        }
    )
    shortfall = shortfall_predictions(tables.inventory, tables.visits, as_of, policy)
    combined = expiry.unionByName(
        shortfall.withColumn("alerts", F.lit(1)), allowMissingColumns=True
    )
    return combined.select(
        *RISK_KEY_COLUMNS, "severity", "weeks_until_stockout", "alerts"
    )


def due_date() -> Column:
    """Return an alert's expiry date, falling back to its projected shortage date."""
    return F.coalesce("expiry_date", "projected_shortage_date")


def summary_counts(alerts_per_row: str = "1") -> list[Column]:
    """Build the aggregate expressions for a report summary: ``total_alerts``, ``critical``, ``high`` and ``medium``."""
    conditions = {"total_alerts": "true"}
    conditions |= {
        severity.lower(): f"alert_type IN {ALERT_TYPES} AND severity = '{severity}'"
        for severity in SEVERITIES
    }
    return [
        F.expr(
            f"coalesce(sum({alerts_per_row}) FILTER (WHERE {condition}), 0) AS {name}"
        )
        for name, condition in conditions.items()
    ]


def fill_missing_buckets(counts: DataFrame) -> DataFrame:
    """Return exactly one row per alert type and severity, with zeros for buckets missing from ``counts``."""
    buckets = literal_table(
        counts.sparkSession, BUCKETS, struct_of(alert_type=TEXT, severity=TEXT)
    )
    return buckets.join(counts, list(BUCKET_COLUMNS), "left").fillna(0)


def bucket_counts(alerts_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count alerts per type and severity, with one count column for each key of ``alerts_by_source``."""
    tagged_dfs = [
        df.select(*BUCKET_COLUMNS, F.lit(source).alias("side"))
        for source, df in alerts_by_source.items()
    ]
    count_exprs = [
        F.count_if(F.col("side") == source).alias(source) for source in alerts_by_source
    ]
    return fill_missing_buckets(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*BUCKET_COLUMNS)
        .agg(*count_exprs)
    )
