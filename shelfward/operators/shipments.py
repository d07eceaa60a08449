"""Normalize and aggregate the extract of site shipment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.functions.demand import zero_if_null
from shelfward.functions.parsing import iso_date, plain_text, whole_number

# Parser for each column of the extract, in file order.
SHIPMENT_COLUMN_PARSERS = {
    "Trial Alias": plain_text,
    "Site Number": plain_text,
    "Country": plain_text,
    "Shipment (#)": plain_text,
    "Package Description": plain_text,
    "Package Count": whole_number,
    "Request Date": iso_date,
}
NORMALIZED_COLUMN_NAMES = (
    "trial_alias",
    "site_number",
    "country",
    "shipment",
    "package_description",
    "package_count",
    "request_date",
)


def normalize_shipments(raw_shipments: DataFrame) -> DataFrame:
    """Rename the raw columns to snake_case so they need no quoting, and parse the package count as a number."""
    return raw_shipments.toDF(*NORMALIZED_COLUMN_NAMES).withColumn(
        "package_count", whole_number("package_count")
    )


def aggregate_shipments_by_trial(shipments: DataFrame) -> DataFrame:
    """Return the shipment count, package total and oldest request date per trial. Expects typed rows."""
    return shipments.groupBy(F.col("Trial Alias").alias("trial_alias")).agg(
        F.count("*").alias("shipments"),
        zero_if_null(F.sum("Package Count")).alias("packages"),
        F.min("Request Date").alias("oldest_request"),
    )
