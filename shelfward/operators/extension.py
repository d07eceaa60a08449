"""Shelf-life extension eligibility for expiring lots, with supporting evidence.

Three checks must pass: the material has been re-evaluated (technical), the country has approved an
extension for the trial (regulatory), and the days until expiry cover the shipping lead time (logistics).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.clock import days_until, instant
from shelfward.functions.parsing import is_on_or_before, iso_date
from shelfward.operators.expiry import horizon_end
from shelfward.operators.trial_names import resolve_trial_names
from shelfward.policy import STRICT, Policy
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import stored

CHECKS = ("technical", "regulatory", "logistics")


def shipping_lead_times(timelines: DataFrame) -> DataFrame:
    """Aggregate quoted lead times by country, parsing the first number followed by "day" (14 for "10-14 days")."""
    days = F.regexp_extract("ip_timeline", "(?i)(?<![0-9])([0-9]++) *+day", 1).try_cast(
        "bigint"
    )
    return (
        timelines.filter(F.col("country_name").isNotNull())
        .withColumn("days", days)
        .groupBy("country_name")
        .agg(
            F.count("*").alias("routes"),
            F.count("days").alias("readable"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.avg("days").alias("mean_days"),
        )
    )


def expiring_lots(
    inventory: DataFrame, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Return inventory rows with a non-null lot number that have expired or expire within the horizon."""
    is_expiring = is_on_or_before("expiration_date", horizon_end(as_of, policy))
    return inventory.filter(F.col("lot_number").isNotNull() & is_expiring)


def technical_check(lots: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add ``technical_ok``, the re-evaluated lot count and the latest re-evaluation date per ``material_number``."""
    reevaluations = (
        inspections.filter(F.col("inspection_type") == "Re-evaluation")
        .groupBy("material_number")
        .agg(
            F.lit(True).alias("technical_ok"),
            F.count_distinct("batch_number").alias("reevaluated_lots"),
            F.max(iso_date("start_date")).alias("last_reevaluated"),
        )
    )
    return lookup_join(lots, reevaluations, "material_number").fillna(
        {"technical_ok": False, "reevaluated_lots": 0}
    )


def regulatory_check(markets: DataFrame, submissions: DataFrame) -> DataFrame:
    """Flag whether an extension is approved for each trial and country, with the latest approval as evidence.

    A filing marked both approved and refused is treated as not approved.
    """
    is_approved = _is_approved()
    approved_on = F.col("approved_on")
    filename = F.col("filename_v")
    sort_key = F.struct(
        approved_on.isNull(),
        -F.unix_date(approved_on),
        filename.isNull(),
        filename,
        approved_on,
    )
    latest_approval = F.min(F.when(is_approved, sort_key))
    filings = (
        submissions.filter(_is_extension())
        .withColumn("approved_on", iso_date("approved_date_c"))
        .groupBy(F.col("clinical_study_v").alias("trial_alias"), "country")
        .agg(
            F.count("*").alias("filings"),
            F.bool_or(is_approved).alias("regulatory_ok"),
            latest_approval["filename_v"].alias("evidence"),
            latest_approval["approved_on"].alias("approved_on"),
        )
    )
    return lookup_join(markets, filings, ["trial_alias", "country"]).fillna(
        {"filings": 0, "regulatory_ok": False}
    )


def stocked_markets(inventory: DataFrame) -> DataFrame:
    """Return the distinct non-null ``trial_alias, country`` pairs in the inventory."""
    return inventory.select("trial_alias", "country").dropna().distinct()


def find_misspelled_approvals(
    inventory: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Find trials and countries whose approved extensions were all filed under a misspelled trial name.

    A name is corrected only if it resolves to exactly one known trial.
    """
    approvals = stored(submissions.filter(_is_extension() & _is_approved()))
    markets = stored(inventory.select("trial_alias", "country").distinct())
    filings = approvals.withColumnRenamed("clinical_study_v", "raw_name")
    corrections = resolve_trial_names(filings, markets).filter(
        "candidates = 1 AND raw_name <> trial_alias"
    )
    corrected = lookup_join(
        filings,
        corrections.selectExpr("raw_name", "trial_alias AS clinical_study_v"),
        "raw_name",
    )
    approved_markets = approvals.selectExpr(
        "clinical_study_v AS trial_alias", "country"
    ).distinct()
    rechecked = regulatory_check(
        markets.join(approved_markets, approved_markets.columns, "left_anti"), corrected
    )
    return rechecked.filter("regulatory_ok").select(
        "trial_alias", "country", "evidence", "approved_on"
    )


def logistics_check(
    lots: DataFrame, timelines: DataFrame, as_of: datetime
) -> DataFrame:
    """Check that the days until expiry cover the maximum lead time, per lot and country in ``expiring_lots``."""
    max_lead_times = shipping_lead_times(timelines).selectExpr(
        "country_name AS country", "max_days AS lead_days"
    )
    days_until_expiry = days_until(F.min(iso_date("expiration_date")), instant(as_of))
    earliest_expiries = lots.groupBy("lot_number", "country").agg(
        days_until_expiry.alias("days_until_expiry")
    )
    return (
        lookup_join(earliest_expiries, max_lead_times, "country")
        .withColumn("slack_days", F.try_subtract("days_until_expiry", "lead_days"))
        .withColumn("logistics_ok", F.coalesce(F.col("slack_days") >= 0, F.lit(False)))
    )


def extension_verdicts(
    lots: DataFrame,
    inspections: DataFrame,
    submissions: DataFrame,
    timelines: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return a YES/NO verdict and explanation per lot, trial, country and material in ``expiring_lots``."""
    key_columns = ["lot_number", "trial_alias", "country", "material_number"]
    checked = regulatory_check(
        technical_check(lots.select(*key_columns).distinct(), inspections), submissions
    )
    checked = lookup_join(
        checked,
        logistics_check(lots, timelines, as_of),
        ["lot_number", "country"],
        nulls_match=True,
    )
    failed_checks = F.array_compact(
        F.array(*(F.when(~F.col(f"{check}_ok"), check) for check in CHECKS))
    )
    return checked.select(
        *key_columns,
        *(f"{check}_ok" for check in CHECKS),
        F.when(F.array_size(failed_checks) == 0, "YES")
        .otherwise("NO")
        .alias("verdict"),
        failed_checks.alias("failed_checks"),
        _explanation().alias("explanation"),
    )


def _is_extension() -> Column:
    return F.col("type_v") == "Shelf-Life Extension"


def _is_approved() -> Column:
    return F.col("status_v").eqNullSafe("Approved") & ~F.col(
        "submission_outcome"
    ).eqNullSafe("Refused")


def _explanation() -> Column:
    def format_or_default(column: str, default: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(default))

    technical = F.when(
        F.col("technical_ok"),
        F.format_string(
            "The material was last re-evaluated on %s.",
            format_or_default("last_reevaluated", "an unknown day"),
        ),
    ).otherwise("No re-evaluation of the material is on record.")
    regulatory = F.when(
        F.col("regulatory_ok"),
        F.format_string(
            "Submission %s was approved on %s.",
            format_or_default("evidence", "(unnamed)"),
            format_or_default("approved_on", "an unknown day"),
        ),
    ).otherwise(
        F.format_string(
            "No submission is approved in this country (%d filed).", "filings"
        )
    )
    lead_time = F.coalesce(
        F.concat(F.col("lead_days").cast("string"), F.lit(" days")),
        F.lit("not on record"),
    )
    logistics = F.format_string(
        "%d days are left and the lead time is %s.", "days_until_expiry", lead_time
    )
    return F.concat_ws(" ", technical, regulatory, logistics)
