"""Tables maintained from the stream of patient visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfward.functions.parsing import iso_date
from shelfward.policy import STRICT, Policy
from shelfward.scale.scratch import stored
from shelfward.schemas import VISITS
from shelfward.streaming.batches import Feed, append_batch
from shelfward.streaming.upserts import KeyedTable

QUARANTINE = "quarantine"


def unique_visits(feed: Feed) -> KeyedTable:
    """Return the table of visits deduplicated by trial, patient and day, with report counts and timestamps."""
    return KeyedTable(
        feed.table("unique_visits"), ["trial_alias", "patient", "visit_date"]
    )


def monthly_demand(feed: Feed) -> KeyedTable:
    """Return the table of visit, distinct patient and package counts per trial and month."""
    return KeyedTable(feed.table("monthly_demand"), ["trial_alias", "visit_month"])


def start_visit_dedup(feed: Feed) -> StreamingQuery:
    """Deduplicate incoming visits into ``unique_visits``, however late a duplicate arrives.

    Rows with a missing or invalid key are written to the ``QUARANTINE`` table with the rejection reason.
    """
    rejection_reason = (
        F.when(F.col("trial_alias").isNull(), "missing trial_alias")
        .when(F.col("patient").isNull(), "missing patient")
        .when(iso_date("visit_date").isNull(), "missing or unreadable visit_date")
    )
    visits_df = feed.parquet(VISITS).withColumn("reason", rejection_reason)
    deduplicated_df = (
        visits_df.filter("reason IS NULL")
        .groupBy("trial_alias", "patient", iso_date("visit_date").alias("visit_date"))
        .agg(
            F.count("*").alias("reports"),
            F.min("reported_at").alias("first_reported"),
            F.max("reported_at").alias("last_reported"),
        )
    )
    quarantined_df = visits_df.filter("reason IS NOT NULL").select(
        F.struct("*").alias("set_aside")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stored(batch_df)
        # Filter on a leaf field (Parquet has no struct-level statistics) so each write can skip the other's files.
        is_quarantined = F.col("set_aside.reason").isNotNull()
        append_batch(
            feed.table(QUARANTINE),
            batch_df.filter(is_quarantined).select("set_aside.*"),
            batch_id,
        )
        unique_visits(feed).upsert(
            batch_df.filter(~is_quarantined).drop("set_aside"), batch_id
        )

    combined_df = deduplicated_df.unionByName(quarantined_df, allowMissingColumns=True)
    return feed.start(
        combined_df.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def start_monthly_demand(feed: Feed, policy: Policy = STRICT) -> StreamingQuery:
    """Start the query that maintains ``monthly_demand``. Each patient is counted once per trial and month."""
    month = F.col("visit_date").substr(1, 7).alias("visit_month")
    visits_df = (
        feed.parquet(VISITS)
        .filter(iso_date("visit_date").isNotNull())
        .select("trial_alias", month, "patient")
    )
    distinct_patients_df = visits_df.filter("patient IS NOT NULL").dropDuplicates()
    demand_df = (
        distinct_patients_df.unionByName(
            visits_df.drop("patient"), allowMissingColumns=True
        )
        .groupBy("trial_alias", "visit_month")
        .agg(
            F.count_if(F.col("patient").isNull()).alias("visit_count"),
            F.count("patient").alias("patients"),
        )
        .withColumn("packages", F.col("visit_count") * policy.packages_per_visit)
    )
    return feed.start(
        demand_df.writeStream.outputMode("update").foreachBatch(
            monthly_demand(feed).upsert
        )
    )
