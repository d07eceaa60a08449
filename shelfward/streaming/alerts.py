"""Streaming alerts on incoming allocations and visits. Static tables are reloaded daily."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfward.jobs.cycle import store_and_report
from shelfward.operators.alerts import union_alerts
from shelfward.operators.expiry import (
    alerts_on_holdings,
    expiring_holdings,
    expiry_alerts,
)
from shelfward.operators.shortfall import (
    merge_visit_aggregates,
    predict_shortfalls_from_stock,
    compute_rates_from_aggregates,
    get_stock_on_hand,
    aggregate_visits,
)
from shelfward.policy import STRICT, Policy
from shelfward.runs import Run, utc_now
from shelfward.scale.scratch import stored
from shelfward.scale.threads import side_by_side
from shelfward.schemas import ALLOCATIONS, VISITS
from shelfward.sources.findings_table import FindingsTable
from shelfward.sources.publishing import PartitionedTable
from shelfward.sources.reports import ReportFolder
from shelfward.streaming.batches import Clock, Feed, append_batch, has_batch, once_a_day

EXPIRY_ALERTS = "expiry_alerts"
VISIT_COUNTS = "visit_tallies"

TableReader = Callable[[str], DataFrame]


def start_expiry_alerts(
    feed: Feed, read_table: TableReader, policy: Policy = STRICT, clock: Clock = utc_now
) -> StreamingQuery:
    """Append an alert to ``EXPIRY_ALERTS`` whenever an order reserves a lot that is expiring at processing time.

    Expiring holdings are materialized once a day to avoid rescanning inventory in every batch.
    """
    get_expiring_holdings = once_a_day(
        lambda midnight: stored(
            expiring_holdings(read_table("inventory"), midnight, policy)
        )
    )

    def process_batch(allocations_df: DataFrame, batch_id: int) -> None:
        now = clock()
        append_batch(
            feed.table(EXPIRY_ALERTS),
            alerts_on_holdings(allocations_df, get_expiring_holdings(now), now, policy),
            batch_id,
        )

    return feed.start(feed.parquet(ALLOCATIONS).writeStream.foreachBatch(process_batch))


def start_monitor(
    feed: Feed,
    read_table: TableReader,
    findings: FindingsTable,
    reports: ReportFolder,
    policy: Policy = STRICT,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """After each batch of visits, run the monitoring cycle on all visits received so far.

    Stock totals and expiry alerts are computed once a day, since neither depends on visits. Only visit
    aggregates are stored, so earlier visits are never reread. The run timestamp is stored with the
    aggregates, which makes a replayed batch a retry of the same run. Under a strict policy an unparseable
    date fails the stream until its file is fixed.
    """
    findings.create()
    counts_table = feed.table(VISIT_COUNTS)
    get_daily_stock = once_a_day(
        lambda midnight: stored(get_stock_on_hand(read_table("inventory"), policy))
    )

    @once_a_day
    def get_daily_expiry_alerts(midnight: datetime) -> DataFrame:
        return stored(
            expiry_alerts(
                read_table("allocations"), read_table("inventory"), midnight, policy
            )
        )

    def process_batch(visits_df: DataFrame, batch_id: int) -> None:
        is_replay = has_batch(counts_table, batch_id)
        run = (
            Run.from_key(counts_table.notes()["run"])
            if is_replay
            else Run(clock(), f"batch{batch_id:09d}")
        )
        tasks = [
            partial(get_daily_expiry_alerts, run.at),
            partial(get_daily_stock, run.at),
        ]
        if not is_replay:
            tasks.append(
                partial(
                    _append_visit_counts,
                    counts_table,
                    aggregate_visits(visits_df, policy),
                    batch_id,
                    run,
                )
            )
        expiry_df, stock_df, *_ = side_by_side(feed.spark, tasks)
        shortfall_df = predict_shortfalls_from_stock(
            stock_df,
            compute_rates_from_aggregates(counts_table.read(), run.at, policy),
            run.at,
            policy,
        )
        store_and_report(union_alerts(expiry_df, shortfall_df), findings, reports, run)

    visits_stream = feed.parquet(VISITS).select("trial_alias", "patient", "visit_date")
    return feed.start(visits_stream.writeStream.foreachBatch(process_batch))


def _append_visit_counts(
    table: PartitionedTable, tallies: DataFrame, batch_id: int, run: Run
) -> None:
    """Append the batch's visit counts. The first batch of a new day also compacts earlier partitions into its own."""
    last_run_key = table.notes().get("run")
    merged_partitions = ()
    if last_run_key and Run.from_key(last_run_key).at.date() < run.at.date():
        tallies = merge_visit_aggregates(tallies.unionByName(table.read()))
        merged_partitions = table.partitions()
    table.write(
        tallies, F.lit(str(batch_id)), merged_partitions, batch_id=batch_id, run=run.key
    )
