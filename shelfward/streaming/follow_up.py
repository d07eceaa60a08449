"""Tables maintained from the stream of email and acknowledgement updates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfward.functions.clock import epoch_micros
from shelfward.operators.follow_up import (
    filter_critical_findings,
    finding_status,
    first_responses,
    response_times,
    filter_valid_updates,
    with_response_deadline,
)
from shelfward.runs import utc_now
from shelfward.scale.scratch import stored
from shelfward.schemas import FINDING_UPDATES
from shelfward.streaming.batches import Clock, Feed, has_batch
from shelfward.streaming.upserts import BATCH_ID_COLUMN, DELETED_COLUMN, KeyedTable


def status(feed: Feed) -> KeyedTable:
    """Return the status table: one row per finding, with its email and acknowledgement state."""
    return KeyedTable(feed.table("status"), ["finding_id"])


def escalations(feed: Feed) -> KeyedTable:
    """Return the escalations table: one row per critical finding that was not acknowledged in time."""
    return KeyedTable(feed.table("escalations"), ["finding_id"])


def start_finding_status(feed: Feed) -> StreamingQuery:
    """Start the query that maintains the ``status`` table.

    The state is derived from all of a finding's deduplicated updates, so a late or duplicate
    update cannot overwrite a newer one.
    """
    deduplicated_df = filter_valid_updates(
        feed.parquet(FINDING_UPDATES)
    ).dropDuplicates(["finding_id", "update_id"])
    status_df = finding_status(deduplicated_df).drop("acknowledged_at", "decided")
    return feed.start(
        status_df.writeStream.outputMode("update").foreachBatch(status(feed).upsert)
    )


def start_escalations(
    feed: Feed,
    read_findings: Callable[[], DataFrame],
    ack_timeout: timedelta = timedelta(hours=48),
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Upsert critical findings not acknowledged within ``ack_timeout`` of their email into ``escalations``.

    Deadlines are checked against ``clock`` at every trigger, even without new files, scanning only from the
    oldest batch with a pending deadline. An acknowledgement that was made in time but arrives late retracts
    the escalation. Changing ``ack_timeout`` requires a separate output directory.
    """
    deadlines_table = KeyedTable(feed.table("deadlines"), ["finding_id"])
    escalations_table = escalations(feed)
    deadline_micros = F.unix_micros("deadline")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = stored(with_response_deadline(batch_df, ack_timeout))
        if has_batch(escalations_table.storage, batch_id):
            return
        metadata = escalations_table.storage.notes()
        now = max(epoch_micros(clock()), metadata.get("checked", 0))
        max_deadline_by_batch = dict(metadata.get("last_deadlines", []))
        min_id, max_id, max_deadline = changes_df.agg(
            F.min("finding_id"), F.max("finding_id"), F.max(deadline_micros)
        ).first()
        if min_id is not None or not metadata:
            critical_df = filter_critical_findings(
                read_findings().filter(F.col("id").between(min_id, max_id))
            )
            deadlines_table.upsert(critical_df.join(changes_df, "finding_id"), batch_id)
            max_deadline_by_batch[batch_id] = max_deadline or now
        if not max_deadline_by_batch:
            return
        needs_check = (F.col(BATCH_ID_COLUMN) == batch_id) | (
            deadline_micros > metadata.get("checked", 0)
        )
        due_df = deadlines_table.changed_since(min(max_deadline_by_batch)).filter(
            needs_check & (deadline_micros <= now)
        )
        pending_deadlines = [
            (batch, deadline)
            for batch, deadline in max_deadline_by_batch.items()
            if deadline > now
        ]
        escalations_table.upsert(
            due_df.withColumnRenamed("answered", DELETED_COLUMN),
            batch_id,
            checked=now,
            last_deadlines=pending_deadlines,
        )

    responses_df = first_responses(response_times(feed.parquet(FINDING_UPDATES)))
    with_heartbeat_df = responses_df.unionByName(
        feed.ticks().select(), allowMissingColumns=True
    )
    return feed.start(
        with_heartbeat_df.writeStream.outputMode("update").foreachBatch(process_batch)
    )
