"""The streaming jobs, with late and repeated rows, restarts, and failures in the middle of a batch."""

import time
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfward import schemas
from shelfward.operators.alerts import detect_alerts
from shelfward.operators.expiry import expiry_alerts
from shelfward.operators.shipments import (
    SHIPMENT_COLUMN_PARSERS,
    aggregate_shipments_by_trial,
)
from shelfward.sources.files import Files
from shelfward.streaming import alerts, extracts, follow_up, upserts, visits
from shelfward.streaming.batches import Feed
from tests.support import (
    NOW,
    make_allocation_row,
    make_finding_row,
    holding,
    collect_sorted_rows,
    make_supply_tables,
    table,
    update,
    make_visit_row,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "incoming").mkdir()
    return Feed(
        spark, str(tmp_path / "incoming"), str(tmp_path / "output"), files_per_batch=1
    )


def write_feed_file(feed, schema, *rows):
    hidden = Path(feed.incoming, "_arriving")
    pq.write_table(table(feed.spark, schema, rows).toArrow(), hidden)
    hidden.rename(hidden.with_name(f"{uuid4().hex}.parquet"))


def run_with_failure(start, after_publishing=1):
    """Fail once just after a batch has published something, so that Spark replays it; then finish."""
    publish, published = Files.write_text, count(1)

    def publish_then_fail(*arguments):
        publish(*arguments)
        if next(published) == after_publishing:
            raise OSError("lost")

    with patch.object(Files, "write_text", publish_then_fail), pytest.raises(
        StreamingQueryException, match="lost"
    ):
        start().awaitTermination()
    start().awaitTermination()


def count_last_batch_rows(keyed):
    """How many rows the latest batch wrote to the table."""
    return keyed.storage.spark.read.parquet(keyed.storage.current().path).count()


def test_the_newest_row_of_each_key_counts_before_and_after_compaction(spark, feed):
    keyed = upserts.KeyedTable(feed.table("keyed"), ["key"])
    batches = {
        8: [(None, 1, False), (1, 1, False), (2, 1, False)],
        10: [(None, 2, False), (2, 2, True)],
    }
    for batch_id in (8, 10, 10):
        keyed.upsert(
            table(spark, "key int, value int, deleted boolean", batches[batch_id]),
            batch_id,
        )
    assert collect_sorted_rows(keyed.read()) == [(None, 2), (1, 1)]
    keyed.compact()
    assert (
        collect_sorted_rows(keyed.read()) == [(None, 2), (1, 1)]
        and len(keyed.storage.superseded()) == 3
    )


def test_after_a_large_batch_ten_rows_write_only_their_own_keys(spark, tmp_path):
    critical = spark.range(3000).selectExpr(
        "id", "'CRITICAL' AS severity", "'T' AS trial_alias", "'X' AS alert_type"
    )

    def a_visit(number, batch):
        return make_visit_row(f"T{number}", reported_at=NOW + batch * HOUR)

    def an_email(number, batch):
        return update(2 * number + batch, number, "email_sent", NOW - batch * HOUR)

    def start_escalations(feed):
        return follow_up.start_escalations(
            feed, lambda: critical, clock=lambda: NOW + 99 * HOUR
        )

    for start, keyed, schema, row in (
        (visits.start_visit_dedup, visits.unique_visits, schemas.VISITS, a_visit),
        (visits.start_monthly_demand, visits.monthly_demand, schemas.VISITS, a_visit),
        (
            follow_up.start_finding_status,
            follow_up.status,
            schemas.FINDING_UPDATES,
            an_email,
        ),
        (start_escalations, follow_up.escalations, schemas.FINDING_UPDATES, an_email),
    ):
        (incoming := tmp_path / keyed.__name__).mkdir()
        feed = Feed(spark, str(incoming), f"{incoming}-output")
        for batch, size in enumerate([3000, 10]):
            write_feed_file(
                feed, schema, *(row(number, batch) for number in range(size))
            )
            start(feed).awaitTermination()
        assert (count_last_batch_rows(keyed(feed)), keyed(feed).read().count()) == (
            10,
            3000,
        )


def test_visit_repeats_are_recognised_however_late(feed):
    old = make_visit_row(day="2024-01-05")
    new = make_visit_row(day="2025-11-01")
    write_feed_file(
        feed,
        schemas.VISITS,
        old | {"reported_at": NOW},
        new,
        new,
        make_visit_row(patient=None),
    )
    visits.start_visit_dedup(feed).awaitTermination()
    untouched = set(visits.unique_visits(feed).read().inputFiles())

    write_feed_file(
        feed,
        schemas.VISITS,
        old | {"reported_at": NOW - HOUR},
        make_visit_row(day="TBD"),
    )
    run_with_failure(lambda: visits.start_visit_dedup(feed), after_publishing=2)
    assert collect_sorted_rows(visits.unique_visits(feed).read()) == [
        ("T", "P1", date(2024, 1, 5), 2, NOW - HOUR, NOW),
        ("T", "P1", date(2025, 11, 1), 2, None, None),
    ]
    assert set(visits.unique_visits(feed).read().inputFiles()) > untouched
    set_aside = collect_sorted_rows(feed.table(visits.QUARANTINE).read(), "reason")
    assert set_aside == [("missing or unreadable visit_date",), ("missing patient",)]


def test_the_quarantine_reads_only_its_own_rows_of_a_batch(feed):
    odd = [
        make_visit_row(None),
        make_visit_row(None),
        make_visit_row(patient=None),
        make_visit_row(day=""),
        make_visit_row(None, None, None),
    ]
    write_feed_file(
        feed,
        schemas.VISITS,
        *odd,
        make_visit_row("", ""),
        make_visit_row("", ""),
        *(make_visit_row(f"T{number}") for number in range(200)),
    )
    with patch.object(visits, "append_batch", wraps=visits.append_batch) as append:
        visits.start_visit_dedup(feed).awaitTermination()
    assert collect_sorted_rows(visits.unique_visits(feed).read(), "reports") == 200 * [
        (1,)
    ] + [(2,)]
    assert collect_sorted_rows(
        feed.table(visits.QUARANTINE).read().drop("reason")
    ) == collect_sorted_rows(table(feed.spark, schemas.VISITS, odd))

    set_aside = append.call_args.args[1]
    set_aside.collect()
    scan = set_aside._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == len(odd)


def test_a_late_visit_corrects_its_month(feed):
    write_feed_file(
        feed,
        schemas.VISITS,
        make_visit_row(day="2024-01-05"),
        make_visit_row(None, None),
    )
    write_feed_file(feed, schemas.VISITS, make_visit_row(day="TBD"))
    visits.start_monthly_demand(feed).awaitTermination()
    write_feed_file(
        feed,
        schemas.VISITS,
        make_visit_row(day="2024-01-31"),
        make_visit_row("T", "P2", "2024-01-01"),
    )
    run_with_failure(lambda: visits.start_monthly_demand(feed))
    assert collect_sorted_rows(visits.monthly_demand(feed).read()) == [
        (None, "2025-11", 1, 0, 2),
        ("T", "2024-01", 3, 2, 6),
    ]
    empty_and_replayed = {
        Path(folder).name for folder in visits.monthly_demand(feed).storage.superseded()
    }
    assert empty_and_replayed == {"v00000002", "v00000003"}


def test_an_older_update_never_overwrites_a_newer_one(feed):
    newer = update(5, 1, "acknowledged", NOW, "planner")
    write_feed_file(
        feed,
        schemas.FINDING_UPDATES,
        newer,
        update(6, -(2**40), "acknowledged", NOW, "planner"),
    )
    follow_up.start_finding_status(feed).awaitTermination()
    late = [
        update(9, 1, "reopened", NOW - HOUR),
        update(2, 1, "email_sent", NOW),
        update(7, -(2**40), "reopened", NOW),
    ]
    write_feed_file(
        feed, schemas.FINDING_UPDATES, newer, *late, update(8, 3, "archived", NOW)
    )
    run_with_failure(lambda: follow_up.start_finding_status(feed))
    status = collect_sorted_rows(follow_up.status(feed).read())
    assert status == [(-(2**40), 2, False, False, None), (1, 3, True, True, "planner")]


def test_escalations_are_withdrawn_by_late_news_and_raised_by_the_clock(spark, feed):
    history = [
        make_finding_row(1, severity="CRITICAL"),
        make_finding_row(2, severity="CRITICAL"),
        make_finding_row(3),
    ]
    findings = table(spark, schemas.FINDINGS, history)

    def escalated(now):
        follow_up.start_escalations(
            feed, lambda: findings, clock=lambda: now
        ).awaitTermination()
        return collect_sorted_rows(
            follow_up.escalations(feed).read(), "finding_id", "deadline"
        )

    emailed = {1: NOW - 48 * HOUR, 2: NOW - 47 * HOUR, 3: NOW - 99 * HOUR}
    write_feed_file(
        feed,
        schemas.FINDING_UPDATES,
        *(update(key, key, "email_sent", at) for key, at in emailed.items()),
    )
    assert escalated(NOW) == [(1, NOW)]
    write_feed_file(feed, schemas.FINDING_UPDATES, update(4, 1, "acknowledged", NOW))
    run_with_failure(
        lambda: follow_up.start_escalations(feed, lambda: findings, clock=lambda: NOW)
    )
    assert escalated(NOW) == []
    assert escalated(NOW + HOUR) == [(2, NOW + HOUR)]


def test_an_escalation_appears_on_a_silent_feed(spark, feed):
    findings = table(
        spark, schemas.FINDINGS, [make_finding_row(1, severity="CRITICAL")]
    )
    times = iter([NOW])
    write_feed_file(feed, schemas.FINDING_UPDATES, update(1, 1, "email_sent", NOW))
    query = follow_up.start_escalations(
        replace(feed, every="1 second"),
        lambda: findings,
        clock=lambda: next(times, NOW + 120 * HOUR),
    )
    try:
        while query.isActive and len(query.recentProgress) < 2:
            time.sleep(0.1)
    finally:
        query.stop()
    assert collect_sorted_rows(
        follow_up.escalations(feed).changed_since(0),
        "finding_id",
        upserts.BATCH_ID_COLUMN,
    ) == [(1, 1)]


def test_streamed_expiry_alerts_equal_the_batch_result(spark, feed):
    orders = [
        make_allocation_row(),
        make_allocation_row(),
        make_allocation_row(order="O2"),
        make_allocation_row(status="Closed"),
    ]
    tables = make_supply_tables(
        spark, orders, [holding(expires="2025-12-01", warehouse=name) for name in "AB"]
    )
    for delivery in (orders[:1], orders[1:], []):
        write_feed_file(feed, schemas.ALLOCATIONS, *delivery)
        alerts.start_expiry_alerts(
            feed, tables._asdict().get, clock=lambda: NOW
        ).awaitTermination()
    streamed = collect_sorted_rows(feed.table(alerts.EXPIRY_ALERTS).read())
    assert (
        streamed
        == collect_sorted_rows(expiry_alerts(tables.allocations, tables.inventory, NOW))
        and len(streamed) == 6
    )


def test_a_running_expiry_stream_grades_by_each_days_clock_and_inventory(spark, feed):
    exports = (
        make_supply_tables(
            spark, inventory=[holding(expires="2026-02-13", qty=qty)]
        ).inventory
        for qty in "12"
    )
    times = iter([NOW, NOW + HOUR, NOW + 24 * HOUR])
    for _ in range(3):
        write_feed_file(feed, schemas.ALLOCATIONS, make_allocation_row())
    alerts.start_expiry_alerts(
        feed, lambda name: next(exports), clock=times.__next__
    ).awaitTermination()
    assert collect_sorted_rows(
        feed.table(alerts.EXPIRY_ALERTS).read(), "days_until_expiry", "current_quantity"
    ) == [(90, 2)]


def test_a_crowded_lot_is_salted_in_a_stream_too(spark, feed):
    inventory = make_supply_tables(
        spark,
        inventory=[holding(expires="2025-12-01", qty=str(qty)) for qty in range(600)],
    ).inventory
    write_feed_file(
        feed,
        schemas.ALLOCATIONS,
        make_allocation_row(),
        make_allocation_row(order="O2"),
    )
    alerts.start_expiry_alerts(
        feed, lambda name: inventory, clock=lambda: NOW
    ).awaitTermination()
    assert feed.table(alerts.EXPIRY_ALERTS).read().distinct().count() == 1200


def test_a_watching_stream_takes_files_as_they_land(feed):
    query = visits.start_visit_dedup(replace(feed, every="1 second"))
    try:
        for reports in (1, 2):
            write_feed_file(feed, schemas.VISITS, make_visit_row())
            # The first call may end on a look at the folder that began before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                visits.unique_visits(feed).read(), "reports"
            ) == [(reports,)]
    finally:
        query.stop()


def test_each_delivered_file_is_loaded_once(feed, caplog):
    def deliver_csv(name, *records):
        Path(feed.incoming, name).write_text(
            "\n".join([",".join(SHIPMENT_COLUMN_PARSERS), *records]) + "\n"
        )

    def start():
        return extracts.start_extract_ingest(feed, SHIPMENT_COLUMN_PARSERS)

    # Made-up records; the last two of the first file are malformed on purpose.
    sound = 'T,S1,NA,C1,"two\nlines",3,2025-10-01'
    deliver_csv(
        "1.csv",
        sound,
        "T,S1,X,C2,d,1,2025-01-01,one too many",
        'T,S1,X,C3,d,1,"2025-01-01',
    )
    run_with_failure(start)
    deliver_csv("2.csv", sound, "", "N/A,S2,X,C4,d,2.5")
    start().awaitTermination()
    loaded = feed.table(extracts.INGESTED_ROWS).read()
    assert collect_sorted_rows(aggregate_shipments_by_trial(loaded)) == [
        (None, 1, 0, None),
        ("T", 2, 6, date(2025, 10, 1)),
    ]
    assert "batch 0: 1 rows, 2 records skipped, 1 joined" in caplog.text
