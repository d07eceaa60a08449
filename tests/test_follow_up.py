"""Tests for status updates, the outbox, the risk register and quarantine jobs, including retries and interruptions."""

import json
from datetime import timedelta

import pytest

from shelfward.jobs.follow_up import Outbox, merge_status_updates
from shelfward.jobs.quarantine import (
    quarantine_malformed_records,
    quarantine_unparseable_rows,
)
from shelfward.jobs.register import RiskRegister
from shelfward.runs import Run
from shelfward.schemas import FINDING_UPDATES, FINDINGS
from shelfward.sources.files import Files
from shelfward.sources.findings_table import FindingsTable
from tests.support import (
    NOW,
    make_finding_row,
    holding,
    collect_sorted_rows,
    stopped_at,
    make_supply_tables,
    table,
    update,
    make_visit_row,
)

DAYS = [NOW + timedelta(days=day) for day in range(3)]
STATE_COLUMNS = (
    "id",
    "email_sent",
    "acknowledged",
    "acknowledged_by",
    "acknowledged_at",
)


def test_status_update_merge_is_atomic_and_idempotent(spark, findings):
    manual_ack = {
        "acknowledged": True,
        "acknowledged_by": "planner",
        "acknowledged_at": DAYS[2],
    }
    findings.insert(
        table(
            spark,
            FINDINGS,
            [
                make_finding_row(1),
                make_finding_row(2, DAYS[1], **manual_ack),
                make_finding_row(3, **manual_ack),
            ],
        )
    )
    snapshot = findings.read().toArrow()
    updates_df = table(
        spark,
        FINDING_UPDATES,
        [
            update(11, 1, "acknowledged", DAYS[1], "auditor"),
            update(10, 1, "reopened", DAYS[1]),
            update(12, 1, "reopened", DAYS[0]),
            update(13, 2, "reopened", DAYS[1]),
            update(14, 3, "email_sent", DAYS[0]),
            update(15, 3, "reopened", None),
            update(16, 99, "email_sent", DAYS[0]),
        ],
    )
    with stopped_at(Files, "write_text"):
        merge_status_updates(findings, updates_df)
    assert collect_sorted_rows(findings.read()) == collect_sorted_rows(snapshot)

    assert [merge_status_updates(findings, updates_df) for _ in range(2)] == [3, 0]
    assert collect_sorted_rows(findings.read(), *STATE_COLUMNS) == [
        (1, None, True, "auditor", DAYS[1]),
        (2, None, False, None, None),
        (3, True, True, "planner", DAYS[2]),
    ]
    assert collect_sorted_rows(
        findings.read().drop(*STATE_COLUMNS[1:])
    ) == collect_sorted_rows(snapshot.drop_columns(list(STATE_COLUMNS[1:])))


@pytest.mark.parametrize(
    "stop",
    [(Files, "write_text"), (FindingsTable, "update")],
    ids=["posting", "marking"],
)
def test_outbox_posts_unsent_findings_exactly_once_after_interruption(
    spark, findings, tmp_path, stop
):
    history = [
        make_finding_row(1),
        make_finding_row(2, DAYS[1], email_sent=True),
        make_finding_row(3, DAYS[1], trial_alias=None),
    ]
    history += [
        make_finding_row(finding_id, DAYS[1], severity="CRITICAL", email_sent=False)
        for finding_id in range(10, 70)
    ]
    findings.insert(table(spark, FINDINGS, history))
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    with stopped_at(*stop):
        outbox.send_latest_run(findings)

    for _ in range(2):
        messages_df = outbox.send_latest_run(findings)
        assert collect_sorted_rows(messages_df) == [
            (None, DAYS[1], 1, 0, 3, 3),
            ("T", DAYS[1], 60, 60, 10, 69),
        ]
    assert collect_sorted_rows(
        findings.read().filter("email_sent IS NOT TRUE"), "id"
    ) == [(1,)]


def test_outbox_uses_same_layout_for_small_and_large_messages(spark, tmp_path):
    unsent_rows = [
        make_finding_row(0, trial_alias="small"),
        *(make_finding_row(finding_id) for finding_id in range(1, 25_001)),
    ]
    Outbox(spark, str(tmp_path)).post(table(spark, FINDINGS, unsent_rows), Run(NOW))
    messages, entries = (
        [
            json.loads(line)
            for path in sorted(tmp_path.glob(f"*/*/{dataset}/*.json"))
            for line in path.open()
        ]
        for dataset in ("messages", "entries")
    )
    message_fields = {"run_timestamp": "2025-11-13T08:00:00.000000Z"}
    assert sorted(messages, key=lambda message: message["message_id"]) == [
        {"message_id": 0, "trial_alias": "small", "total_entries": 1} | message_fields,
        {"message_id": 1, "trial_alias": "T", "total_entries": 25_000} | message_fields,
    ]
    entry_fields = {
        "alert_type": "EXPIRY_ALERT",
        "severity": "HIGH",
        "recommended_action": None,
    }
    assert entries == [
        {"message_id": min(finding_id, 1), "id": finding_id} | entry_fields
        for finding_id in range(25_001)
    ]


def test_register_merge_is_idempotent_and_handles_out_of_order_runs(spark, tmp_path):
    register = RiskRegister(spark, str(tmp_path))
    runs = [
        [make_finding_row(9, DAYS[0]), make_finding_row(8, DAYS[0], trial_alias=None)],
        [make_finding_row(7, DAYS[1])],
        [make_finding_row(1, DAYS[2]), make_finding_row(2, DAYS[2], severity=None)],
    ]

    def merge_runs(*days):
        return register.merge(
            table(spark, FINDINGS, [row for day in days for row in runs[day]])
        )

    def read_state():
        return collect_sorted_rows(
            register.read().drop(
                "alert_type", "location", "batch_lot", "material_description"
            )
        )

    assert merge_runs(0)
    with stopped_at(Files, "write_text"):
        merge_runs(2)
    assert read_state() == [
        (None, DAYS[0], DAYS[0], 1, "HIGH", 8, True),
        ("T", DAYS[0], DAYS[0], 1, "HIGH", 9, True),
    ]
    assert [merge_runs(2), merge_runs(0, 1), merge_runs(1, 2)] == [True, True, False]
    assert read_state() == [
        (None, DAYS[0], DAYS[0], 1, "HIGH", 8, False),
        ("T", DAYS[0], DAYS[2], 3, None, 2, True),
    ]


def test_unparseable_rows_are_quarantined_intact_with_reason(spark, tmp_path):
    inventory = [
        holding("fine"),
        holding("missing", None, None),
        holding("both", "TBD", "12 EA"),
    ]
    folder = quarantine_unparseable_rows(
        make_supply_tables(
            spark, [], inventory, [make_visit_row(), make_visit_row(day="")]
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/inventory"),
        "lot_number",
        "warehouse_name",
        "reason",
    ) == [("both", "W", "unreadable expiration_date, unreadable actual_qty")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/visits"), "visit_date", "reason"
    ) == [("", "unreadable visit_date")]


def test_malformed_records_are_quarantined_by_file(spark, tmp_path):
    files_df = table(
        spark,
        "file_name string, header_line string",
        [("a b.csv", 'x,"y, z"'), ("b.txt", "x")],
    )
    # Synthetic records with intentionally malformed cases.
    record_texts = ['1,"2\n3"', "", "1", "1,2,3", '1,"2""', '5" vial,"a"b']
    records = [
        (record_id, name, text)
        for name in ("a b.csv", "b.txt")
        for record_id, text in enumerate(record_texts)
    ]
    malformed_df = quarantine_malformed_records(
        files_df,
        table(spark, "record_id bigint, file_name string, record_text string", records),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        malformed_df, "record_id", "found_fields", "problem", "fails_file"
    ) == [
        (2, 1, "too_few", False),
        (3, 3, "too_many", True),
        (4, None, "unclosed_quote", True),
    ]
    assert [path.name for path in tmp_path.glob("*/file_name=*")] == [
        "file_name=a b.csv"
    ]
