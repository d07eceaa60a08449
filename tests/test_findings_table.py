"""Tests for the findings table: column defaults, validation, retries and interrupted writes."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfward.errors import ConcurrentWriteError, InputError, FindingsValidationError
from shelfward.operators.alerts import RISK_KEY_COLUMNS
from shelfward.plans.steps_sql import DETAILS_JSON
from shelfward.runs import Run, utc_now
from shelfward.schemas import FINDINGS
from shelfward.sources.files import Files
from shelfward.sources.findings_table import FindingsTable
from shelfward.sources.publishing import VersionedFolder
from shelfward.sources.tables import parquet_table
from tests.support import NOW, make_finding_row, collect_sorted_rows, stopped_at, table

TOMORROW = NOW + timedelta(days=1)


def make_alerts_df(spark, count):
    return table(
        spark, "alert_type string, severity string", [("EXPIRY_ALERT", "HIGH")] * count
    )


def test_history_insert_is_lossless_and_idempotent(spark, database, odd_folder):
    history_df = parquet_table(spark, odd_folder, "findings_history")
    findings = FindingsTable(spark, database, enforce_widths=False)
    assert findings.create()
    assert findings.insert(history_df) == history_df.count()
    assert not findings.create()
    assert findings.insert(history_df) == 0
    assert findings.read().schema.simpleString() == FINDINGS.simpleString()
    assert collect_sorted_rows(findings.read()) == collect_sorted_rows(history_df)


def test_run_inserted_in_overlapping_batches_is_complete(spark, findings):
    batches = [
        [make_finding_row(1), make_finding_row(2), make_finding_row(9, TOMORROW)],
        [make_finding_row(2), make_finding_row(3), make_finding_row(4)],
        [make_finding_row(4)],
    ]
    assert [findings.insert(table(spark, FINDINGS, batch)) for batch in batches] == [
        3,
        2,
        0,
    ]
    assert collect_sorted_rows(findings.read(), "id", "run_timestamp") == [
        (1, NOW),
        (2, NOW),
        (3, NOW),
        (4, NOW),
        (9, TOMORROW),
    ]


def test_sql_insert_applies_column_defaults(spark, findings):
    spark.sql(
        f"INSERT INTO {findings.name} (id, alert_type, run_key) VALUES (1, 'EXPIRY_ALERT', 'by_hand')"
    )
    stored = findings.read().first()
    assert (
        (stored.email_sent, stored.acknowledged) == (False, False)
        and stored.created_at
        and stored.run_timestamp
    )


def test_insert_fills_missing_columns_with_defaults(spark, findings):
    start_time = utc_now()
    findings.insert(make_alerts_df(spark, 2))
    stored = findings.read().toArrow()
    assert collect_sorted_rows(
        stored, "id", "email_sent", "acknowledged", "location"
    ) == [(n, False, False, None) for n in (1, 2)]
    assert all(
        start_time <= ts <= utc_now()
        for row in collect_sorted_rows(stored, "run_timestamp", "created_at")
        for ts in row
    )


@pytest.mark.parametrize(
    ("bad_row", "complaint"),
    [
        (make_finding_row(9, alert_type=None), "1 rows lack alert_type"),
        (make_finding_row(None), "1 rows lack id"),
        (make_finding_row(9, at=None), "1 rows lack run_timestamp"),
        (make_finding_row(9, location="é" * 201), "location of over 200 characters"),
        (make_finding_row(5), "id that is taken"),
        (make_finding_row(8), "id that is taken"),
    ],
)
def test_insert_rejects_entire_batch_with_invalid_row(
    spark, findings, bad_row, complaint
):
    findings.insert(table(spark, FINDINGS, [make_finding_row(5, TOMORROW)]))
    with pytest.raises(FindingsValidationError, match=complaint):
        findings.insert(
            table(spark, FINDINGS, [make_finding_row(8, location="é" * 200), bad_row])
        )
    assert collect_sorted_rows(findings.read(), "id") == [(5,)]


def test_append_stores_new_runs_and_skips_retries(spark, findings):
    findings.insert(
        table(spark, FINDINGS, [make_finding_row(40, NOW - timedelta(days=1))])
    )
    assert (
        findings.append_run(make_alerts_df(spark, 3).repartition(2), Run(NOW)).saved
        == 3
    )
    assert findings.append_run(make_alerts_df(spark, 3), Run(NOW)).saved == 0
    assert findings.append_run(make_alerts_df(spark, 1), Run(TOMORROW)).saved == 1
    assert collect_sorted_rows(findings.read(since=NOW), "id", "run_timestamp") == [
        (41, NOW),
        (42, NOW),
        (43, NOW),
        (44, TOMORROW),
    ]
    assert collect_sorted_rows(findings.read(until=NOW), "id") == [(40,)]
    assert findings.latest_run() == Run(TOMORROW)


def test_run_without_alerts_writes_no_files(spark, findings, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    assert findings.append_run(make_alerts_df(spark, 0), Run(NOW)).saved == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_interrupted_append_commits_no_rows_and_can_be_retried(spark, findings):
    with stopped_at(Files, "write_text"):
        findings.append_run(make_alerts_df(spark, 2), Run(NOW))
    assert findings.read().count() == 0
    assert findings.append_run(make_alerts_df(spark, 2), Run(NOW)).saved == 2
    assert collect_sorted_rows(findings.read(), "id") == [(1,), (2,)]


def test_create_restores_dropped_table_from_storage(spark, findings):
    findings.append_run(make_alerts_df(spark, 2), Run(NOW))
    findings.update(table(spark, "id bigint", [[2]]), {"email_sent": F.lit(True)})
    spark.sql(f"DROP TABLE {findings.name}")
    assert findings.create()
    assert collect_sorted_rows(findings.read(), "id", "email_sent") == [
        (1, False),
        (2, True),
    ]


def test_update_rewrites_only_changed_run_partitions(spark, findings):
    findings.insert(
        table(
            spark,
            FINDINGS,
            [
                make_finding_row(1, email_sent=True),
                make_finding_row(2, TOMORROW),
                make_finding_row(3, TOMORROW),
            ],
        )
    )
    files_before = collect_sorted_rows(
        findings.read_run(Run(NOW)).select(F.input_file_name())
    )
    assert (
        findings.update(
            table(spark, "id bigint", [[1], [2], [99]]), {"email_sent": F.lit(True)}
        )
        == 1
    )
    assert collect_sorted_rows(findings.read(), "id", "email_sent") == [
        (1, True),
        (2, True),
        (3, None),
    ]
    assert (
        collect_sorted_rows(findings.read_run(Run(NOW)).select(F.input_file_name()))
        == files_before
    )


def test_missing_or_incompatible_table_raises_input_error(spark, database):
    with pytest.raises(InputError, match="create it first"):
        FindingsTable(spark, database).append_run(make_alerts_df(spark, 1), Run(NOW))
    spark.range(1).write.saveAsTable(f"{database}.findings")
    with pytest.raises(InputError, match="not a findings table"):
        FindingsTable(spark, database).create()


def test_concurrent_write_rejects_second_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.next_version() as stale_version:
        spark.range(1).write.parquet(stale_version.path)
        with folder.next_version() as concurrent_version:
            concurrent_version.notes["writer"] = "faster"
    assert folder.notes() == {"writer": "faster"}
