"""Test plans on small inputs against hand-computed results, covering boundaries, ties, duplicates and nulls."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from shelfward.jobs.questions import PREDEFINED_QUESTIONS
from shelfward.operators.column_links import find_join_candidates
from shelfward.operators.enrollment import plan_attainment
from shelfward.operators.reconciliation import reconcile_gateway_stock
from shelfward.operators.shipments import SHIPMENT_COLUMN_PARSERS, normalize_shipments
from shelfward.plans import (
    catalog,
    demand,
    detection,
    extension,
    history,
    orders,
    quality,
    stock,
)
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
RUNS = [NOW - timedelta(days=days) for days in (9, 8, 2, 1)]
# Weekly demand, in packages, for a trial with one visit per month.
RATE = 2 / 4.33


@pytest.fixture
def run(spark, empty_folder, tmp_path):
    """Run a plan on the given rows and return sorted results. Omitted tables are empty; omitted columns are null."""

    def run_plan(plan, *columns, **tables):
        for name in catalog.ALL_TABLES:
            schema = pq.read_schema(f"{empty_folder}/{name}.parquet")
            assert all(set(row) <= set(schema.names) for row in tables.get(name, []))
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return collect_sorted_rows(plan(spark, str(tmp_path)), *columns)

    return run_plan


def make_order_row(
    order_number="O1", placed=None, requested=None, delivered=None, **overrides
):
    dates = {
        "order_date": placed,
        "requested_delivery_date": requested,
        "actual_delivery_date": delivered,
    }
    return {
        "order_number": order_number,
        "trial_alias": "T",
        "status": "Created",
        **dates,
        **overrides,
    }


def make_enrollment_row(counts, year=2025, **overrides):
    return {
        "trial_alias": "T",
        "country": "C",
        "site_id": "S",
        "report_year": year,
        "monthly_counts": counts,
        **overrides,
    }


def make_usage_decision_row(lot, code, decision_date):
    return {
        "batch_number": lot,
        "usage_decision_code": code,
        "usage_decision_date": decision_date,
    }


def make_filing_row(trial, country="C", **overrides):
    defaults = {
        "type_v": "Shelf-Life Extension",
        "status_v": "Approved",
        "approved_date_c": "2025-02-03",
    }
    return {
        "clinical_study_v": trial,
        "country": country,
        "filename_v": f"{trial}.pdf",
        **defaults,
        **overrides,
    }


def make_string_df(spark, columns, rows):
    return table(spark, ", ".join(f"`{name}` string" for name in columns), rows)


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    inventory = [
        holding(expires="2025-12-13", warehouse=None),
        holding("L2", qty="20", trial_alias=None),
    ]
    assert run(
        detection.alert_rollup,
        allocations=2 * [make_allocation_row()],
        inventory=inventory,
    ) == [
        ("all", None, None, 3, 2, 1, 0, 2, 1),
        ("location", None, "W", 1, 0, 1, 0, 0, 1),
        ("location", "T", None, 2, 2, 0, 0, 2, 0),
        ("trial", None, None, 1, 0, 1, 0, 0, 1),
        ("trial", "T", None, 2, 2, 0, 0, 2, 0),
    ]


def test_urgent_lots_are_ranked_by_days_then_order_count_then_name(run):
    expiry_days = [
        ("gone", 13),
        ("a", 14),
        ("B", 14),
        ("c", 14),
        ("d", 13),
        ("d", 20),
        ("e", 21),
        ("f", 22),
    ]
    inventory = [
        holding(lot, f"2025-11-{day}", warehouse=None) for lot, day in expiry_days
    ]
    allocations = [
        *(make_allocation_row(lot) for lot, _ in expiry_days),
        make_allocation_row("c", "O2"),
        make_allocation_row("a"),
        make_allocation_row("a", None),
    ]
    actual = [
        row[1:]
        for row in run(
            detection.most_urgent_lots, allocations=allocations, inventory=inventory
        )
    ]
    assert actual == [
        (1, "c", 0, 2),
        (2, "B", 0, 1),
        (3, "a", 0, 1),
        (4, "d", 6, 1),
        (5, "e", 7, 1),
    ]


def test_tied_trials_share_a_rank_and_leave_a_gap(run):
    inventory = [
        holding("L0", qty="10", trial_alias="A"),
        holding(expires="2025-12-01", trial_alias="B"),
    ]
    inventory += [holding("L0", trial_alias=trial) for trial in ("C", "D", None)]
    tables = {
        "allocations": [make_allocation_row(trial_alias="B")],
        "inventory": inventory,
        "visits": [make_visit_row("C")],
    }
    assert run(detection.trial_risk_scorecard, **tables) == [
        ("A", 0, 1, 1, 1.0, 0, 0, 1),
        ("B", 1, 0, 1, None, 0, 1, 1),
        ("C", 0, 0, 0, None, 1, 0, 3),
        ("D", 0, 0, 0, None, 0, 0, 4),
    ]


def test_run_trend_fills_missing_trials_with_zero(run):
    findings = [
        make_finding_row(1, RUNS[0], severity="CRITICAL"),
        make_finding_row(2, RUNS[0]),
        make_finding_row(3, RUNS[2], trial_alias=None),
    ]
    assert run(history.findings_run_trend, findings_history=findings) == [
        (None, RUNS[0], 0, 0, None),
        (None, RUNS[2], 1, 0, 1),
        ("T", RUNS[0], 2, 1, None),
        ("T", RUNS[2], 0, 0, -2),
    ]


def test_last_order_status_uses_latest_run_then_highest_id(run):
    findings = [
        make_finding_row(
            9,
            RUNS[0],
            details='{"order_id": "A", "order_status": "Created"}',
            batch_lot="L1",
        ),
        make_finding_row(
            1,
            RUNS[1],
            details='{"order_id": "A", "order_status": "Released"}',
            batch_lot="L1",
        ),
        make_finding_row(2, RUNS[1], details='{"order_id": "A", "x": 1, "x": 2}'),
        make_finding_row(3, details='{"order_id": 7}'),
        make_finding_row(
            4, details='{"order_id": "A"}', alert_type="SHORTFALL_PREDICTION"
        ),
    ]
    assert run(history.findings_by_order, findings_history=findings) == [
        ("A", 3, 1, 2, RUNS[0], RUNS[1], None)
    ]


def test_alert_changes_compare_highest_previous_and_current_severity(run):
    risk_fields = {
        "alert_type": "SHORTFALL_PREDICTION",
        "material_description": "Tablets",
    }
    previous_severities = [
        ("a", "MEDIUM"),
        ("b", "MEDIUM"),
        ("b", "CRITICAL"),
        (None, "HIGH"),
        ("d", "high"),
        ("e", "HIGH"),
    ]
    findings = [
        make_finding_row(
            i, RUNS[1], location=location, severity=severity, **risk_fields
        )
        for i, (location, severity) in enumerate(previous_severities)
    ]
    assert run(
        history.alert_changes_since_last_run,
        *("location", "severity_before", "severity_now", "movement"),
        findings_history=[
            *findings,
            make_finding_row(9, RUNS[0], location="d", **risk_fields),
        ],
        inventory=[
            holding(qty="20", warehouse=location) for location in ("a", "b", None, "d")
        ],
    ) == [
        (None, "HIGH", "HIGH", "same"),
        ("a", "MEDIUM", "HIGH", "worse"),
        ("b", "CRITICAL", "HIGH", "better"),
        ("d", None, "HIGH", "new"),
        ("e", "HIGH", None, "gone"),
    ]


def test_risk_episode_ends_when_absent_from_a_run_but_spans_days_without_runs(run):
    findings = [
        make_finding_row(1, RUNS[0]),
        make_finding_row(2, RUNS[2]),
        make_finding_row(3, RUNS[3]),
        make_finding_row(4, RUNS[3], severity="CRITICAL"),
    ]
    findings += [
        make_finding_row(5, RUNS[1], trial_alias=None),
        make_finding_row(6, RUNS[2], trial_alias=None),
    ]
    columns = (
        "trial_alias",
        "first_run",
        "last_run",
        "runs",
        "first_critical",
        "ongoing",
    )
    assert run(history.risk_episodes, *columns, findings_history=findings) == [
        (None, RUNS[1], RUNS[2], 2, None, False),
        ("T", RUNS[0], RUNS[0], 1, None, False),
        ("T", RUNS[2], RUNS[3], 2, RUNS[3], True),
    ]


def test_latency_uses_earliest_stored_or_streamed_acknowledgement(run):
    findings = [
        make_finding_row(1, acknowledged_at=NOW + 9 * HOUR),
        make_finding_row(2, acknowledged_at=NOW - HOUR),
    ]
    updates = [
        update(1, 1, "acknowledged", NOW + 2 * HOUR),
        *2 * [update(2, 3, "acknowledged", NOW + 12 * HOUR)],
    ]
    assert run(
        history.acknowledgement_latency,
        findings_history=[
            *findings,
            make_finding_row(3),
            make_finding_row(4),
            make_finding_row(5, severity=None),
        ],
        finding_updates=[
            *updates,
            update(3, 3, "reopened", NOW),
            update(4, 4, "acknowledged", None),
        ],
    ) == [
        ("EXPIRY_ALERT", None, 1, 0, None, None),
        ("EXPIRY_ALERT", "HIGH", 4, 3, 2.0, approx(10.0)),
    ]


def test_expiry_exposure_does_not_double_count_stock_with_multiple_orders(run):
    stock_rows = [
        ("L1", "2025-11-13", "0.1"),
        ("L1", "2025-11-13", "0.2"),
        (None, "2025-11-14", "4"),
    ]
    stock_rows += [
        ("L2", "2025-12-14", "x"),
        ("L2", "2026-02-12", "-5"),
        ("L1", "2026-02-13", "6"),
    ]
    inventory = [holding(*row) for row in stock_rows]
    allocations = [
        make_allocation_row(),
        make_allocation_row(order="O2"),
        make_allocation_row(None),
        make_allocation_row("L2", status="Closed"),
    ]
    assert run(stock.expiry_exposure, inventory=inventory, allocations=allocations) == [
        ("T", "CRITICAL", 0, 0, 4),
        ("T", "EXPIRED", 1, 0.3, 0),
        ("T", "HIGH", 1, 0, 0),
        ("T", "MEDIUM", 1, 0, -5),
    ]


def test_stockout_requires_known_non_positive_stock_and_active_trial(run):
    stock_rows = [
        ("zero", "2"),
        ("zero", "-2"),
        ("below", "-1"),
        ("unknown", "n/a"),
        ("full", "7"),
    ]
    inventory = [
        holding(qty=qty, warehouse=location, trial_alias=None)
        for location, qty in stock_rows
    ] + [holding(qty="0")]
    assert run(
        stock.current_stockouts,
        inventory=inventory,
        visits=[make_visit_row(None), make_visit_row(day="2025-08-12")],
    ) == [
        (None, "below", "Tablets", -1, 1, RATE, 7),
        (None, "zero", "Tablets", 0, 1, RATE, 7),
    ]


def test_stock_is_usable_through_ship_by_date(run):
    inventory = [
        holding(expires="2025-11-23", qty=qty, dnsa=days)
        for qty, days in (("79", 10), ("1", 11))
    ]
    inventory += [
        holding(qty="80", warehouse="enough"),
        holding(qty="-1", warehouse="X"),
    ]
    inventory += [holding(qty="5", warehouse="X", package_status="usable")]
    assert run(stock.usable_stock_cover, inventory=inventory) == [
        ("T", "W", "Tablets", 80, 79, 10, 7.9, True),
        ("T", "X", "Tablets", 4, 0, 10, 0, False),
    ]


def test_country_stock_cover_includes_every_trial_material(run):
    inventory = [
        holding(qty="4", country="A"),
        holding(qty="-1", country="A", material_number="N"),
    ]
    inventory += [
        holding(country="B", material_number=material) for material in ("O", None)
    ]
    visits = [
        make_visit_row(day="2025-08-13", country="A"),
        make_visit_row(day="2025-08-12", country="B"),
        make_visit_row(),
    ]
    assert run(stock.country_stock_cover, inventory=inventory, visits=visits) == [
        ("T", "A", "M", 4, RATE, 4 / RATE, None),
        ("T", "A", "N", 0, RATE, 0, "CRITICAL"),
        ("T", "A", "O", 0, RATE, 0, "CRITICAL"),
    ]


def test_booked_visits_are_prioritized_by_date_then_patient(run):
    bookings = [
        ("z", "2025-11-13"),
        ("z", "2025-11-13"),
        ("a", "2025-11-14"),
        ("B", "2025-11-14"),
        ("y", "2025-11-12"),
    ]
    assert run(
        stock.booked_visits_at_risk,
        inventory=[
            holding(qty="4", country="A"),
            holding(qty="3.5", country="A", material_number="K"),
        ],
        visits=[
            make_visit_row("T", patient, day, country="A")
            for patient, day in (*bookings, (None, "2025-11-13"))
        ],
    ) == [
        ("T", "A", "B", date(2025, 11, 14), 2, ["K"]),
        ("T", "A", "a", date(2025, 11, 14), 3, ["K", "M"]),
    ]


def test_replenishment_covers_shortfall_remaining_after_transfers(run):
    inventory = [holding(qty="5.25", country=country) for country in "BA"]
    inventory += [
        holding(qty=qty, warehouse=location)
        for qty, location in (("110", "rich"), ("79", "X"), ("1", None))
    ]
    timelines = [
        {"country_name": "A", "ip_timeline": lead_time}
        for lead_time in ("9 days", "3 days")
    ]
    assert run(
        stock.replenishment_orders, inventory=inventory, shipping_timelines=timelines
    ) == [
        ("T", "W", "Tablets", "CRITICAL", date(2025, 11, 20), 70, 30, 40, "A", 9, -2),
        ("T", "X", "Tablets", "MEDIUM", date(2026, 1, 7), 1, 0, 1, None, None, None),
    ]


def test_invalid_counts_do_not_shift_months_and_revisions_are_not_summed(run):
    rates = [
        make_enrollment_row(" 3 ,n/a,0,-1,,,,,,,1234567890,7,9"),
        make_enrollment_row("2,1.0"),
        make_enrollment_row("5", year=None),
        make_enrollment_row(None),
    ]
    actual = run(
        demand.enrollment_by_month, "month_number", "enrolled", enrollment_rates=rates
    )
    assert actual == [(1, 3), (3, 0), (12, 7)]


def test_enrollment_demand_uses_last_three_full_months(run):
    rates = [
        make_enrollment_row(",,,,,,50,1,,2,50", trial_alias=None),
        make_enrollment_row(",,,,,,,0,0,0"),
    ]
    inventory = [
        holding(qty=qty, warehouse=qty, trial_alias=None)
        for qty in ("0", "9", "36", "37")
    ]
    assert run(
        demand.enrollment_shortfall,
        enrollment_rates=rates,
        inventory=[*inventory, holding(qty="1")],
    ) == [
        (None, "36", "Tablets", 36, 3, 20 / 4.33, approx(7.794), "MEDIUM"),
        (None, "9", "Tablets", 9, 3, 20 / 4.33, approx(1.9485), "CRITICAL"),
    ]


def test_enrollment_spike_baseline_spans_year_boundary(run):
    rates = [
        make_enrollment_row(",,,,,,,,50,4,,5", 2024),
        make_enrollment_row("3"),
        make_enrollment_row("3", site_id="S2"),
    ]
    rates += [
        make_enrollment_row("1,4", trial_alias="few"),
        make_enrollment_row("10,6", trial_alias="mild"),
    ]
    assert run(demand.enrollment_spikes, enrollment_rates=rates) == [
        ("T", 2025, 1, 6, 9, 2.0)
    ]


def test_backtest_forecast_uses_only_visits_reported_by_cutoff(run):
    cutoff = NOW.replace(month=9, day=1)
    visit_reports = [
        ("2025-06-01", cutoff),
        ("2025-10-27", cutoff),
        ("2025-05-31", cutoff),
        ("2025-08-01", cutoff + HOUR),
    ]
    visits = [
        make_visit_row(day=day, reported_at=reported_at)
        for day, reported_at in (
            *visit_reports,
            ("2025-09-01", None),
            ("2025-10-26", NOW),
        )
    ]
    assert run(demand.demand_backtest, visits=visits) == [
        ("T", date(2025, 9, 1), 2, RATE, 0.5, 0.5 / RATE)
    ]


def test_ship_by_date_is_checked_against_latest_requested_date(run):
    inventory = [
        holding(expires="2025-12-11", dnsa=10),
        holding(expires="2025-12-05"),
        holding("old", "2025-11-12"),
    ]
    allocations = [
        make_allocation_row(),
        make_allocation_row(),
        make_allocation_row(order="just"),
        make_allocation_row("old", "unknown"),
        make_allocation_row("absent"),
    ]
    order_rows = [
        make_order_row(requested="2025-11-20"),
        make_order_row(requested="2025-12-03"),
        make_order_row("just", requested="2025-12-01"),
    ]
    assert run(
        orders.orders_past_ship_by_date,
        inventory=inventory,
        allocations=allocations,
        distribution_orders=order_rows,
    ) == [
        ("O1", "L1", date(2025, 12, 1), date(2025, 12, 3), 2),
        ("unknown", "old", date(2025, 11, 12), date(2025, 11, 13), 1),
    ]


def test_overdue_orders_are_bucketed_by_age(run):
    order_rows = [
        make_order_row(f"O{age}", requested=str(NOW.date() - timedelta(age)))
        for age in (0, 1, 29, 30, 60, 90, 91, 200)
    ]
    order_rows += [
        make_order_row("O200", delivered="TBD"),
        make_order_row("O91", requested="2025-11-12", status="Closed", trial_alias="A"),
    ]
    assert run(orders.overdue_order_aging, distribution_orders=order_rows) == [
        ("A", "91+", 1, 91),
        ("T", "1-29", 2, 29),
        ("T", "30-59", 1, 30),
        ("T", "60-90", 2, 90),
    ]


def test_delivery_performance_deduplicates_rows_and_computes_exact_median(run):
    order_rows = [
        make_order_row("O1", "2025-03-10", "2025-03-11", f"2025-03-{day:02d}")
        for day in (9, 10, 11, 14, 25, 25, 32)
    ]
    assert run(orders.delivery_performance, distribution_orders=order_rows) == [
        ("T", "2025-03", 4, 2, 5.0, 2.5)
    ]


def test_lot_release_uses_latest_then_strictest_decision_as_of_order_date(run):
    decisions = [
        make_usage_decision_row("L1", code, "2025-03-10") for code in "ACB"
    ] + [make_usage_decision_row("L1", "A", "2025-03-11")]
    decisions += [
        make_usage_decision_row("L2", "B", "2025-01-01"),
        make_usage_decision_row("L2", "c", "2025-02-01"),
        make_usage_decision_row("L3", "A", "TBD"),
    ]
    assert run(
        orders.lot_release_at_order,
        *("batch_lot", "decision_code", "decided_on", "released"),
        allocations=[
            make_allocation_row(lot, status="Closed")
            for lot in ("L1", "L1", "L2", "L3")
        ]
        + [make_allocation_row(order="O2")],
        distribution_orders=[
            make_order_row(placed="2025-03-12"),
            make_order_row(placed="2025-03-10"),
        ],
        inspection_lots=decisions,
    ) == [
        ("L1", "C", date(2025, 3, 10), False),
        ("L2", "B", date(2025, 1, 1), True),
        ("L3", None, None, False),
    ]


def test_width_check_measures_code_points_and_counts_every_alert(run):
    inventory = [
        holding(qty="1", warehouse=location, description=" " * 501)
        for location in ("😀" * 200, None)
    ]
    assert run(quality.findings_width_check, inventory=inventory) == [
        ("alert_type", 50, 20, 0, True),
        ("batch_lot", 100, None, 0, True),
        ("location", 200, 200, 0, True),
        ("material_description", 500, 501, 2, False),
        ("severity", 20, 8, 0, True),
        ("trial_alias", 100, 1, 0, True),
    ]


def test_trial_name_resolves_to_closest_match_with_lexicographic_tiebreak(run):
    assert run(
        quality.trial_name_resolution,
        inventory=[holding(trial_alias=name) for name in ("AB-12", "AB-13", "--")],
        enrollment_rates=[
            make_enrollment_row("1", trial_alias=name)
            for name in ("ab 13_v2", "AB1", None)
        ],
        submissions=[make_filing_row(name) for name in ("AB-133", "BA-12", "?")],
    ) == [
        ("?", None, None, 0),
        ("AB-133", "AB-13", 1, 1),
        ("AB1", "AB-12", 1, 2),
        ("BA-12", None, None, 0),
        ("ab 13_v2", "AB-13", 0, 1),
    ]


def test_lot_is_over_allocated_only_when_allocations_exceed_stock(run):
    allocations = 2 * [make_allocation_row("exact"), make_allocation_row("short")]
    allocations += [
        make_allocation_row("vague"),
        make_allocation_row("new", allocated_qty=None),
    ]
    inventory = [
        holding("exact", qty="2"),
        holding("short", qty="1.5"),
        holding("vague", qty="12 EA"),
    ]
    assert run(
        quality.allocation_stock_reconciliation,
        allocations=allocations,
        inventory=inventory,
    ) == [
        ("new", 1, 0, None, "unknown_lot"),
        ("short", 1, 2, 1.5, "over_allocated"),
        ("vague", 1, 1, 0, "over_allocated"),
    ]


def test_order_is_open_in_a_source_if_any_row_is_open(run):
    allocations = [
        make_allocation_row(order="a"),
        make_allocation_row(order="a", status="Closed"),
        make_allocation_row(order="b", status=None),
    ]
    assert run(
        quality.order_status_reconciliation,
        allocations=[
            *allocations,
            make_allocation_row(order="c", status="Closed"),
            make_allocation_row(order=None),
        ],
        distribution_orders=[
            make_order_row("a"),
            make_order_row("b"),
            make_order_row("d"),
        ],
    ) == [
        ("b", False, True, "status_differs"),
        ("c", False, None, "not_in_report"),
        ("d", None, True, "not_allocated"),
    ]


def test_detects_lots_with_conflicting_spellings_or_expiry_dates(run):
    inventory = [
        holding("l1\xa0", "TBD"),
        holding("\tL1", None),
        holding("L2"),
        holding("L2", "2031-01-01"),
    ]
    inventory += [holding(lot) for lot in ("L3", "L3", "é", "É", " ", "")]
    assert run(quality.lot_record_conflicts, inventory=inventory) == [
        ("L1", 2, 0, None, None),
        ("L2", 1, 2, date(2030, 1, 1), date(2031, 1, 1)),
    ]


def test_reports_only_alerts_missed_due_to_formatting(run):
    allocations = [
        make_allocation_row(),
        make_allocation_row("l1 ", "lot"),
        make_allocation_row("L1", "status", "released"),
    ]
    assert run(
        quality.alerts_hidden_by_spelling,
        *(
            "order_id",
            "batch_lot",
            "lot_misspelt",
            "status_misspelt",
            "days_until_expiry",
        ),
        allocations=[
            *allocations,
            make_allocation_row("l1", "done", "closed"),
            make_allocation_row("l2", "lasting"),
        ],
        inventory=[holding(expires="2026-02-12"), holding("L2", "2026-02-13")],
    ) == [("lot", "L1", True, False, 90), ("status", "L1", False, True, 90)]


def test_misspelled_approval_requires_unambiguous_trial_match(run):
    markets = [
        ("AB-12", "hidden"),
        ("AB-12", "known"),
        ("AB-12", "refused"),
        ("AB-12", "vague"),
        ("AB-13", None),
    ]
    filings = [
        make_filing_row("ab 12", "hidden"),
        make_filing_row("ab 12", "known"),
        make_filing_row("AB-12", "known"),
        make_filing_row("AB1", "vague"),
    ]
    assert run(
        extension.approvals_hidden_by_spelling,
        inventory=[
            holding(trial_alias=trial, country=country) for trial, country in markets
        ],
        submissions=[
            *filings,
            make_filing_row("ab 12", "refused", submission_outcome="Refused"),
            make_filing_row("ab 13", None),
        ],
    ) == [("AB-12", "hidden", "ab 12.pdf", date(2025, 2, 3))]


def test_predefined_questions_include_matches_and_exclude_near_misses(run):
    def make_row_pair(make_row, matching_value, non_matching_value):
        return [make_row("yes", matching_value), make_row("no", non_matching_value)]

    answers = run(
        catalog.adhoc_catalog_questions,
        *("question", "subject"),
        inventory=make_row_pair(holding, "2025-11-12", "2025-11-13"),
        allocations=make_row_pair(
            lambda name, status: make_allocation_row("bad", name, status),
            "Created",
            "Closed",
        ),
        distribution_orders=make_row_pair(
            lambda name, day: make_order_row(name, requested=day),
            "2025-11-20",
            "2025-11-21",
        ),
        inspection_lots=[make_usage_decision_row("bad", "C", None)]
        + make_row_pair(
            lambda lot, day: {"batch_number": lot, "start_date": day},
            "2025-10-13",
            "2025-10-14",
        ),
        submissions=make_row_pair(
            lambda name, outcome: make_filing_row(name, submission_outcome=outcome),
            "Questions Open",
            None,
        ),
        visits=[
            make_visit_row(day="2025-11-14"),
            *make_row_pair(
                lambda name, day: make_visit_row(name, day=day),
                "2025-11-14",
                "2025-11-13",
            ),
        ],
        enrollment_rates=make_row_pair(
            lambda site, country: make_enrollment_row(
                "1", site_id=site, country=country
            ),
            "far",
            "near",
        ),
        shipping_timelines=[{"country_name": "near"}],
        findings_history=make_row_pair(
            lambda name, i: make_finding_row(
                i, RUNS[i], trial_alias=name, severity="CRITICAL"
            ),
            1,
            0,
        ),
    )
    assert answers == sorted(
        (question.text, "yes") for question in PREDEFINED_QUESTIONS
    )


def test_join_candidates_use_directional_value_overlap(spark):
    lots_df = make_string_df(
        spark,
        ["lot no.", "day"],
        [("a", "2025-01-01"), ("b", "2025-01-01"), ("c", None)],
    )
    lines_df = make_string_df(
        spark,
        ["value", "day"],
        [(lot, "2025-01-01") for lot in ("a", "a", "x", "x", "", None)],
    )
    result_df = find_join_candidates(
        {"lots": lots_df, "lines": lines_df, "numbers": spark.range(3)}
    )
    assert collect_sorted_rows(result_df) == [
        ("lines", "value", "lots", "lot no.", 2, 3, 1, 0.5, 2, True)
    ]


def test_plan_attainment_sums_only_integer_values(spark):
    columns = [
        "trial_alias",
        "country_name",
        *(f"total_enrolled_{name}" for name in ("forecast", "planned", "actual")),
    ]
    rows = [
        *2 * [("T", "A", "1.5", "4", "1")],
        ("T", None, None, "x", "4"),
        (None, "B", "3", "0", "2"),
    ]
    result_df = plan_attainment(make_string_df(spark, columns, rows))
    assert collect_sorted_rows(result_df) == [
        (None, 1, 3, 0, 2, None),
        ("T", 1, None, 8, 6, 0.75),
    ]


def test_gateway_reconciliation_reports_mismatched_or_invalid_quantities(spark):
    rows = [
        *2 * [("equal", "2", "2")],
        ("odd", "5", "6"),
        ("more", "3", None),
        ("new", "1.5", "9"),
        (None, "1", "1"),
    ]
    gateway_df = make_string_df(
        spark, ["Lot ID (Client)", "Quantity Total", "Quantity Available"], rows
    )
    inventory = [
        holding(lot, qty=qty)
        for lot, qty in (("equal", "4"), ("odd", "5"), ("more", "2.9"), ("other", "1"))
    ]
    result_df = reconcile_gateway_stock(
        gateway_df, make_supply_tables(spark, inventory=inventory).inventory
    )
    assert collect_sorted_rows(result_df) == [
        ("more", 3, 2.9, 0.1, 0),
        ("odd", 5, 5, 0, 1),
    ]


def test_normalize_shipments_preserves_text_and_parses_only_integer_counts(spark):
    raw_df = make_string_df(
        spark,
        SHIPMENT_COLUMN_PARSERS,
        [(" t", "S", None, "1", "a,\nb", count, "TBD") for count in ("-3", "2.0")],
    )
    assert collect_sorted_rows(
        normalize_shipments(raw_df),
        "package_count",
        "trial_alias",
        "package_description",
        "request_date",
    ) == [
        (None, " t", "a,\nb", "TBD"),
        (-3, " t", "a,\nb", "TBD"),
    ]
