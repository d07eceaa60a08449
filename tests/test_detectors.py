"""Boundary tests for the expiry and shortfall detectors, with hand-calculated expected values."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.operators.alerts import RISK_KEY_COLUMNS, alert_counts, detect_alerts
from shelfward.operators.expiry import expiry_alerts
from shelfward.operators.replay import REPLAY_COLUMNS, replay_daily_runs
from shelfward.operators.shortfall import (
    compute_consumption_rates,
    shortfall_predictions,
)
from shelfward.policy import LENIENT, SEVERITIES, STRICT, ActionTemplates
from shelfward.sources.tables import SupplyTables
from tests.support import (
    NOW,
    make_allocation_row,
    holding,
    sort_rows,
    collect_sorted_rows,
    make_supply_tables,
    table,
    make_visit_row,
)


def run_expiry_alerts(spark, allocations, inventory, as_of=NOW, policy=STRICT):
    tables = make_supply_tables(spark, allocations, inventory)
    return expiry_alerts(tables.allocations, tables.inventory, as_of, policy)


def test_expiry_thresholds(spark):
    expected = [
        ("2025-11-01", -13, "CRITICAL"),
        ("2025-11-13", -1, "CRITICAL"),
        ("2025-11-14", 0, "CRITICAL"),
        ("2025-12-13", 29, "CRITICAL"),
        ("2025-12-14", 30, "HIGH"),
        ("2026-01-12", 59, "HIGH"),
        ("2026-01-13", 60, "MEDIUM"),
        ("2026-02-12", 90, "MEDIUM"),
    ]
    expiry_dates = [day for day, _, _ in expected] + ["2026-02-13", "unknown"]
    alerts_df = run_expiry_alerts(
        spark,
        [make_allocation_row(day) for day in expiry_dates],
        [holding(day, day) for day in expiry_dates],
    )
    assert (
        collect_sorted_rows(alerts_df, "batch_lot", "days_until_expiry", "severity")
        == expected
    )

    actions = dict(
        collect_sorted_rows(alerts_df, "days_until_expiry", "recommended_action")
    )
    assert (
        actions[-13]
        == "URGENT: Expedite shipment or reallocate batch 2025-11-01 immediately - expires in -13 days"
    )
    assert (
        actions[30]
        == "Plan shipment for batch 2025-12-14 within 2 weeks - expires in 30 days"
    )
    assert actions[90] == "Monitor batch 2026-02-12 - expires in 90 days"


def test_days_until_expiry_is_exact_at_midnight(spark):
    inventory = [
        holding(expires=day) for day in ("2025-12-13", "2026-02-11", "2026-02-12")
    ]
    alerts_df = run_expiry_alerts(
        spark, [make_allocation_row()], inventory, NOW.replace(hour=0)
    )
    assert collect_sorted_rows(alerts_df, "days_until_expiry", "severity") == [
        (30, "HIGH"),
        (90, "MEDIUM"),
    ]


def test_open_allocations_join_all_inventory_rows_on_lot(spark):
    allocations = [
        make_allocation_row(),
        make_allocation_row(),
        make_allocation_row(lot=None),
        make_allocation_row(lot="l1"),
    ]
    allocations += [
        make_allocation_row(status=status) for status in ("Completed", "released", None)
    ]
    inventory = [
        holding("L1", "2025-12-01", qty, trial_alias="other") for qty in ("2.5", None)
    ]
    alerts_df = run_expiry_alerts(
        spark, allocations, [*inventory, holding(None, "2025-12-01")]
    )
    assert collect_sorted_rows(alerts_df, "trial_alias", "current_quantity") == [
        ("T", 0),
        ("T", 0),
        ("T", 2.5),
        ("T", 2.5),
    ]


def test_policy_overrides_thresholds_and_action_templates(spark):
    templates = ActionTemplates("now", "soon", "{lot}: 100% in {days} days")
    policy = replace(
        STRICT,
        open_statuses=("Held",),
        expiry_horizon_days=400,
        expiry_wording=templates,
    )
    alerts_df = run_expiry_alerts(
        spark,
        [make_allocation_row(status="Held"), make_allocation_row()],
        [holding(expires="2026-11-14")],
        policy=policy,
    )
    assert collect_sorted_rows(alerts_df, "recommended_action") == [
        ("L1: 100% in 365 days",)
    ]


def test_shortfall_thresholds(spark):
    visits = [
        make_visit_row("A", "p0", "2025-08-12"),
        make_visit_row("A", "p1", "2025-08-13"),
        make_visit_row("A", "p1", "2025-08-20"),
        make_visit_row("A", None, "2025-12-01"),
        make_visit_row(None, "p2", "2025-10-01"),
    ]
    stock_by_warehouse = {
        "a": ("A", "1"),
        "b": ("A", "3", "-1"),
        "c": (None, "1"),
        "d": ("B", "1"),
        "e": ("B", "2.5"),
        "f": ("B", "19.6"),
        "g": ("B", "20"),
        "h": ("B", "40"),
        "i": ("B", "79"),
        "eight weeks": ("B", "80"),
        "nets to nothing": ("B", "0.1", "0.2", "-0.3"),
        "unknown": ("B", None),
    }
    inventory = [
        holding(qty=qty, warehouse=warehouse, trial_alias=trial)
        for warehouse, (trial, *quantities) in stock_by_warehouse.items()
        for qty in quantities
    ]
    tables = make_supply_tables(spark, inventory=inventory, visits=visits)
    alerts = shortfall_predictions(tables.inventory, tables.visits, NOW).toArrow()

    assert collect_sorted_rows(
        alerts,
        "location",
        "severity",
        "projected_shortage_date",
        "total_patients",
        "visits_per_month",
    ) == [
        ("a", "CRITICAL", date(2025, 11, 23), 1, 1.5),
        ("b", "HIGH", date(2025, 12, 3), 1, 1.5),
        ("c", "HIGH", date(2025, 11, 28), 1, 1.0),
        ("d", "CRITICAL", date(2025, 11, 14), None, None),
        ("e", "CRITICAL", date(2025, 11, 15), None, None),
        ("f", "CRITICAL", date(2025, 11, 27), None, None),
        ("g", "HIGH", date(2025, 11, 27), None, None),
        ("h", "MEDIUM", date(2025, 12, 11), None, None),
        ("i", "MEDIUM", date(2026, 1, 7), None, None),
    ]
    actions = dict(collect_sorted_rows(alerts, "location", "recommended_action"))
    assert (
        actions["f"]
        == "URGENT: Initiate emergency order for B at f - stockout in 2.0 weeks"
    )
    assert (
        actions["c"] == "Expedite regular order for None at c - stockout in 2.2 weeks"
    )
    assert actions["h"] == "Plan replenishment for B at h - stockout in 4.0 weeks"


def test_lookback_start_is_clamped_to_end_of_shorter_month(spark):
    visits_df = make_supply_tables(
        spark,
        visits=[make_visit_row(day="2025-02-27"), make_visit_row(day="2025-02-28")],
    ).visits
    assert collect_sorted_rows(
        compute_consumption_rates(visits_df, NOW.replace(month=5, day=31)),
        "total_visits",
    ) == [(1,)]


@pytest.mark.parametrize(
    ("quantity", "day", "complaint"),
    [
        ("12 EA", "2025-11-01", "unreadable actual_qty: '12 EA'"),
        ("1", "#VALUE!", "unreadable visit_date"),
    ],
)
def test_unparseable_value_raises_only_in_strict_mode(
    spark, tmp_path, quantity, day, complaint
):
    # Round-trip through Parquet to verify that row group pruning does not bypass validation.
    for name, df in (
        make_supply_tables(
            spark,
            [make_allocation_row()],
            [holding(qty=quantity)],
            [make_visit_row(day=day)],
        )
        ._asdict()
        .items()
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    tables = SupplyTables.from_parquet(spark, str(tmp_path))
    with pytest.raises(PySparkException, match=complaint):
        detect_alerts(tables, NOW).count()
    detect_alerts(tables, NOW, LENIENT).count()


def test_detectors_raise_on_unparseable_quantity_even_if_not_at_risk(spark):
    tables = make_supply_tables(
        spark, [make_allocation_row()], [holding(qty="1,200")], [make_visit_row()]
    )
    with pytest.raises(PySparkException, match="1,200"):
        expiry_alerts(tables.allocations, tables.inventory, NOW).count()
    with pytest.raises(PySparkException, match="1,200"):
        shortfall_predictions(tables.inventory, tables.visits, NOW).count()


def test_missing_tables_and_columns_raise_input_error(spark, tmp_path, database):
    with pytest.raises(InputError, match="allocations"):
        SupplyTables.from_parquet(spark, str(tmp_path))
    with pytest.raises(InputError, match="allocations"):
        SupplyTables.from_catalog(spark, database)
    tables = make_supply_tables(spark)
    with pytest.raises(InputError, match="visits lacks the columns \\['patient'\\]"):
        detect_alerts(tables._replace(visits=tables.visits.drop("patient")), NOW)


def test_typed_columns_and_spreadsheet_headers_are_accepted(spark):
    tables = SupplyTables(
        table(
            spark,
            "material_component_batch int, trial_alias string, material_description string, "
            "order_id bigint, order_status string",
            [(7, "T", "Tablets", 42, "Created")],
        ),
        table(
            spark,
            "lot_number string, expiration_date date, warehouse_name string, actual_qty double, "
            "trial_alias string, description string",
            [
                ("7", date(2025, 12, 1), "Big", 2.5e7, "T", "Tablets"),
                ("8", None, "Small", 0.5, "T", "Tablets"),
            ],
        ),
        table(
            spark,
            "`Trial Alias` string, patient int, visit_date date",
            [("T", 1, date(2025, 11, 1))],
        ),
    )
    assert collect_sorted_rows(
        detect_alerts(tables, NOW), "location", "current_quantity", "details"
    ) == [
        ("Big", 2.5e7, '{"order_id":"42","order_status":"Created"}'),
        ("Small", 0.5, '{"total_patients":1,"visits_per_month":1.0}'),
    ]


def test_parses_dates_with_custom_format(spark):
    visits = [make_visit_row(day="1/11/2025"), make_visit_row(day="2025-11-02")]
    tables = make_supply_tables(
        spark, [make_allocation_row()], [holding(expires="1/12/2025", qty="1")], visits
    )
    alerts_df = detect_alerts(tables.with_date_format("d/M/yyyy"), NOW)
    assert collect_sorted_rows(alerts_df, "expiry_date", "weekly_consumption_rate") == [
        (None, 2 * 2 / 4.33),
        (date(2025, 12, 1), None),
    ]


def test_alert_counts_match_aggregated_alerts(spark, odd_folder):
    tables = SupplyTables.from_parquet(spark, odd_folder)
    expected_df = (
        detect_alerts(tables, NOW, LENIENT)
        .groupBy(*RISK_KEY_COLUMNS, "severity")
        .count()
    )
    assert collect_sorted_rows(
        alert_counts(tables, NOW, LENIENT).drop("weeks_until_stockout")
    ) == collect_sorted_rows(expected_df)


def test_alerts_do_not_depend_on_row_order_or_join_strategy(spark, odd_folder, request):
    tables = SupplyTables.from_parquet(spark, odd_folder)
    expected = collect_sorted_rows(detect_alerts(tables, NOW, LENIENT))
    request.getfixturevalue("as_if_large")
    shuffled_tables = SupplyTables(
        *(df.repartition(5).sortWithinPartitions(F.rand(1)) for df in tables)
    )
    assert collect_sorted_rows(detect_alerts(shuffled_tables, NOW, LENIENT)) == expected


def test_replay_matches_individual_runs(spark, odd_folder):
    tables = SupplyTables.from_parquet(spark, odd_folder)
    common_columns = [c for c in REPLAY_COLUMNS[1:] if c != "order_id"]
    run_times = [NOW.replace(day=30, hour=0) + timedelta(days=day) for day in range(3)]
    expected = [
        (as_of, *row)
        for as_of in run_times
        for row in collect_sorted_rows(
            detect_alerts(tables, as_of, LENIENT), *common_columns
        )
    ]
    assert collect_sorted_rows(
        replay_daily_runs(tables, run_times[0], 3, LENIENT),
        "run_timestamp",
        *common_columns,
    ) == sort_rows(expected)


def test_expiry_alerts_recur_with_non_decreasing_severity(spark):
    expiry_dates = [
        str(date(2025, 11, 1) + timedelta(days=7 * week)) for week in range(30)
    ]
    tables = make_supply_tables(
        spark,
        [make_allocation_row(day) for day in expiry_dates],
        [holding(day, day) for day in expiry_dates],
    )
    replay_rows = collect_sorted_rows(
        replay_daily_runs(tables, NOW, 45), "batch_lot", "run_timestamp", "severity"
    )
    for _, alerts in groupby(replay_rows, key=lambda row: row[0]):
        _, run_times, severities = zip(*alerts)
        assert list(run_times) == [
            NOW + timedelta(days=day) for day in range(45 - len(run_times), 45)
        ]
        assert list(severities) == sorted(
            severities, key=SEVERITIES.index, reverse=True
        )
    assert {severity for _, _, severity in replay_rows} == set(SEVERITIES)


def test_replay_can_exclude_future_visits(spark):
    tables = make_supply_tables(
        spark, inventory=[holding(qty="1")], visits=[make_visit_row(day="2025-11-14")]
    )
    replay_df = replay_daily_runs(tables, NOW, 2, later_visits=False)
    assert collect_sorted_rows(replay_df, "run_timestamp", "weeks_until_stockout") == [
        (NOW, 0.1),
        (NOW + timedelta(1), 2.165),
    ]
