"""Tests comparing approximate aggregates with exact values and model predictions with held-out outcomes."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfward.operators.delivery_risk import predict_late_delivery_risk
from shelfward.operators.forecast import forecast_visits
from shelfward.plans import demand, demand_sql, orders, orders_sql, stock, stock_sql
from shelfward.sources.tables import parquet_table
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    make_supply_tables,
    table,
    make_visit_row,
)


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_folder(request.param)


def test_approx_rolling_patient_counts_are_within_tolerance(spark, folder):
    approx_rows = collect_sorted_rows(demand.approx_rolling_patients(spark, folder))
    exact_rows = collect_sorted_rows(run_sql(demand_sql.EXACT_ROLLING_PATIENTS, folder))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    errors = [
        (abs(approx[3] - exact[3]), exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    ]
    assert all(error <= max(0.15 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.99 * len(errors)


def test_approx_shelf_life_quantiles_are_within_rank_tolerance(spark, folder):
    shelf_lives = dict(
        collect_sorted_rows(run_sql(stock_sql.SORTED_SHELF_LIVES, folder))
    )
    approx_rows = collect_sorted_rows(stock.approx_shelf_life_quantiles(spark, folder))
    assert {location: count for location, count, *_ in approx_rows} == {
        location: len(days) for location, days in shelf_lives.items()
    }
    for location, count, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = (
                rank
                for rank, days in enumerate(shelf_lives[location], 1)
                if days == estimate
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_forecast_outperforms_baseline_on_held_out_weeks(spark, folder):
    forecast_df = demand.visit_demand_forecast(spark, folder)
    assert_matches_sql(
        forecast_df.drop("predicted_visits"), demand_sql.FORECAST_OUTCOMES, folder
    )
    rows = collect_sorted_rows(
        forecast_df, "baseline_visits", "actual_visits", "predicted_visits"
    )
    assert all(math.isfinite(predicted) and predicted >= 0 for _, _, predicted in rows)
    if len(rows) >= 300:
        total_abs_error = sum(abs(predicted - actual) for _, actual, predicted in rows)
        assert total_abs_error <= 0.7 * sum(
            abs(baseline - actual) for baseline, actual, _ in rows
        )


def test_forecast_ignores_future_visits_and_row_order(spark):
    visits_df = parquet_table(spark, get_data_folder("sf0.01"), "visits")
    cutoff = datetime(2025, 9, 1, tzinfo=UTC)
    history_df = visits_df.where("visit_date < '2025-09-01'").repartition(5)
    with_future, without_future = (
        collect_sorted_rows(forecast_visits(df, cutoff).drop("actual_visits"))
        for df in (visits_df, history_df)
    )
    assert with_future == without_future


def test_forecast_falls_back_to_baseline_without_history(spark, caplog):
    rows = [
        make_visit_row(day="2025-08-31"),
        make_visit_row(day="2025-09-01"),
        make_visit_row("new", day="2025-09-02"),
    ]
    visits_df = make_supply_tables(spark, visits=rows).visits
    assert collect_sorted_rows(forecast_visits(visits_df, datetime(2025, 9, 1))) == [
        ("T", 1, 1, 1.0)
    ]
    assert "the forecast is the flat rate" in caplog.text


def test_forecast_trains_on_sparse_history_regardless_of_age(spark):
    old_visits = [make_visit_row("old", day="2019-03-01")] * 100
    visits_df = make_supply_tables(
        spark, visits=[*old_visits, *[make_visit_row(day="2025-08-01")] * 100]
    ).visits
    forecast = (
        forecast_visits(visits_df, datetime(2025, 9, 1))
        .where("trial_alias = 'T'")
        .first()
    )
    assert forecast.baseline_visits == 100 and forecast.predicted_visits < 1


def test_risk_model_meets_minimum_auc(spark, folder):
    scored_df = orders.late_delivery_risk(spark, folder)
    assert_matches_sql(
        scored_df.drop("late_risk"), orders_sql.DELIVERY_OUTCOMES, folder
    )
    scores = scored_df.toArrow().to_pandas()
    assert scores.late_risk.between(0, 1).all()

    delivered = scores.dropna()
    if len(delivered) >= 1000:
        late_ranks = delivered.late_risk.rank()[delivered.late.astype(bool)]
        mann_whitney_u = late_ranks.sum() - len(late_ranks) * (len(late_ranks) + 1) / 2
        assert (
            mann_whitney_u / (len(late_ranks) * (len(delivered) - len(late_ranks)))
            >= 0.8
        )


def test_risk_scores_ignore_status_and_future_deliveries(spark):
    folder = get_data_folder("sf0.01")
    cutoff = datetime(2025, 8, 1, tzinfo=UTC)
    orders_df, *lookup_dfs = (
        parquet_table(spark, folder, name)
        for name in ("distribution_orders", "enrollment_rates", "shipping_timelines")
    )
    delivery_date = F.col("actual_delivery_date")
    is_future_order = F.col("order_date") >= "2025-08-01"
    is_known_at_cutoff = (delivery_date < "2025-08-01") & ~is_future_order.eqNullSafe(
        True
    )
    masked_df = orders_df.withColumns(
        {
            "status": F.lit("?"),
            "actual_delivery_date": F.when(is_known_at_cutoff, delivery_date),
        }
    )
    original_scores, masked_scores = (
        collect_sorted_rows(
            predict_late_delivery_risk(df, *lookup_dfs, cutoff).drop("late")
        )
        for df in (orders_df, masked_df)
    )
    assert (
        original_scores == masked_scores
        and len({risk for _, risk in original_scores}) > 100
    )


@pytest.mark.parametrize(
    "days_with_visits", [range(400, 401), range(1, 400, 7)], ids=["ended", "steady"]
)
def test_forecast_matches_baseline_for_identical_trials(spark, days_with_visits):
    cutoff = datetime(2025, 9, 1)
    visit_dates = [
        str(cutoff.date() - timedelta(days_ago)) for days_ago in days_with_visits
    ]
    rows = [
        make_visit_row(f"T{trial}", day=day)
        for trial in range(9)
        for day in visit_dates
    ]
    for baseline, predicted in collect_sorted_rows(
        forecast_visits(make_supply_tables(spark, visits=rows).visits, cutoff),
        "baseline_visits",
        "predicted_visits",
    ):
        assert predicted == pytest.approx(baseline, abs=0.1)


def compute_risk_scores(spark, requested_days):
    """Score a short- and a long-lead-time order, training on June 15 deliveries due on the given days of June."""
    train_rows = [
        (f"O{n}", "S", "2025-06-02", f"2025-06-{day:02d}", "2025-06-15")
        for n, day in enumerate(requested_days)
    ]
    test_rows = [
        ("tight", "S", "2025-08-04", "2025-08-06", None),
        ("ample", "S", "2025-08-04", "2025-08-30", None),
    ]
    date_columns_ddl = (
        "order_date string, requested_delivery_date string, actual_delivery_date string"
    )
    scored_df = predict_late_delivery_risk(
        table(
            spark,
            f"order_number string, site_id string, {date_columns_ddl}",
            train_rows + test_rows,
        ),
        table(spark, "site_id string, country string", [("S", "Aland")]),
        table(spark, "country_name string, ip_timeline string", []),
        datetime(2025, 8, 1),
    )
    return dict(collect_sorted_rows(scored_df, "order_number", "late_risk"))


@pytest.mark.parametrize(
    "requested_days", [[*range(5, 25)] * 3, [5, 24]], ids=["sixty orders", "two orders"]
)
def test_risk_model_handles_perfect_separation(spark, requested_days):
    scores = compute_risk_scores(spark, requested_days)
    assert 0 <= scores["ample"] < 0.1 and 0.9 < scores["tight"] <= 1


def test_risk_model_warns_and_uses_base_rate_for_single_class(spark, caplog):
    assert compute_risk_scores(spark, [5, 6]) == {"ample": 0.75, "tight": 0.75}
    assert "2 of 2 past deliveries were late" in caplog.text
