"""Test transfers, substitute lots and waste against reference implementations and hand-computed results."""

import random
from datetime import date

from shelfward.operators.rebalancing import (
    find_reallocation_candidates,
    build_transfer_plan,
)
from shelfward.operators.stock import project_expiry_waste
from tests.support import (
    NOW,
    make_allocation_row,
    holding,
    collect_sorted_rows,
    make_supply_tables,
    table,
)


def compute_expected_transfers(stock, target):
    deficits = sorted(
        [qty - target, location] for location, qty in stock.items() if qty < target
    )
    surpluses = sorted(
        [target - qty, location] for location, qty in stock.items() if qty > target
    )
    while deficits and surpluses:
        packages = -max(deficits[0][0], surpluses[0][0])
        yield surpluses[0][1], deficits[0][1], packages
        for queue in (deficits, surpluses):
            queue[0][0] += packages
            if queue[0][0] == 0:
                queue.pop(0)


def test_transfer_plan_matches_sequential_greedy_allocation(spark):
    rng = random.Random(4)
    stock_by_material = {
        f"M{material}": {
            f"W{location}": rng.choice([1, 5, 10, 12, 13, 14, 16, 40])
            for location in range(material % 12)
        }
        for material in range(60)
    }
    stock_cover_df = table(
        spark,
        "trial_alias string, location string, material string, total_stock double, packages_per_week double",
        [
            ("T", location, material, qty + 0.9, 1.6)
            for material, stock in stock_by_material.items()
            for location, qty in stock.items()
        ],
    )
    expected = [
        ("T", material, *transfer)
        for material, stock in stock_by_material.items()
        for transfer in compute_expected_transfers(stock, 13)
    ]
    assert collect_sorted_rows(build_transfer_plan(stock_cover_df)) == sorted(expected)


def test_substitute_is_earliest_expiring_lot_with_sufficient_stock(spark, as_if_large):
    rng = random.Random(5)
    lots = [
        (f"2026-{rng.randrange(3, 13):02d}-01", f"L{i}", rng.randrange(1, 200) / 2)
        for i in range(80)
    ]
    inventory = [
        holding("old", "2026-02-12"),
        *(holding(lot, expiry_date, str(qty)) for expiry_date, lot, qty in lots),
    ]
    tables = make_supply_tables(
        spark,
        [
            make_allocation_row("old", f"O{order_qty}", allocated_qty=order_qty)
            for order_qty in range(1, 110)
        ],
        inventory,
    )
    expected = [
        (
            order_qty,
            min((lot for lot in lots if lot[2] >= order_qty), default=(None, None))[1],
        )
        for order_qty in range(1, 110)
    ]
    result_df = find_reallocation_candidates(tables.allocations, tables.inventory, NOW)
    assert collect_sorted_rows(result_df, "needed", "substitute_lot") == expected


def test_expired_stock_does_not_satisfy_later_demand(spark):
    qty_by_expiry = {
        "2025-11-01": "5",
        "2025-11-20": "25.5",
        "2025-11-27": "4",
        "2025-12-04": "20",
    }
    tables = make_supply_tables(
        spark,
        inventory=[
            holding(expires=expiry_date, qty=qty)
            for expiry_date, qty in qty_by_expiry.items()
        ],
    )
    result_df = project_expiry_waste(tables.inventory, tables.visits, NOW)
    assert collect_sorted_rows(
        result_df, "expiry_date", "demand_by_expiry", "used", "wasted"
    ) == [
        (date(2025, 11, 1), 0, 0, 5),
        (date(2025, 11, 20), 10, 10, 15.5),
        (date(2025, 11, 27), 20, 4, 0),
        (date(2025, 12, 4), 30, 16, 4),
    ]
