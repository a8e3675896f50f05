"""Report tests on small ledgers with hand-calculated expected results."""

import pytest

from stockflow.operators.ledger import restate_ledger
from stockflow.operators.policy import policy_periods, projected_stockouts
from stockflow.operators.purchasing import stockout_causes
from stockflow.schemas import LEDGER, SKUS
from tests.support import day, make_demand_df, make_df, collect_sorted_rows


@pytest.fixture
def skus(spark):
    """Return SKUs with a five-day lead time, a unit cost of 2 and a unit margin of 3."""
    attributes = {"lead_time_days": 5, "unit_cost": 2, "unit_price": 5}
    return make_df(spark, SKUS, [{"sku_id": sku, **attributes} for sku in "ABCDEF"])


def make_row(sku, day_number, **columns):
    return {"sku_id": sku, "date": day(day_number), **columns}


def test_overdue_and_undated_orders_do_not_mask_projected_stockouts(spark, skus):
    awaiting_delivery = {"on_hand_units": 0, "in_transit_units": 9}
    ledger_rows = [
        *(make_row(sku, 45, **awaiting_delivery) for sku in "ABC"),
        make_row("A", 1, order_placed_units=9),
        make_row("C", 43, order_placed_units=9),
        make_row("D", 45, on_hand_units=15, in_transit_units=0),
        make_row("E", 45, on_hand_units=40),
        make_row("F", 16, on_hand_units=0),
    ]
    demand_df = make_demand_df(spark, **dict.fromkeys("ABCDEF", [10] * 45))
    projected_df = projected_stockouts(
        demand_df, make_df(spark, LEDGER, ledger_rows), skus
    )
    assert collect_sorted_rows(projected_df.drop("as_of", "on_hand_units")) == [
        ("A", 0, 5, 40, 120, "overdue", False),
        ("B", 0, 5, 40, 120, "undated", False),
        ("C", 0, 3, 20, 60, "on_schedule", False),
        ("D", 1.5, 5, 25, 75, "no_order", False),
        ("F", 0, 5, 40, 120, "no_order", True),
    ]


def test_each_stockout_day_has_one_cause(spark, skus):
    def make_stockout_row(day_number, units, **columns):
        stockout_fields = {
            "is_stockout": 1,
            "stockout_units": units,
            "lost_sales_value": 3 * units,
        }
        return make_row("A", day_number, **stockout_fields, **columns)

    ledger_rows = [
        make_stockout_row(1, 1, in_transit_units=0),
        make_stockout_row(2, 2, in_transit_units=9, order_placed_units=9),
        make_stockout_row(6, 4, in_transit_units=9),
        make_stockout_row(7, 8, in_transit_units=9),
        make_stockout_row(8, 16),
    ]
    assert collect_sorted_rows(
        stockout_causes(make_df(spark, LEDGER, ledger_rows), skus).drop("sku_id")
    ) == [
        ("late_delivery", 1, 8, 24),
        ("levels_too_low", 1, 4, 12),
        ("no_order", 2, 3, 9),
        ("unknown", 1, 16, 48),
    ]


def test_reverted_policy_levels_start_new_period_but_nulls_do_not(spark):
    def make_policy_row(day_number, reorder_point, units_sold, on_hand):
        policy_fields = {
            "reorder_point": reorder_point,
            "order_up_to_level": 20,
            "is_stockout": int(units_sold < 4),
        }
        return make_row(
            "A",
            day_number,
            demand_units=4,
            units_sold=units_sold,
            on_hand_units=on_hand,
            **policy_fields
        )

    daily_values = [
        (1, 5, 4, 3),
        (2, None, 0, 0),
        (3, 5, 2, 0),
        (4, 8, 4, 9),
        (5, 5, 1, 0),
    ]
    assert collect_sorted_rows(
        policy_periods(
            make_df(
                spark, LEDGER, [make_policy_row(*values) for values in daily_values]
            )
        )
    ) == [
        ("A", 5, 20, day(1), day(3), 75, 1, 1.5),
        ("A", 5, 20, day(5), day(5), 25, 1, 0),
        ("A", 8, 20, day(4), day(4), 100, 0, 9),
    ]


def test_restate_ledger_treats_missing_days_as_zero_demand(spark, skus):
    ledger_rows = [
        make_row(
            "A", 1, demand_units=2, on_hand_units=100, stockout_units=0, is_stockout=1
        ),
        make_row(
            "A", 4, demand_units=10, on_hand_units=6, stockout_units=1, is_overstock=1
        ),
    ]
    restated_df = restate_ledger(make_df(spark, LEDGER, ledger_rows), skus)
    metric_cols = ("days_of_cover", "overstock_units", "is_stockout", "is_overstock")
    value_cols = ("lost_sales_value", "on_hand_value", "overstock_value")
    # Stock beyond 5 + 7 + 21 days of demand is overstock: 100 - 33 * 2. Day 4's demand rate is 12 / 4.
    assert collect_sorted_rows(restated_df, "date", *metric_cols, *value_cols) == [
        (day(1), 50, 34, 0, 1, 0, 200, 68),
        (day(4), 2, 0, 1, 0, 3, 12, 0),
    ]
