"""End-to-end tests from demand to reports, hand-calculated for three SKUs and 18 SKU-days."""

import pytest

from stockflow.operators import actions, backtests, policy, revenue_classes, service
from stockflow.schemas import SKUS
from stockflow.settings import PolicySettings
from stockflow.sources.warehouse import StarSchema
from stockflow.sources.workspace import checkpoint
from tests.support import (
    day,
    make_demand_df,
    make_df,
    collect_rows,
    collect_sorted_rows,
)

SETTINGS = PolicySettings(policy_window=2, recent_window=2)


@pytest.fixture(scope="module")
def star(spark):
    skus_df = make_df(
        spark,
        SKUS,
        [
            ("BULK", None, None, "non-serialised", None, 10, 15, 4),
            ("SLOW", None, None, "non-serialised", None, 5, 8, 1),
            ("UNIT", None, None, "serialised", None, 1000, 1200, 2),
        ],
    )
    demand_df = make_demand_df(
        spark,
        BULK=[2, 6, 21, 10, 10, 10, 4, 5],
        SLOW=[10, 10, None, 0],
        UNIT=[0, 0, 1, 1, 0, 2],
    )
    return StarSchema(
        skus_df,
        demand_df,
        checkpoint(backtests.build_ledger(demand_df, skus_df, SETTINGS)),
    )


def test_reorder_policy(star):
    assert collect_sorted_rows(
        policy.reorder_policy(star.demand, star.skus, SETTINGS)
    ) == [
        pytest.approx(("BULK", 2, 4, 2, 6.6, 22.6, 50.6, 11, 32)),
        pytest.approx(("SLOW", 2, 10, 0, 0, 10, 80, 8, 29)),
        pytest.approx(("UNIT", 2, 0.001, 0, 0, 0.002, 1, 9, 30)),
    ]


def test_build_ledger(star):
    columns = (
        "received_units units_sold stockout_units on_hand_units order_placed_units"
    )
    columns += " in_transit_units days_of_cover overstock_units"
    assert collect_rows(star.ledger.orderBy("sku_id", "date"), *columns.split()) == [
        (0, 2, 0, 48.6, 0, 0, 24.3, 0),
        (0, 6, 0, 42.6, 0, 0, 10.6, 0),
        (0, 21, 0, 21.6, 29, 29, 1.6, 0),
        (0, 10, 0, 11.6, 0, 29, 0.7, 0),
        (0, 10, 0, 1.6, 0, 29, 0.2, 0),
        (0, 1.6, 8.4, 0, 0, 29, 0, 0),
        (29, 4, 0, 25, 0, 0, 3.6, 0),
        (0, 5, 0, 20, 30.6, 30.6, 4.4, 0),
        (0, 10, 0, 70, 0, 0, 7, 0),
        (0, 10, 0, 60, 0, 0, 6, 0),
        (0, 0, 0, 60, 0, 0, 12, 0),
        (0, 0, 0, 60, 0, 0, 600, 57.1),
        (0, 0, 0, 1, 0, 0, 10, 0),
        (0, 0, 0, 1, 0, 0, 10, 0),
        (0, 1, 0, 0, 1, 1, 0, 0),
        (0, 0, 1, 0, 0, 1, 0, 0),
        (1, 0, 0, 1, 0, 0, 2, 0),
        (0, 1, 1, 0, 1, 1, 0, 0),
    ]


def test_service_levels(star):
    assert collect_rows(service.service_level(star.ledger)) == [(88.7,)]
    worst_served_df = service.worst_served_skus(star.ledger)
    assert collect_rows(worst_served_df) == [
        ("UNIT", 50.0, 4),
        ("BULK", 87.6, 68),
        ("SLOW", 100.0, 20),
    ]


def test_abc_classes(star):
    assert collect_rows(revenue_classes.abc_classes(star.ledger, star.skus)) == [
        ("UNIT", 2400, 2400, 3454, 69.5, "A"),
        ("BULK", 894, 3294, 3454, 95.4, "C"),
        ("SLOW", 160, 3454, 3454, 100.0, "C"),
    ]


def test_action_list_excludes_sku_without_stockout_or_overstock_on_last_day(star):
    assert collect_rows(service.top_lost_sales(star.ledger)) == [
        ("UNIT", 400),
        ("BULK", 42),
        ("SLOW", 0),
    ]
    expected = [("UNIT", 400), ("SLOW", 285.5)]
    assert (
        collect_rows(
            actions.action_list(star.ledger, star.skus), "sku_id", "impact_value"
        )
        == expected
    )
    backtest_df = backtests.backtest_action_list(star.demand, star.skus, SETTINGS)
    assert collect_rows(backtest_df, "sku_id", "impact_value") == expected


def test_top_stockout_and_overstock_days(star):
    assert collect_rows(actions.top_stockout_days(star.ledger)) == [
        ("UNIT", day(4), 1, 200),
        ("UNIT", day(6), 1, 200),
        ("BULK", day(6), 8.4, 42),
    ]
    assert collect_rows(actions.top_overstock_days(star.ledger)) == [
        ("SLOW", day(4), 57.1, 285.5)
    ]


def test_ledger_summary(star):
    expected = (3, 1, 2, 17, 8, 18, 3, 1, 3 / 18, 1 / 18, 442, 285.5, 0)
    assert collect_rows(service.ledger_summary(star)) == [expected]
