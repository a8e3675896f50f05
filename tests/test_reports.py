"""Tests for report edge cases."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc, explode, lit

from stockflow.functions.dates import DateSpan
from stockflow.operators import (
    actions,
    audits,
    capital,
    demand_profiles,
    purchasing,
    service,
)
from stockflow.operators.revenue_classes import with_abc_class
from stockflow.schemas import DEMAND, LEDGER, SKUS
from tests.support import (
    day,
    make_demand_df,
    make_df,
    collect_rows,
    collect_sorted_rows,
)


def make_ledger_df(spark, *rows):
    """Build a ledger DataFrame from ``(sku_id, day number, column values)`` tuples."""
    records = [
        {"sku_id": sku, "date": day(day_num)} | values for sku, day_num, values in rows
    ]
    return make_df(spark, LEDGER, records)


@pytest.mark.parametrize(
    ("revenues", "shares", "classes"),
    [
        ([50, 20, 20, 10], [50, 90, 90, 100], "ABBC"),
        ([8004, 1500, 496], [80, 95, 100], "ABC"),
        ([90, 10], [90, 100], "BC"),
        ([0, 0], [None, None], "CC"),
        ([None, None], [None, None], "CC"),
        ([600_000, 500_000, -100_000, None], [60, 110, 100, 100], "ACCC"),
    ],
)
def test_abc_class_thresholds(spark, revenues, shares, classes):
    revenue_df = spark.range(1).select(
        explode(lit(revenues).cast("array<long>")).alias("revenue")
    )
    classified_df = with_abc_class(revenue_df).orderBy(desc("revenue"))
    assert collect_rows(classified_df, "cum_pct", "abc_class") == list(
        zip(shares, classes)
    )


def test_worst_served_ranks_zero_demand_sku_first(spark):
    ledger_df = make_ledger_df(
        spark,
        ("A", 1, {"demand_units": 4, "units_sold": 1}),
        ("B", 1, {"demand_units": 0, "units_sold": 0}),
    )
    assert collect_rows(service.worst_served_skus(ledger_df)) == [
        ("B", None, 0),
        ("A", 25.0, 4),
    ]


def test_stockout_takes_precedence_over_overstock_on_same_day(spark):
    latest_values = {
        "is_stockout": 1,
        "is_overstock": 1,
        "lost_sales_value": 1.25,
        "overstock_value": 99,
    }
    earlier_values = {"lost_sales_value": 1.25, "on_hand_units": 7}
    ledger_df = make_ledger_df(spark, ("A", 1, earlier_values), ("A", 2, latest_values))
    actions_df = actions.action_list(ledger_df, make_df(spark, SKUS, [("A",)]))
    assert collect_rows(actions_df, "on_hand_units", "impact_value") == [(None, 3)]


def test_tied_capital_forward_fills_gaps_but_not_past_last_row(spark):
    ledger_df = make_ledger_df(
        spark,
        ("A", 1, {"on_hand_value": 10}),
        ("A", 3, {}),
        ("B", 5, {"on_hand_value": 7}),
    )
    assert [
        row[1:4] for row in collect_sorted_rows(capital.daily_tied_capital(ledger_df))
    ] == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 0, 10),
        (0, 0, 0),
        (1, 0, 7),
    ]


def test_dead_stock_starts_at_90_days_without_sales(spark):
    in_stock = {"on_hand_units": 2.5}
    ledger_df = make_ledger_df(
        spark,
        ("A", 1, in_stock),
        ("A", 91, {}),
        ("B", 2, {"units_sold": 1}),
        ("B", 91, in_stock),
    )
    skus_df = make_df(spark, SKUS, [{"sku_id": sku, "unit_cost": 0.25} for sku in "AB"])
    assert collect_rows(capital.dead_stock(ledger_df, skus_df)) == [
        ("A", day(91), None, 90, 2.5, 0.62)
    ]


def test_receipt_on_order_date_is_attributed_to_previous_order(spark):
    ledger_df = make_ledger_df(
        spark,
        ("A", 1, {"order_placed_units": 10, "received_units": 3}),
        ("A", 3, {"received_units": 4}),
        ("A", 6, {"order_placed_units": 8, "received_units": 5}),
    )
    assert collect_sorted_rows(purchasing.purchase_orders(ledger_df)) == [
        ("A", day(1), 10, 2, 9, 2),
        ("A", day(6), 8, 0, 0, None),
    ]


def test_detects_gaps_across_date_buckets_and_before_unix_epoch(spark):
    def from_epoch_day(offset):
        return date(1970, 1, 1) + timedelta(days=offset)

    rows = [
        ("A", from_epoch_day(offset), 0)
        for offset in (-65, *range(-63, 63), *range(64, 128), 300)
    ]
    assert collect_sorted_rows(audits.series_gaps(make_df(spark, DEMAND, rows))) == [
        ("A", from_epoch_day(-64), from_epoch_day(-64), 1),
        ("A", from_epoch_day(63), from_epoch_day(63), 1),
        ("A", from_epoch_day(128), from_epoch_day(299), 172),
    ]


def test_expected_demand_peaks_on_tuesday(spark):
    sku_row = {
        "sku_id": "A",
        "base_daily_demand": 10,
        "trend_per_year": 0,
        "weekly_amplitude": 0.2,
    }
    week_df = demand_profiles.expected_demand(
        make_df(spark, SKUS, [sku_row]), DateSpan(day(1), day(7))
    )
    units = [round(row[2], 2) for row in collect_sorted_rows(week_df)]
    assert units == [11.56, 11.95, 10.87, 9.13, 8.05, 8.44, 10.00]


def test_z_score_of_exactly_three_is_not_a_spike(spark):
    baseline = [0, 4] * 14
    demand_df = make_demand_df(
        spark, AT=[*baseline, 8], OVER=[*baseline, 9], EARLY=[0] * 27 + [50]
    )
    spikes_df = demand_profiles.demand_spikes(demand_df, make_ledger_df(spark))
    assert collect_rows(spikes_df) == [("OVER", day(29), 9, 2.0, 3.5, False)]


def test_fits_linear_trend_with_zero_noise(spark):
    fitted_df = demand_profiles.fit_demand_shape(
        make_demand_df(spark, A=range(73, 163, 2))
    )
    assert collect_rows(fitted_df) == [pytest.approx(("A", 45, 73, 10, 0, 0), abs=1e-6)]
