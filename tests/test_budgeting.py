"""Test budget allocation and capital caps against brute-force and sequential references."""

import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StringType

from stockflow.operators import budgeting, capital_policy
from stockflow.operators.replay import PolicySimulation, fixed_levels, build_sku_series
from stockflow.schemas import LEDGER, SKUS, VALUE, Table, build_schema
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workspace import checkpoint
from tests.support import day, make_df, collect_rows, collect_sorted_rows

OPTIONS = Table(
    "options",
    build_schema(
        sku_id=StringType(),
        stock_value=VALUE,
        lost_margin=VALUE,
        reorder_point=DoubleType(),
        order_up_to_level=DoubleType(),
    ),
    key=(),
)


@pytest.mark.parametrize(
    ("needs", "budget"),
    [
        ([random.Random(n).choice([1, 3, 20, 500, 9000]) for n in range(400)], 200_000),
        ([need for step in range(150) for need in (1, 1000 - step)], 1000),
        ([5, 5, 5], 10),
        ([5, 5, 5], 0),
    ],
    ids=["mixed", "each large need just misses", "exact fit", "no money"],
)
def test_funding_matches_sequential_greedy_allocation(
    spark, as_on_a_cluster, needs, budget
):
    sku_ids = [f"S{i:03}" for i in range(len(needs))]
    zero_stock = {"date": day(1), "on_hand_units": 0, "in_transit_units": 0}
    ledger_rows = [
        zero_stock | {"sku_id": sku, "order_up_to_level": n}
        for sku, n in zip(sku_ids, needs)
    ]
    skus_df = make_df(spark, SKUS, [{"sku_id": sku, "unit_cost": 1} for sku in sku_ids])
    result_df = budgeting.budgeted_replenishment(
        make_df(spark, LEDGER, ledger_rows), skus_df, Decimal(budget)
    )
    expected = []
    for priority, need in enumerate(needs, start=1):
        expected.append((priority, need <= budget))
        budget -= need if need <= budget else 0
    assert collect_sorted_rows(result_df, "priority", "funded") == expected


@pytest.mark.parametrize("cap", [120, 260, 10_000])
def test_selection_respects_cap_and_is_within_one_step_of_optimal(spark, cap):
    rng = random.Random(cap)
    options_per_sku = [
        [(0, 100)] + [(rng.randrange(1, 100), rng.randrange(100)) for _ in range(3)]
        for _ in range(6)
    ]
    options_df = make_df(
        spark,
        OPTIONS,
        [(f"S{n}", *o) for n, options in enumerate(options_per_sku) for o in options],
    )
    selected = collect_sorted_rows(
        capital_policy.choose_within_cap(options_df, Decimal(cap))
    )
    assert all(
        row[1:3] in options
        for row, options in zip(selected, options_per_sku, strict=True)
    )
    total_capital, total_loss = (
        sum(row[column] for row in selected) for column in (1, 2)
    )
    outcomes = [
        tuple(map(sum, zip(*combination))) for combination in product(*options_per_sku)
    ]
    assert total_capital <= cap
    for (_, sku_capital, sku_loss, *_), options in zip(selected, options_per_sku):
        assert all(
            total_capital - sku_capital + capital > cap
            for capital, loss in options
            if loss < sku_loss
        )
    assert total_loss <= 1.05 * min(
        loss for capital, loss in outcomes if capital <= total_capital
    )
    assert total_loss <= min(loss for capital, loss in outcomes if capital <= cap - 100)


def test_rejects_cap_below_minimum_required_capital(spark):
    with pytest.raises(ValueError, match="more than the cap"):
        capital_policy.choose_within_cap(
            make_df(spark, OPTIONS, [("A", 5, 0)]), Decimal(4)
        )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_reallocating_same_capital_reduces_lost_margin(spark, request, folder):
    warehouse = Warehouse(spark, request.getfixturevalue(folder))
    policy_df = checkpoint(
        capital_policy.capital_constrained_policy(warehouse.demand, warehouse.skus)
    )
    columns = (
        "stock_value",
        "standard_stock_value",
        "lost_margin",
        "standard_lost_margin",
    )
    capital, standard_capital, loss, standard_loss = policy_df.agg(
        *map(F.sum, columns)
    ).first()
    assert capital <= standard_capital == policy_df.first().capital_cap
    assert loss < standard_loss

    series_df = build_sku_series(warehouse.demand, warehouse.skus)
    assert collect_sorted_rows(policy_df, "sku_id") == collect_sorted_rows(
        series_df, "sku_id"
    )
    simulated_df = PolicySimulation(fixed_levels()).totals(
        series_df.join(policy_df, "sku_id"),
        "unit_cost",
        "unit_price",
        "stock_value",
        "lost_margin",
    )
    errors_df = simulated_df.agg(
        F.max(F.abs(expr("mean_stock * unit_cost - stock_value"))),
        F.max(F.abs(expr("lost_units * (unit_price - unit_cost) - lost_margin"))),
    )
    assert max(collect_rows(errors_df)[0]) <= 0.0051


def test_empty_tables_return_empty_policy(spark, empty):
    warehouse = Warehouse(spark, empty)
    assert capital_policy.capital_constrained_policy(
        warehouse.demand, warehouse.skus
    ).isEmpty()
