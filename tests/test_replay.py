"""Tests for the policy replay: parity with an exact reference and resuming from saved state."""

import math
import pickletools
import tracemalloc
from datetime import date
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from stockflow.operators import backtests, recurrences
from stockflow.plans.backtests import extension, queries
from stockflow.schemas import LEDGER, SKUS
from stockflow.settings import PolicySettings
from stockflow.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_demand_df,
    get_file_mtimes,
    make_df,
    run_duckdb_query,
    collect_sorted_rows,
)

HUNDREDTHS = st.integers(0, 3000)
RUNS = st.fixed_dictionaries(
    {
        "demand": st.lists(st.integers(0, 12), min_size=1, max_size=40),
        "point": HUNDREDTHS,
        "top": HUNDREDTHS,
        "opening_stock": HUNDREDTHS,
        "opening_order": st.sampled_from([0, 0, 250]),
        "opening_due": st.integers(0, 5),
        "delivery_days": st.integers(1, 6),
        "whole_units": st.booleans(),
    }
)


def reference_replay(run):
    """Yield daily (lost, closing stock, in transit, ordered, received) units using exact arithmetic."""
    reorder_point, order_up_to, stock = (
        Fraction(run[name], 100) for name in ("point", "top", "opening_stock")
    )
    deliveries = [0] * (len(run["demand"]) + 10)
    deliveries[run["opening_due"]] = Fraction(run["opening_order"], 100)
    for day_index, demand in enumerate(run["demand"]):
        available = stock + deliveries[day_index]
        stock, ordered = max(available - demand, 0), 0
        if (
            stock <= reorder_point
            and stock < order_up_to
            and not any(deliveries[day_index + 1 :])
        ):
            ordered = (
                math.ceil(order_up_to - stock)
                if run["whole_units"]
                else order_up_to - stock
            )
            deliveries[day_index + run["delivery_days"]] = ordered
        flows = (
            max(demand - available, 0),
            stock,
            sum(deliveries[day_index + 1 :]),
            ordered,
        )
        yield tuple(map(float, (*flows, deliveries[day_index])))


def to_record_batch(runs):
    def build_row(run_id, run):
        reorder_point = float(run["point"])
        order_up_to = float(run["top"])
        levels = {
            "day": 0,
            "reorder_point": reorder_point,
            "order_up_to_level": order_up_to,
        }
        return run | {"run": run_id, "levels": [levels]}

    return pa.RecordBatch.from_pylist(
        [build_row(run_id, run) for run_id, run in enumerate(runs)]
    )


@settings(deadline=None, database=None)
@given(st.lists(RUNS, min_size=1, max_size=6))
def test_vectorised_replay_matches_reference(runs):
    daily_results = pa.Table.from_batches(
        recurrences.daily_flows([to_record_batch(runs)], ["run"], 3)
    )
    daily_results = daily_results.sort_by(
        [("run", "ascending"), ("day", "ascending")]
    ).to_pydict()
    assert list(zip(*(daily_results[name] for name in recurrences.FLOW_COLUMNS))) == [
        flows for run in runs for flows in reference_replay(run)
    ]
    windows = [
        run["demand"][: i + 1][-3:] for run in runs for i in range(len(run["demand"]))
    ]
    assert daily_results["recent_demand"] == [
        sum(window) / len(window) for window in windows
    ]


@settings(deadline=None, database=None)
@given(st.lists(RUNS, min_size=1, max_size=6))
def test_chunked_run_totals_match_reference(runs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recurrences, "DAYS_IN_MEMORY", 25)
        totals = pa.Table.from_batches(
            recurrences.run_totals([to_record_batch(runs)], ["run"])
        )
    for run, total in zip(runs, totals.sort_by("run").to_pylist(), strict=True):
        lost, stock, _, ordered, _ = zip(*reference_replay(run))
        assert total["demand_units"] == sum(run["demand"])
        assert total["lost_units"] == pytest.approx(sum(lost))
        assert total["stockout_days"] == sum(units > 0 for units in lost)
        assert total["order_count"] == sum(units > 0 for units in ordered)
        assert total["mean_stock"] == pytest.approx(sum(stock) / len(stock))


@pytest.mark.parametrize("every_day", [True, False])
def test_daily_flows_peak_memory_is_bounded(every_day):
    run = {"demand": [3, 0, 9] * 243, "point": 500, "top": 2000, "delivery_days": 2}
    run |= {
        "opening_stock": 900,
        "opening_order": 0,
        "opening_due": 0,
        "whole_units": False,
    }
    expected = np.array(list(reference_replay(run)))
    input_batch = to_record_batch([run] * 1000)
    rows_per_day = np.zeros(len(expected), int)
    tracemalloc.start()
    try:
        for output_batch in recurrences.daily_flows(
            [input_batch], ["run"], 3, every_day
        ):
            day_indices = output_batch["day"].to_numpy()
            flows = np.column_stack(
                [output_batch[name] for name in recurrences.FLOW_COLUMNS]
            )
            assert np.array_equal(flows, expected[day_indices])
            np.add.at(rows_per_day, day_indices, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(rows_per_day) == [*(1000 * ((expected[:-1, 0] > 0) | every_day)), 1000]
    assert peak_bytes < 2 * 1000 * expected.nbytes


def test_pickled_udf_does_not_import_stockflow():
    opcodes = list(
        pickletools.genops(cloudpickle.dumps(recurrences.daily_flows, protocol=2))
    )
    imports = [arg for opcode, arg, _ in opcodes if opcode.name == "GLOBAL"]
    assert imports and not any("stockflow" in name for name in imports)


def test_first_day_rounding_and_reorder_point_boundaries(spark):
    levels_by_sku = {"EVEN": (0, 2.5), "AT": (10, 80), "UP": (1, 2.2)}
    ledger_rows = [
        {
            "sku_id": sku,
            "date": day(1),
            "reorder_point": reorder_point,
            "order_up_to_level": order_up_to,
        }
        for sku, (reorder_point, order_up_to) in levels_by_sku.items()
    ]
    sku_rows = [
        {
            "sku_id": sku,
            "lead_time_days": 2,
            "tracking_type": None if sku == "AT" else "serialised",
        }
        for sku in levels_by_sku
    ]
    demand_df = make_demand_df(spark, EVEN=[0], AT=[70], UP=[1])
    replay_df = backtests.replay_policy(
        demand_df, make_df(spark, LEDGER, ledger_rows), make_df(spark, SKUS, sku_rows)
    )
    assert collect_sorted_rows(
        replay_df, "sku_id", "on_hand_units", "order_placed_units"
    ) == [
        ("AT", 10, 70),
        ("EVEN", 2, 0),
        ("UP", 1, 2),
    ]


def test_flags_stockout_when_shortfall_rounds_to_zero(spark):
    skus_df = make_df(spark, SKUS, [("A", None, None, None, None, 1, 2, 989)])
    demand_df = make_demand_df(spark, A=[0, 1])
    ledger_df = backtests.build_ledger(
        demand_df, skus_df, PolicySettings(policy_window=1)
    )
    last_row = collect_sorted_rows(
        ledger_df, "date", "stockout_units", "is_stockout", "lost_sales_value"
    )[-1]
    assert last_row == (day(2), 0, 1, 0)


def test_build_ledger_overwrites_output_and_lists_skipped_skus(
    spark, awkward, tmp_path
):
    queries.build_ledger(spark, awkward, str(tmp_path))
    no_safety_stock = PolicySettings(safety_factor=0)
    written_df = queries.build_ledger(spark, awkward, str(tmp_path), no_safety_stock)
    warehouse = Warehouse(spark, awkward)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        backtests.build_ledger(warehouse.demand, warehouse.skus, no_safety_stock)
    )
    skipped_relation = (
        f"read_csv('{tmp_path}/skipped_skus.csv/*.csv', allow_quoted_nulls = false)"
    )
    expected_sql = (
        "SELECT sku_id FROM dim_sku WHERE coalesce(lead_time_days, 0) < 1 ORDER BY 1"
    )
    assert run_duckdb_query(
        f"SELECT sku_id FROM {skipped_relation} ORDER BY 1", awkward
    ) == run_duckdb_query(expected_sql, awkward)


def test_incremental_extension_matches_full_run_and_skips_completed_months(
    spark, awkward, tmp_path
):
    full_run_rows = collect_sorted_rows(extension.extend_ledger(spark, awkward))
    extension.extend_ledger(spark, awkward, str(tmp_path), end=date(2026, 5, 10))
    april_dir = tmp_path / "extended_ledger.parquet" / "month=2026-04-01"
    april_mtimes = get_file_mtimes(april_dir)
    assert (
        collect_sorted_rows(extension.extend_ledger(spark, awkward, str(tmp_path)))
        == full_run_rows
    )
    assert get_file_mtimes(april_dir) == april_mtimes
    all_mtimes = get_file_mtimes(tmp_path)
    extension.extend_ledger(spark, awkward, str(tmp_path), end=date(2026, 5, 5))
    assert (
        collect_sorted_rows(extension.extend_ledger(spark, awkward, str(tmp_path)))
        == full_run_rows
    )
    assert get_file_mtimes(tmp_path) == all_mtimes
