"""Query plan and partition size checks that keep the jobs scalable beyond the test data."""

import re
from itertools import accumulate, groupby
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from stockflow.cli import discover_jobs
from stockflow.operators import cleaning, merging, partitioning, requests
from stockflow.operators.backtests import build_ledger
from stockflow.operators.ordered import OrderedBlocks
from stockflow.schemas import DEMAND, LEDGER
from stockflow.sources import workspace
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workspace import shared_folder
from stockflow.streaming.feeds import pre_deduplicate
from tests.support import day, make_df, get_physical_plan, collect_sorted_rows

# Expected (table scans, shuffles) per job when no table is small enough to broadcast.
PLAN_BUDGETS = {
    "service_level": (1, 1),
    "worst_served_skus": (1, 1),
    "top_stockout_days": (1, 0),
    "action_list": (2, 3),
    "sku_scorecard": (2, 2),
    "ledger_audit": (1, 1),
    "order_lead_times": (2, 2),
    "expected_demand": (1, 1),
    "recent_demand": (1, 1),
    "fit_demand_shape": (1, 1),
    "reorder_policy": (2, 2),
    "empirical_reorder_points": (2, 2),
    "rolling_policy_backtest": (2, 2),
    "policy_sweep": (2, 3),
}


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plans_match_scan_and_shuffle_budgets(spark, sample, as_on_a_cluster, name):
    plan = get_physical_plan(discover_jobs()[name](spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == PLAN_BUDGETS[name]
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_bucketed_tables_avoid_shuffle(spark, awkward, as_on_a_cluster, tmp_path):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    discover_jobs()["bucket_by_sku"](spark, awkward, "bucketed", buckets=4)
    for name in (
        "sku_scorecard",
        "ledger_audit",
        "refreshed_reorder_points",
        "replay_policy",
    ):
        result_df = discover_jobs()[name](spark, "catalog:bucketed")
        assert "Exchange" not in get_physical_plan(result_df)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            discover_jobs()[name](spark, awkward)
        )


def test_predicate_pushdown_and_column_pruning(spark, sample):
    assert "EqualTo(is_stockout,1)" in get_physical_plan(
        discover_jobs()["top_stockout_days"](spark, sample)
    )
    read_schema = "ReadSchema: struct<demand_units:int,units_sold:decimal(12,2)>"
    assert read_schema in get_physical_plan(
        discover_jobs()["service_level"](spark, sample)
    )


@pytest.mark.parametrize("name", ["build_ledger", "restate_ledger", "clean_ledger"])
def test_wide_row_codegen_stays_under_jit_method_size_limit(
    spark, sample, configure, capsys, name
):
    configure("spark.sql.adaptive.enabled", False)
    skus_df, demand_df, _ = Warehouse(spark, sample).star
    df = (
        build_ledger(demand_df, skus_df)
        if name == "build_ledger"
        else discover_jobs()[name](spark, sample)
    )
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_build_ledger_uses_all_partitions_and_supports_sparse_output(spark, sample):
    skus_df, demand_df, _ = Warehouse(spark, sample).star
    ledger_df = build_ledger(demand_df, skus_df)
    assert ledger_df.select(spark_partition_id()).distinct().count() == 8
    max_sparse_rows = ledger_df.filter("is_stockout = 1").count() + skus_df.count()
    assert (
        build_ledger(demand_df, skus_df, every_day=False).count()
        <= max_sparse_rows
        < ledger_df.count() / 3
    )


def test_abc_classes_scans_ledger_once(spark, sample, as_on_a_cluster):
    classes_df = discover_jobs()["abc_classes"](spark, sample)
    classes_df.collect()
    assert get_physical_plan(classes_df).count("FileScan") == 2


def test_running_totals_are_correct_and_balanced_under_skew(spark, as_on_a_cluster):
    id_col = col("id")
    skewed_df = spark.range(6000).select(
        when(id_col % 4 == 0, id_col % 28).alias("group"),
        (id_col * 7919 % 6000).alias("place"),
        (id_col % 11 - 3).alias("amount"),
    )
    totals_df = OrderedBlocks.of(skewed_df, ["place"], by=["group"]).running_total(
        "amount", "total"
    )
    rows = collect_sorted_rows(totals_df, "group", "place", "amount", "total")
    assert len(rows) == 6000
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        *_, amounts, running_totals = zip(*group_rows)
        assert list(running_totals) == list(accumulate(amounts))
    assert largest_partition_share(totals_df.filter("total IS NOT NULL")) < 0.45


def test_allocation_spreads_hot_sku_across_partitions(spark, as_on_a_cluster):
    events_df = spark.range(8000).select(
        col("id").alias("event_id"),
        lit("A").alias("sku_id"),
        lit("2026-04-01").cast("timestamp_ntz").alias("requested_at"),
        lit(2).alias("demand_units"),
    )
    stock_row = {
        "sku_id": "A",
        "date": day(1),
        "on_hand_units": 9000.5,
        "in_transit_units": 1,
    }
    allocated_df = requests.allocate_stock(
        events_df, make_df(spark, LEDGER, [stock_row])
    )
    allocations = [row[3:] for row in collect_sorted_rows(allocated_df)]
    assert allocations == [(2, 0, 0)] * 4500 + [(0.5, 1, 0.5)] + [(0, 0, 2)] * 3499
    assert largest_partition_share(allocated_df.filter("from_stock IS NOT NULL")) < 0.45


def test_rejected_duplicates_of_hot_key_are_spread_across_partitions(
    spark, as_on_a_cluster
):
    raw_df = make_df(
        spark,
        DEMAND.raw,
        [(line_no, "A", "2024-01-01", "1") for line_no in range(8000)],
    )
    rejected_df = cleaning.rejected_lines(
        raw_df, cleaning.validate_keys(raw_df, DEMAND, raw_df), DEMAND
    )
    assert rejected_df.count() == 7999
    assert largest_partition_share(rejected_df) < 0.45


def test_staging_overlap_repartitions_by_size_before_aggregating(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    num_skus = 5 * num_tasks
    df = make_df(
        spark,
        DEMAND,
        [(str(n), day(2), units) for n in range(num_skus) for units in (1, 2)],
    )
    report_df = merging.summarize_staging_overlap(
        df.withColumn("appended", col("demand_units") == 2)
    )
    first_shuffle_subplan = get_physical_plan(report_df).rpartition("Exchange")[2]
    assert f", {num_tasks}), REPARTITION_BY_NUM" in first_shuffle_subplan
    assert "Aggregate" not in first_shuffle_subplan
    assert collect_sorted_rows(report_df) == [
        (day(1), num_skus, num_skus, num_skus, num_skus, 3 * num_skus)
    ]


def test_pre_deduplicate_reduces_duplicates_before_shuffle(spark):
    mostly_null = when(col("id") < 3, col("id")).alias("number")
    duplicates_df = spark.range(50_000, numPartitions=2).select(mostly_null)
    remaining = collect_sorted_rows(pre_deduplicate(duplicates_df))
    assert set(remaining) == {(None,), (0,), (1,), (2,)} and len(remaining) < 12


def test_cleanup_removes_only_data_staged_within_context(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    existing_df = workspace.stage(spark.range(3), "earlier")
    with pytest.raises(OSError), workspace.discarding_stages():
        workspace.run_concurrently(
            workspace.stage, [(existing_df, "a"), (existing_df, "b")]
        )
        assert len(list(tmp_path.iterdir())) == 3
        raise OSError("the job failed")
    assert len(list(tmp_path.iterdir())) == 1 and existing_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session({}))
