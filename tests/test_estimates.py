"""Test sketch-based approximations and sampling against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from stockflow.functions.dates import DateSpan
from stockflow.operators import estimates, revenue_classes
from stockflow.plans.estimates import queries
from tests.support import collect_rows, run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query, data_dir):
    return [
        tuple(row.values()) for row in run_duckdb_query(query, data_dir).to_pylist()
    ]


def test_approx_cover_quantiles_are_within_rank_error(spark, data_dir):
    cover_by_category = dict(
        query_exact_rows(
            """SELECT category, list(days_of_cover::DOUBLE) FROM fact_inventory
            JOIN dim_sku USING (sku_id) WHERE days_of_cover IS NOT NULL GROUP BY category""",
            data_dir,
        )
    )
    result = collect_rows(queries.approx_cover_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        name: len(days) for name, days in cover_by_category.items()
    }
    for category, count, *quantiles in result:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(
            cover_by_category[category]
        )
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (
                sum(days < value for days in cover_by_category[category])
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(days <= value for days in cover_by_category[category])
                >= (probability - 0.001) * count - 1
            )


def test_approx_reach_is_within_tolerance_weekly_overall_and_for_date_span(
    spark, data_dir, tmp_path
):
    counts_sql = """SELECT category, week, count(DISTINCT sku_id), count(DISTINCT account_id)
        FROM (SELECT *, date_trunc('week', requested_at)::DATE AS week FROM demand_events)
        JOIN dim_sku USING (sku_id) WHERE week {} AND demand_units > 0
        GROUP BY GROUPING SETS ((category, week), (category))"""

    def assert_close(approx_df, exact_rows):
        assert {row[:-2]: row[-2:] for row in collect_rows(approx_df)} == {
            row[:-2]: pytest.approx(row[-2:], rel=0.03, abs=1) for row in exact_rows
        }

    weekly_df = queries.approx_demand_reach(spark, data_dir, str(tmp_path))
    assert_close(
        weekly_df, query_exact_rows(counts_sql.format("IS NOT NULL"), data_dir)
    )
    sketches_df = spark.read.parquet(str(tmp_path / "weekly_reach_sketches.parquet"))
    may_rows = query_exact_rows(
        counts_sql.format("BETWEEN '2026-05-01' AND '2026-05-31'"), data_dir
    )
    assert_close(
        estimates.reach_in_span(
            sketches_df, DateSpan(date(2026, 5, 1), date(2026, 5, 31))
        ),
        [(category, *reach) for category, week, *reach in may_rows if week is None],
    )


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    assert [row[0] for row in result] == list(range(1, min(20, len(exact_counts)) + 1))
    assert result == sorted(result, key=lambda row: (-row[2], row[1]))
    assert all(
        abs(count - exact_counts[sku]) <= total / 1000 and n == total
        for _, sku, count, n in result
    )
    top_skus = {row[1] for row in result}
    max_excluded_count = max(
        (count for sku, count in exact_counts.items() if sku not in top_skus), default=0
    )
    assert all(
        max_excluded_count <= exact_counts[sku] + total / 500 for sku in top_skus
    )


def test_approx_heavy_skus_are_within_error_bounds(spark, data_dir):
    counts_sql = "SELECT sku_id, count(*) FROM demand_events WHERE sku_id IS NOT NULL GROUP BY sku_id"
    result = collect_rows(queries.approx_heavy_skus(spark, data_dir))
    assert_heavy_hitters(result, Counter(dict(query_exact_rows(counts_sql, data_dir))))


@pytest.mark.parametrize("busy_skus", [3, 40])
def test_top_sku_counts_are_exact_regardless_of_skew(spark, busy_skus):
    sku_id = when(col("id") % 7 == 0, col("id") % busy_skus).otherwise(col("id"))
    events_df = spark.range(200_000, numPartitions=2).select(
        sku_id.cast("string").alias("sku_id")
    )
    exact_counts = Counter(
        str(n % busy_skus if n % 7 == 0 else n) for n in range(200_000)
    )
    result = collect_rows(estimates.top_skus_by_events(events_df))
    assert_heavy_hitters(result, exact_counts)
    assert all(count == exact_counts[sku] for _, sku, count, _ in result)


def assert_cumulative_shares(result):
    totals_by_revenue = Counter()
    for _, revenue, share, abc_class in result:
        if revenue is None or revenue <= 0:
            assert (share, abc_class) == (None, "C")
        else:
            assert abc_class == ("A" if share <= 80 else "B" if share <= 95 else "C")
            totals_by_revenue[revenue] += revenue
    revenue_shares = sorted(
        {row[1:3] for row in result if row[1] in totals_by_revenue}, reverse=True
    )
    assert len(revenue_shares) == len(totals_by_revenue)
    assert [share for _, share in revenue_shares] == sorted(
        share for _, share in revenue_shares
    )
    running_total = 0
    total = totals_by_revenue.total()
    for revenue, share in revenue_shares:
        running_total += totals_by_revenue[revenue]
        assert share == pytest.approx(100 * running_total / total, abs=0.4)


def test_approx_abc_shares_are_within_tolerance(spark, data_dir):
    revenue_sql = """SELECT sku_id, round(sum(units_sold) * unit_price)::BIGINT
        FROM fact_inventory JOIN dim_sku USING (sku_id) GROUP BY sku_id, unit_price"""
    result = collect_rows(queries.approx_abc_classes(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(
        query_exact_rows(revenue_sql, data_dir)
    )
    assert_cumulative_shares(result)


def test_approx_abc_shares_handle_many_revenues_in_one_bin(spark):
    row_id = col("id")
    units_sold = when(row_id % 3 == 0, 10_000_000 + row_id).otherwise(row_id * row_id)
    sales_df = spark.range(5000).select(
        row_id.alias("sku_id"),
        units_sold.alias("units_sold"),
        lit(1).alias("unit_price"),
    )
    assert_cumulative_shares(
        collect_rows(revenue_classes.approx_abc_classes(sales_df, sales_df))
    )


def test_stratified_sample_selects_ten_percent_of_each_category(spark, data_dir):
    strata = dict(
        query_exact_rows(
            "SELECT category, list(sku_id) FROM dim_sku GROUP BY category", data_dir
        )
    )
    draws = defaultdict(list)
    for category, *draw in collect_sorted_rows(
        queries.cycle_count_sample(spark, data_dir)
    ):
        draws[category].append(draw)
    assert draws.keys() == strata.keys()
    for category, sku_ids in strata.items():
        draw_numbers, sampled_skus, stratum_sizes, weights = zip(*draws[category])
        assert draw_numbers == tuple(range(1, math.ceil(len(sku_ids) / 10) + 1))
        assert len(set(sampled_skus) & set(sku_ids)) == len(sampled_skus)
        assert set(stratum_sizes) == {len(sku_ids)} and set(weights) == {
            len(sku_ids) / len(sampled_skus)
        }


def test_sample_is_uniform_and_deterministic_for_a_seed(spark, as_on_a_cluster):
    skus_df = spark.range(20_000).select(
        col("id").alias("sku_id"), lit("Pump").alias("category")
    )
    sampled_rows = collect_sorted_rows(
        estimates.cycle_count_sample(skus_df), "draw_no", "sku_id"
    )
    assert [draw_no for draw_no, _ in sampled_rows] == list(range(1, 2001))
    assert sum(sku < 10_000 for _, sku in sampled_rows) == pytest.approx(1000, abs=100)
    assert (
        collect_sorted_rows(
            estimates.cycle_count_sample(skus_df.repartition(3)), "draw_no", "sku_id"
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            estimates.cycle_count_sample(skus_df, seed=1), "draw_no", "sku_id"
        )
        != sampled_rows
    )
