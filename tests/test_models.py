"""Tests for the ML models: scoring coverage, holdout accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from stockflow.operators import partitioning, risk, segments
from stockflow.operators.lost_demand import estimate_lost_demand
from stockflow.operators.pooled_forecast import demand_forecast
from stockflow.plans.models import queries
from stockflow.schemas import LEDGER, SKUS
from stockflow.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    day,
    make_demand_df,
    make_df,
    collect_rows,
    get_physical_plan,
    run_duckdb_query,
    collect_sorted_rows,
)

HELD_OUT_DEMAND_SQL = """
    WITH dated AS (
        SELECT *, max(date) OVER () - 28 AS cutoff, min(date) OVER (PARTITION BY sku_id) AS began
        FROM fact_daily_demand
    )
    SELECT sku_id, date, demand_units AS actual_units,
        sum(demand_units) FILTER (date < began + 120) OVER (PARTITION BY sku_id) / 120
            AS baseline_units
    FROM dated QUALIFY date > cutoff AND began <= cutoff - 119"""

CASES_SQL = """
    SELECT sku_id, date, max(date) OVER () - date AS age, EXISTS (
        SELECT 1 FROM fact_inventory AS later
        WHERE later.sku_id = now.sku_id AND later.date - now.date BETWEEN 1 AND 7
            AND later.is_stockout = 1
    )::INTEGER AS label
    FROM fact_inventory AS now
    QUALIFY is_stockout = 0 AND date <= max(date) OVER (PARTITION BY sku_id) - 7"""

SOLD_OUT_DAYS_SQL = """
    SELECT sku_id, date, units_sold, demand_units AS actual_demand, greatest(
        units_sold, avg(units_sold) FILTER (on_hand_units > 0) OVER (PARTITION BY sku_id)
    ) AS baseline_demand
    FROM fact_inventory QUALIFY on_hand_units = 0 AND units_sold IS NOT NULL"""

FEATURES_SQL = """
    SELECT sku_id, ln(1 + units / days) AS log_demand, 1 - busy_days / days AS zero_share,
        ln(unit_cost) AS log_cost
    FROM dim_sku JOIN (
        SELECT sku_id, sum(demand_units) AS units, count(nullif(demand_units, 0)) AS busy_days,
            max(date) - min(date) + 1 AS days
        FROM fact_daily_demand GROUP BY sku_id
    ) USING (sku_id)
    WHERE unit_cost > 0"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_forecast_covers_every_holdout_day(spark, data_dir):
    forecast_df = queries.demand_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_units"), HELD_OUT_DEMAND_SQL, data_dir
    )
    assert all(
        0 <= units < np.inf for (units,) in collect_rows(forecast_df, "forecast_units")
    )


def test_forecast_outperforms_mean_baseline(spark, sample):
    result_df = queries.demand_forecast(spark, sample).drop("sku_id", "date")
    actual, baseline, forecast = np.array(collect_rows(result_df)).T
    assert np.abs(actual - forecast).sum() <= 0.85 * np.abs(actual - baseline).sum()


def test_forecast_is_independent_of_holdout_demand_and_partitioning(
    spark, sample, as_on_a_cluster
):
    skus_df, demand_df, _ = Warehouse(spark, sample).star
    is_holdout = datediff(lit(demand_df.agg(F.max("date")).first()[0]), "date") < 28
    perturbed_df = demand_df.withColumn(
        "demand_units", demand_df.demand_units + is_holdout.cast("int") * 99
    )
    columns = ("sku_id", "date", "forecast_units")
    assert collect_sorted_rows(
        demand_forecast(perturbed_df.repartition(5), skus_df), *columns
    ) == collect_sorted_rows(demand_forecast(demand_df, skus_df), *columns)


@pytest.mark.parametrize(
    "part", ["crc32(sku_id) % 5 = 0", "tracking_type = 'serialised'"]
)
def test_forecast_outperforms_mean_baseline_on_small_catalogues(spark, sample, part):
    skus_df, demand_df, _ = Warehouse(spark, sample).star
    result_df = demand_forecast(
        demand_df.join(skus_df.filter(part), "sku_id", "left_semi"), skus_df
    )
    actual, baseline, forecast = np.array(
        collect_rows(result_df.drop("sku_id", "date"))
    ).T
    assert len(actual) >= 100
    assert np.abs(actual - forecast).sum() <= 0.95 * np.abs(actual - baseline).sum()


def test_forecast_trains_on_short_series_and_predicts_intermittent_demand_rate(spark):
    def get_mean_forecasts(**extra_series):
        demand_df = make_demand_df(
            spark, BULK=[90, 140, 70] * 60, RARE=[0, 0, 0, 0, 1] * 36, **extra_series
        )
        result_df = demand_forecast(demand_df, make_df(spark, SKUS, []))
        return dict(result_df.groupBy("sku_id").avg("forecast_units").collect())

    base_forecasts = get_mean_forecasts()
    assert base_forecasts["RARE"] == pytest.approx(0.2, abs=0.05)
    assert get_mean_forecasts(SHORT=list(range(10, 200, 3)))["BULK"] != pytest.approx(
        base_forecasts["BULK"]
    )


def test_lost_demand_outperforms_in_stock_mean_without_target_leakage(spark, sample):
    ledger_df = Warehouse(spark, sample).ledger
    result_df = estimate_lost_demand(ledger_df)
    scored_df = result_df.filter("actual_demand >= 0").drop("sku_id", "date")
    sold, actual, baseline, estimate = np.array(collect_rows(scored_df)).T
    assert np.abs(actual - estimate).sum() < 0.97 * np.abs(actual - baseline).sum()
    assert (estimate - sold).sum() == pytest.approx((actual - sold).sum(), rel=0.2)
    unlabelled_df = ledger_df.select(
        "sku_id", "date", "units_sold", "on_hand_units"
    ).repartition(5)
    columns = ("sku_id", "date", "estimated_demand")
    masked_result_df = estimate_lost_demand(
        unlabelled_df.withColumn("demand_units", lit(0))
    )
    assert collect_sorted_rows(masked_result_df, *columns) == collect_sorted_rows(
        result_df, *columns
    )


def test_estimated_demand_is_at_least_units_sold_on_every_sold_out_day(spark, data_dir):
    result_df = queries.estimate_lost_demand(spark, data_dir)
    assert_matches_sql(result_df.drop("estimated_demand"), SOLD_OUT_DAYS_SQL, data_dir)
    assert all(
        sold <= estimate < np.inf
        for sold, estimate in collect_rows(result_df, "units_sold", "estimated_demand")
    )


def test_lost_demand_scales_partitions_with_row_count_and_sorts_twice(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    sold_out_row = {"date": day(1), "units_sold": 1, "on_hand_units": 0}
    ledger_df = make_df(
        spark,
        LEDGER,
        [{"sku_id": str(i), **sold_out_row} for i in range(10 * num_partitions)],
    )
    result_df = estimate_lost_demand(ledger_df)
    assert get_physical_plan(result_df).count("Sort [") == 2
    assert result_df.rdd.getNumPartitions() == num_partitions
    assert collect_rows(result_df, "estimated_demand") == [(1,)] * 10 * num_partitions


def test_lost_demand_window_spans_56_days_before_and_after(spark):
    sales_by_offset = {-57: 1, -56: 2, 0: 0, 56: 4, 57: 9}
    ledger_rows = [
        {
            "sku_id": "A",
            "date": day(offset),
            "units_sold": units,
            "on_hand_units": units,
        }
        for offset, units in sales_by_offset.items()
    ]
    (row,) = estimate_lost_demand(make_df(spark, LEDGER, ledger_rows)).collect()
    assert row.estimated_demand == pytest.approx(
        (6 + 5 * 4) / 7 * (6 + 10 * 4) / 12 / 4
    )


def test_risk_model_scores_every_holdout_example(spark, data_dir):
    scored_df = queries.stockout_risk_model(spark, data_dir)
    holdout_sql = f"SELECT sku_id, date, label FROM ({CASES_SQL}) WHERE age < 63"
    assert_matches_sql(scored_df.drop("risk"), holdout_sql, data_dir)
    assert all(
        0 <= probability <= 1 for (probability,) in collect_rows(scored_df, "risk")
    )


def test_risk_model_meets_auc_and_brier_score_thresholds(spark, sample):
    labels, probabilities = np.array(
        collect_rows(queries.stockout_risk_model(spark, sample), "label", "risk")
    ).T
    base_rate = run_duckdb_query(
        f"SELECT avg(label) FROM ({CASES_SQL}) WHERE age >= 70", sample
    )[0][0].as_py()
    assert (
        probabilities[labels == 1, None] > probabilities[labels == 0]
    ).mean() >= 0.85
    assert ((probabilities - labels) ** 2).mean() <= 0.8 * (
        (base_rate - labels) ** 2
    ).mean()


def test_risk_features_do_not_leak_future_data(spark, awkward):
    warehouse = Warehouse(spark, awkward)

    def collect_features(ledger_df):
        return set(
            collect_rows(
                risk.build_stockout_examples(ledger_df, warehouse.skus).drop("label")
            )
        )

    features_before_cutoff = collect_features(
        warehouse.ledger.filter(col("date") < day(780))
    )
    assert features_before_cutoff and features_before_cutoff < collect_features(
        warehouse.ledger
    )


def test_risk_is_zero_without_stockouts(spark):
    rows = [
        {"sku_id": "A", "date": day(day_num), "is_stockout": 0}
        for day_num in range(1, 100)
    ]
    scored_df = risk.stockout_risk(
        make_df(spark, LEDGER, rows), make_df(spark, SKUS, [])
    )
    assert collect_rows(scored_df, "risk") == [(0.0,)] * 56


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_each_sku_is_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.sku_segments(spark, data_dir)
    assert_matches_sql(result_df.drop("segment"), FEATURES_SQL, data_dir)
    matrix = np.array(collect_rows(result_df.drop("sku_id")))
    features, labels = matrix[:, :3], matrix[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize(
    "costs", [[], [3], [3, 3, 3], [1, 2, 2], [1] * 40 + [2, 3, 4, 5]]
)
def test_assigns_one_segment_per_distinct_point_when_at_most_k(spark, costs):
    sku_rows = [{"sku_id": f"S{i}", "unit_cost": cost} for i, cost in enumerate(costs)]
    skus_df = make_df(spark, SKUS, sku_rows)
    demand_df = make_demand_df(spark, **{f"S{i}": [1, 0, 0] for i in range(len(costs))})
    result = collect_rows(
        segments.sku_segments(demand_df, skus_df), "log_cost", "segment"
    )
    assert len(result) == len(costs)
    assert sorted(segment for _, segment in set(result)) == list(range(len(set(costs))))


def test_segmentation_raises_when_clustering_does_not_converge(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(segments, "MAX_STARTS", 2)
    with pytest.raises(ValueError, match="none of 2 starts"):
        queries.sku_segments(spark, sample)
