"""Jobs that fit models to stored historical data."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import (
    demand_profiles,
    forecasts,
    lookalikes,
    lost_demand,
    pooled_forecast,
    risk,
    segments,
)
from stockflow.sources.warehouse import Warehouse


def fit_demand_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit base rate, trend, weekly amplitude and noise per SKU to replace planner estimates."""
    return demand_profiles.fit_demand_shape(Warehouse(spark, data_dir).demand)


def croston_forecast(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Forecast intermittent demand for serialised equipment using Croston's method."""
    tables = Warehouse(spark, data_dir)
    return forecasts.croston_forecast(tables.demand, tables.skus, weight)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bulk SKU demand by exponential smoothing, tuning the smoothing factor per SKU."""
    tables = Warehouse(spark, data_dir)
    return forecasts.smoothing_forecast(tables.demand, tables.skus)


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Train a pooled daily forecast and backtest it on the latest weeks against a mean baseline."""
    tables = Warehouse(spark, data_dir)
    return pooled_forecast.demand_forecast(tables.demand, tables.skus, horizon)


def estimate_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand on stockout days using only sales and stock levels."""
    return lost_demand.estimate_lost_demand(Warehouse(spark, data_dir).ledger)


def new_sku_demand_estimate(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Estimate demand for SKUs with little history from the most similar established SKUs."""
    tables = Warehouse(spark, data_dir)
    return lookalikes.new_sku_demand_estimate(tables.demand, tables.skus, k)


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a stockout within a week, scoring the latest ledger weeks."""
    tables = Warehouse(spark, data_dir)
    return risk.stockout_risk(tables.ledger, tables.skus)


def sku_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster SKUs by volume, intermittency and cost so that policies can be set per segment."""
    tables = Warehouse(spark, data_dir)
    return segments.sku_segments(tables.demand, tables.skus, k)
