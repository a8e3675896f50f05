"""Jobs that aggregate requests into daily demand, compute planned demand and profile actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateSpan
from stockflow.operators import demand_profiles, requests, series
from stockflow.settings import DEFAULT_POLICY
from stockflow.sources.warehouse import Warehouse


def densify_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 4, 1),
    end: date = date(2026, 6, 30),
) -> DataFrame:
    """Aggregate requests to one row per SKU and day in a period, zero-filling missing days."""
    span = DateSpan(start, end)
    warehouse = Warehouse(spark, data_dir)
    daily_demand = requests.aggregate_daily_requests(warehouse.events, span)
    return requests.densify_demand(daily_demand, warehouse.skus, span)


def late_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and duplicate demand per day, and when each day can be finalised."""
    return requests.late_demand_report(Warehouse(spark, data_dir).events)


def expected_demand(
    spark: SparkSession, data_dir: str, end: date = date(2026, 6, 1), years: float = 2.0
) -> DataFrame:
    """Compute each SKU's planned daily demand from its base rate, trend and weekly seasonality."""
    span = DateSpan.years_until(end, years)
    return demand_profiles.expected_demand(Warehouse(spark, data_dir).skus, span)


def plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual demand for each SKU."""
    warehouse = Warehouse(spark, data_dir)
    return demand_profiles.plan_accuracy(warehouse.demand, warehouse.skus)


def demand_moments(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_POLICY.policy_window
) -> DataFrame:
    """Compute each SKU's demand mean and standard deviation over the initial policy window."""
    return series.demand_moments(Warehouse(spark, data_dir).demand, days)


def recent_demand(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_POLICY.recent_window
) -> DataFrame:
    """Compute the trailing mean demand per SKU and day, used to assess days of cover."""
    return series.recent_demand(Warehouse(spark, data_dir).demand, days)


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's demand as smooth, erratic, intermittent or lumpy.

    This identifies the SKUs for which the safety-stock formula is a poor fit.
    """
    return demand_profiles.demand_pattern_classes(Warehouse(spark, data_dir).demand)


def demand_drift_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether rising demand leads to stockouts and falling demand to overstock."""
    warehouse = Warehouse(spark, data_dir)
    return demand_profiles.demand_drift_outcomes(warehouse.demand, warehouse.ledger)


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days far above a SKU's recent demand and report whether they caused a stockout."""
    warehouse = Warehouse(spark, data_dir)
    return demand_profiles.demand_spikes(warehouse.demand, warehouse.ledger)
