"""Backtest reorder policies against historical demand.

Demand is shuffled once, into one row per SKU. SKUs without a lead time of at least one day cannot
be simulated and are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stockflow.functions.arithmetic import to_decimal
from stockflow.functions.stock import latest_values, reorder_levels
from stockflow.operators.actions import (
    order_by_impact,
    latest_state,
    filter_actionable,
    with_impact,
)
from stockflow.operators.ledger import (
    positive_quantity_flag,
    with_cover_metrics,
    with_value_columns,
)
from stockflow.operators.partitioning import repartition_by_sku
from stockflow.operators.replay import (
    MOVEMENT_COLUMNS,
    PolicySimulation,
    fixed_levels,
    to_ledger_movements,
    build_sku_series,
)
from stockflow.operators.series import array_demand_stats, policy_moments
from stockflow.schemas import LEDGER, UNITS, VALUE
from stockflow.settings import DEFAULT_POLICY, PolicySettings

POLICY_LEVEL_COLUMNS = ("reorder_point", "order_up_to_level", "safety_stock")


def moments_from_sums(sums: Column) -> tuple[Column, Column]:
    """Return the mean and standard deviation from :func:`~series.array_demand_stats` output."""
    return policy_moments(sums["days"], sums["units"], sums["squares"])


def with_moments(series: DataFrame, window_days: int | Column) -> DataFrame:
    """Add the mean and standard deviation of demand over each series' first ``window_days``."""
    mean, stddev = moments_from_sums(col("sums"))
    return (
        series.withColumn("sums", array_demand_stats(F.slice("demand", 1, window_days)))
        .withColumns({"mean_demand": mean, "sd_demand": stddev})
        .drop("sums")
    )


def with_policy_levels(
    series: DataFrame, safety_factor: Column | float, review_period: Column | int
) -> DataFrame:
    """Add ``POLICY_LEVEL_COLUMNS``, computed from the output of :func:`with_moments`."""
    mean = col("mean_demand")
    stddev = col("sd_demand")
    return series.withColumns(
        reorder_levels(mean, stddev, safety_factor, review_period)
    )


def static_policy(
    demand: DataFrame, skus: DataFrame, settings: PolicySettings
) -> DataFrame:
    """Return each SKU's demand series with policy levels set from its initial policy window."""
    series = with_moments(build_sku_series(demand, skus), settings.policy_window)
    return with_policy_levels(series, settings.safety_factor, settings.review_period)


def build_ledger(
    demand: DataFrame,
    skus: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
    every_day: bool = True,
) -> DataFrame:
    """Simulate the ledger under a static policy that is set from early demand and never revised.

    If ``every_day`` is false, return only stockout days and each SKU's last day.
    """
    policy_struct = struct(
        *(to_decimal(name, UNITS).alias(name) for name in POLICY_LEVEL_COLUMNS)
    )
    series = static_policy(repartition_by_sku(demand), skus, settings).withColumn(
        "policy", policy_struct
    )
    passthrough_cols = ("policy", "lead_time_days", "unit_cost", "unit_price")
    daily_df = PolicySimulation(fixed_levels()).days(
        series,
        *passthrough_cols,
        recent_window=settings.recent_window,
        every_day=every_day
    )
    rounded_df = (
        with_cover_metrics(daily_df.select("*", "policy.*"), settings)
        .withColumn("is_stockout", positive_quantity_flag(col("stockout_units")))
        .withColumns({name: to_decimal(name, UNITS) for name in MOVEMENT_COLUMNS})
    )
    return with_value_columns(rounded_df, VALUE).select(*LEDGER.columns)


def backtest_action_list(
    demand: DataFrame, skus: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Rank the SKUs that end :func:`build_ledger` stocked out or overstocked by monetary impact."""
    ledger = build_ledger(demand, skus, settings, every_day=False)
    actionable_df = with_impact(filter_actionable(latest_state(ledger)))
    return order_by_impact(actionable_df.select("sku_id", "direction", "impact_value"))


def replay_policy(demand: DataFrame, ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Simulate daily movements over each SKU's full history using its current policy levels."""
    level_cols = ["reorder_point", "order_up_to_level"]
    current_levels = (
        ledger.dropna(subset=level_cols)
        .groupBy("sku_id")
        .agg(*latest_values(*level_cols))
    )
    series = build_sku_series(demand, skus).join(current_levels, "sku_id")
    return to_ledger_movements(PolicySimulation(fixed_levels()).days(series))
