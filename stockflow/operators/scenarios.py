"""Backtests that compare policies by exploding each SKU's row into one row per scenario."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from stockflow.functions.arithmetic import TOLERANCE, percent, total
from stockflow.functions.stock import reorder_levels, unit_margin
from stockflow.operators.backtests import (
    static_policy,
    moments_from_sums,
    with_policy_levels,
    with_moments,
)
from stockflow.operators.replay import (
    PolicySimulation,
    fixed_levels,
    levels_effective_from,
    build_sku_series,
)
from stockflow.operators.series import array_demand_stats
from stockflow.schemas import FACTOR
from stockflow.settings import DEFAULT_POLICY, PolicySettings

# Standard normal quantiles for cycle service levels of 80, 90, 95 and 99%.
SWEEP_SAFETY_FACTORS = tuple(map(Decimal, ("0.84", "1.28", "1.65", "2.33")))
SWEEP_REVIEW_PERIODS = (7, 14, 28)
SAFETY_FACTOR_GRID = tuple(Decimal("0.15") * step for step in range(31))


def with_scenarios(
    series: DataFrame, safety_factors: Sequence[Decimal], review_periods: Sequence[int]
) -> DataFrame:
    """Return one row per series, safety factor ``z`` and ``review_period``, with policy levels."""
    grid = [
        struct(lit(z).cast(FACTOR).alias("z"), lit(days).alias("review_period"))
        for z, days in product(safety_factors, review_periods)
    ]
    scenarios = series.select("*", inline(array(*grid)))
    return with_policy_levels(scenarios, col("z").cast("double"), col("review_period"))


def policy_sweep(
    demand: DataFrame,
    skus: DataFrame,
    safety_factors: Sequence[Decimal] = SWEEP_SAFETY_FACTORS,
    review_periods: Sequence[int] = SWEEP_REVIEW_PERIODS,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compare service level and mean stock value for each safety factor and review period."""
    series = with_moments(build_sku_series(demand, skus), settings.policy_window)
    scenarios = with_scenarios(series, safety_factors, review_periods)
    total_demand = F.sum("demand_units")
    return (
        PolicySimulation(fixed_levels())
        .totals(scenarios, "z", "review_period", "unit_cost")
        .groupBy("z", "review_period")
        .agg(
            F.sum("lost_units").alias("lost_units"),
            percent(total_demand - F.sum("lost_units"), total_demand).alias(
                "service_level_pct"
            ),
            F.sum("order_count").alias("order_count"),
            total(col("mean_stock") * col("unit_cost")).alias("mean_stock_value"),
        )
    )


def smallest_safety_factor(
    demand: DataFrame,
    skus: DataFrame,
    target_pct: float = 95,
    safety_factors: Sequence[Decimal] = SAFETY_FACTOR_GRID,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Find the smallest safety factor that reaches a ``target_pct`` fill rate per SKU with demand.

    Uses grid search rather than bisection because the fill rate is not monotonic: a higher factor
    can shift an order to a worse day.
    """
    series = with_moments(build_sku_series(demand, skus), settings.policy_window)
    scenarios = with_scenarios(series, safety_factors, [settings.review_period])
    units_sold = col("demand_units") - col("lost_units")
    qualifying_z = when(
        units_sold >= col("demand_units") * target_pct / 100 - TOLERANCE, col("z")
    )
    return (
        PolicySimulation(fixed_levels())
        .totals(scenarios, "z", "reorder_point")
        .filter(col("demand_units") > 0)
        .groupBy("sku_id")
        .agg(
            F.min(qualifying_z).alias("z"),
            min_by("reorder_point", qualifying_z).alias("reorder_point"),
            min_by(percent(units_sold, "demand_units"), qualifying_z).alias(
                "service_level_pct"
            ),
        )
    )


def rolling_policy_backtest(
    demand: DataFrame,
    skus: DataFrame,
    revision_days: int = 28,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compare a ``frozen`` policy with a ``rolling`` one revised every ``revision_days``, per SKU."""
    window_days = settings.policy_window

    def build_revision(stats: Column, index: Column) -> Column:
        levels = reorder_levels(
            *moments_from_sums(stats), settings.safety_factor, settings.review_period
        )
        effective_day = when(index == 0, 0).otherwise(
            window_days + index * revision_days
        )
        return levels_effective_from(
            effective_day, levels["reorder_point"], levels["order_up_to_level"]
        )

    last_start = greatest(size("demand") - window_days - 1, lit(0))
    window_starts = sequence(lit(0), last_start, lit(revision_days))
    window_stats = transform(
        window_starts,
        lambda start: array_demand_stats(F.slice("demand", start + 1, window_days)),
    )
    policies = create_map(
        lit("frozen"), F.slice("revisions", 1, 1), lit("rolling"), col("revisions")
    )
    scenarios = (
        build_sku_series(demand, skus)
        .withColumn("revisions", transform(window_stats, build_revision))
        .select("*", explode(policies).alias("policy", "schedule"))
    )
    return (
        PolicySimulation(col("schedule"))
        .totals(scenarios, "policy")
        .drop("demand_units")
    )


def slow_supplier_backtest(
    demand: DataFrame,
    skus: DataFrame,
    terms: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compare lost margin per supplier under planned and worst-case lead times."""
    lead_time = col("lead_time_days")
    lead_time_by_scenario = create_map(
        lit("planned"), lead_time, lit("slow"), greatest(lead_time, "max_lead_days")
    )
    scenarios = (
        static_policy(demand, skus.join(terms, "supplier", "left"), settings)
        .withColumn("margin", unit_margin())
        .select("*", explode(lead_time_by_scenario).alias("pace", "days_to_deliver"))
    )

    def sum_lost_margin(scenario: str) -> Column:
        lost_margin = when(col("pace") == scenario, col("lost_units") * col("margin"))
        return total(lost_margin).alias(f"{scenario}_lost_value")

    return (
        PolicySimulation(fixed_levels(), delivery_days="days_to_deliver")
        .totals(scenarios, "supplier", "pace", "margin")
        .groupBy("supplier")
        .agg(
            count_if(col("pace") == "planned").alias("sku_count"),
            sum_lost_margin("planned"),
            sum_lost_margin("slow"),
        )
    )
