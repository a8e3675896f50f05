"""Optimise reorder levels jointly across SKUs, subject to a cap on inventory capital."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stockflow.functions.arithmetic import percent, safe_ratio, total
from stockflow.functions.stock import reorder_levels, unit_margin
from stockflow.functions.windows import before
from stockflow.operators.backtests import with_moments
from stockflow.operators.ordered import OrderedBlocks
from stockflow.operators.replay import PolicySimulation, fixed_levels, build_sku_series
from stockflow.schemas import SUBTOTAL, TOTAL
from stockflow.settings import DEFAULT_POLICY, PolicySettings
from stockflow.sources.workspace import checkpoint

CANDIDATE_SAFETY_FACTORS = (0.0, 0.84, 1.65, 2.5, 3.5, 5.0, 8.0)
CANDIDATE_REVIEW_PERIODS = (3, 7, 14, 28, 56)


def capital_constrained_policy(
    demand: DataFrame,
    skus: DataFrame,
    cap: Decimal | None = None,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Choose reorder levels to minimise backtested lost margin within a cap on mean stock value.

    ``cap`` defaults to the capital held under the standard policy. Each row includes the standard
    policy's metrics for comparison with those of the chosen levels.
    """
    options_df = checkpoint(policy_options(demand, skus, settings))
    standard_df = options_df.filter("is_standard").select(
        "sku_id",
        col("stock_value").alias("standard_stock_value"),
        col("lost_margin").alias("standard_lost_margin"),
    )
    if cap is None:
        cap = standard_df.agg(total("standard_stock_value")).first()[0]
    chosen_df = choose_within_cap(options_df.drop("is_standard"), cap).join(
        standard_df, "sku_id"
    )
    monetary_cols = [
        "stock_value",
        "lost_margin",
        "standard_stock_value",
        "standard_lost_margin",
    ]
    return chosen_df.select(
        "sku_id",
        "reorder_point",
        "order_up_to_level",
        "service_level_pct",
        *(col(name).cast(TOTAL) for name in monetary_cols),
        lit(cap).cast(TOTAL).alias("capital_cap"),
    )


def policy_options(
    demand: DataFrame,
    skus: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
    safety_factors: Sequence[float] = CANDIDATE_SAFETY_FACTORS,
    review_periods: Sequence[int] = CANDIDATE_REVIEW_PERIODS,
) -> DataFrame:
    """Backtest the standard policy, a grid of alternatives and a zero-stock policy for each SKU.

    Grid levels are computed from the full demand history. A SKU that lacks a positive cost or a
    price cannot be compared with other SKUs, so the standard policy is its only option.
    """

    def build_option(
        reorder_point: Column, order_up_to: Column, is_standard: bool = False
    ) -> Column:
        return struct(
            reorder_point.alias("reorder_point"),
            order_up_to.alias("order_up_to_level"),
            lit(is_standard).alias("is_standard"),
        )

    def compute_option(
        z: Column | float, period: Column | int, is_standard: bool = False
    ) -> Column:
        levels = reorder_levels(col("mean_demand"), col("sd_demand"), z, period)
        return build_option(
            levels["reorder_point"], levels["order_up_to_level"], is_standard
        )

    grid = flatten(
        transform(
            lit(list(safety_factors)),
            lambda z: transform(
                lit(list(review_periods)), lambda period: compute_option(z, period)
            ),
        )
    )
    alternatives = array_append(grid, build_option(lit(0.0), lit(0.0)))
    is_priced = (col("unit_cost") > 0) & col("unit_price").isNotNull()
    options = when(is_priced, array_append(alternatives, col("standard"))).otherwise(
        array("standard")
    )
    series = with_moments(
        build_sku_series(demand, skus), settings.policy_window
    ).withColumn(
        "standard",
        compute_option(
            settings.safety_factor, settings.review_period, is_standard=True
        ),
    )
    scenarios_df = with_moments(series, size("demand")).select("*", inline(options))
    option_cols = ("reorder_point", "order_up_to_level", "is_standard")
    return (
        PolicySimulation(fixed_levels())
        .totals(scenarios_df, *option_cols, "unit_cost", "unit_price")
        .select(
            "sku_id",
            *option_cols,
            (100 - percent("lost_units", "demand_units")).alias("service_level_pct"),
            coalesce(col("mean_stock") * col("unit_cost"), lit(0))
            .cast(SUBTOTAL)
            .alias("stock_value"),
            (col("lost_units") * unit_margin()).cast(SUBTOTAL).alias("lost_margin"),
        )
    )


def choose_within_cap(options_df: DataFrame, cap: Decimal) -> DataFrame:
    """Select one option per SKU to reduce total ``lost_margin`` with ``stock_value`` within ``cap``.

    Uses marginal analysis, the greedy heuristic for the multiple-choice knapsack problem. Every
    SKU starts at its cheapest option. The steps along each SKU's convex hull are ranked across
    SKUs by margin saved per unit of capital, and applied until one would exceed the cap. The
    result is optimal for the capital used up to that point. Further passes allocate the remaining
    capital until no SKU's next option is affordable.
    """
    sort_cols = ("stock_value", "lost_margin", "order_up_to_level", "reorder_point")
    cheaper_window = before(Window.partitionBy("sku_id").orderBy(*sort_cols))
    is_efficient = coalesce(
        col("lost_margin") < F.min("lost_margin").over(cheaper_window), lit(True)
    )
    other_cols = [
        name for name in options_df.columns if name not in ("sku_id", "stock_value")
    ]
    frontiers_df = (
        options_df.withColumn("improves", is_efficient)
        .filter("improves")
        .groupBy("sku_id")
        .agg(
            sort_array(collect_list(struct("stock_value", *other_cols))).alias(
                "frontier"
            )
        )
    )
    current_value, next_value = (
        get("frontier", index)["stock_value"] for index in (0, 1)
    )
    while True:
        frontiers_df = checkpoint(frontiers_df)
        committed, min_step_cost = frontiers_df.agg(
            total(current_value), F.min(next_value - current_value)
        ).first()
        if committed > cap:
            raise ValueError(
                f"the cheapest options hold {committed}, more than the cap of {cap}"
            )
        if min_step_cost is None or committed + min_step_cost > cap:
            return frontiers_df.select("sku_id", inline(F.slice("frontier", 1, 1)))
        frontiers_df = _apply_greedy_steps(frontiers_df, cap - committed)


def _apply_greedy_steps(frontiers_df: DataFrame, budget: Decimal) -> DataFrame:
    """Spend up to ``budget`` and trim each frontier to start at the SKU's selected option."""
    current_value = col("frontier")[0]["stock_value"]
    affordable = F.filter(
        "frontier", lambda option: option["stock_value"] - current_value <= budget
    )
    steps_df = (
        frontiers_df.withColumn("reachable", affordable)
        .withColumn("hull", _convex_hull(col("reachable")))
        .select("sku_id", inline(_hull_steps(col("hull"))))
    )
    upgrades_df = (
        OrderedBlocks.of(steps_df, [desc("gain"), "sku_id", "reached"])
        .running_total("price", "spent")
        .filter(col("spent") <= budget)
        .groupBy("sku_id")
        .agg(F.max("reached").alias("reached"))
    )
    selected_value = coalesce("reached", current_value)
    remaining_options = F.filter(
        "frontier", lambda option: option["stock_value"] >= selected_value
    )
    return frontiers_df.join(upgrades_df, "sku_id", "left").select(
        "sku_id", remaining_options.alias("frontier")
    )


def _convex_hull(options: Column) -> Column:
    """Return the options on the convex hull, along which marginal gain strictly decreases."""

    def is_vertex(option: Column, index: Column) -> Column:
        lower = F.slice(options, 1, index)
        higher = F.slice(options, index + 2, size(options))
        min_gain_before = array_min(
            transform(lower, lambda other: _marginal_gain(other, option))
        )
        max_gain_after = array_max(
            transform(higher, lambda other: _marginal_gain(option, other))
        )
        return coalesce(min_gain_before > max_gain_after, lit(True))

    return F.filter(options, is_vertex)


def _hull_steps(hull: Column) -> Column:
    def build_step(lower: Column, higher: Column) -> Column:
        return struct(
            _marginal_gain(lower, higher).alias("gain"),
            (higher["stock_value"] - lower["stock_value"]).alias("price"),
            higher["stock_value"].alias("reached"),
        )

    num_steps = size(hull) - 1
    return zip_with(
        F.slice(hull, 1, num_steps), F.slice(hull, 2, num_steps), build_step
    )


def _marginal_gain(lower: Column, higher: Column) -> Column:
    """Return the margin saved per unit of extra capital by moving to a more expensive option."""
    margin_saved = lower["lost_margin"] - higher["lost_margin"]
    return safe_ratio(margin_saved, higher["stock_value"] - lower["stock_value"])
