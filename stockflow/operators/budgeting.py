"""Allocate a limited purchasing budget across replenishment needs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, desc, lit, when

from stockflow.functions.arithmetic import monetary_value, total
from stockflow.functions.stock import is_serialised
from stockflow.operators.actions import latest_state
from stockflow.operators.joins import join_sku_attributes
from stockflow.operators.ordered import OrderedBlocks
from stockflow.schemas import SUBTOTAL, TOTAL, UNIT_DIFFERENCE
from stockflow.sources.workspace import checkpoint


def budgeted_replenishment(
    ledger: DataFrame, skus: DataFrame, budget: Decimal | None = None
) -> DataFrame:
    """Flag the SKUs to replenish within a budget, prioritising those with the most lost sales.

    A SKU is funded in full or not at all. ``budget`` defaults to half the total value of all needs.
    """
    shortfall = (
        col("order_up_to_level") - col("on_hand_units") - col("in_transit_units")
    )
    need_units = (
        when(is_serialised(), ceil(shortfall))
        .otherwise(shortfall)
        .cast(UNIT_DIFFERENCE)
    )
    needs_df = (
        join_sku_attributes(latest_state(ledger), skus, "tracking_type", "unit_cost")
        .filter((need_units > 0) & (col("unit_cost") > 0))
        .select(
            "sku_id",
            coalesce("lost_sales_to_date", lit(0)).alias("lost"),
            need_units.alias("need_units"),
            monetary_value(need_units, "unit_cost").cast(SUBTOTAL).alias("need_value"),
        )
    )
    ranked_df = checkpoint(
        OrderedBlocks.of(needs_df, [desc("lost"), "sku_id"]).row_numbers("priority")
    )
    if budget is None:
        budget = ranked_df.agg(total("need_value")).first()[0] / 2
    return ranked_df.select(
        "sku_id",
        "priority",
        "need_units",
        col("need_value").cast(TOTAL),
        _first_fit(ranked_df, budget).alias("funded"),
    )


def _first_fit(ranked_df: DataFrame, budget: Decimal) -> Column:
    """Return a boolean column marking the needs funded by first-fit allocation in priority order.

    First fit is sequential, but many rows can be decided in one pass. A need is small if it is at
    most half of the remaining budget. Small needs are funded and large ones skipped up to a pivot
    row: the first small need that does not fit or the first large one that does. A single running
    total finds the pivot. Each pass more than halves the remaining budget, so few passes are
    needed for any input.
    """
    value = col("need_value")
    priority = col("priority")
    is_funded = lit(False)
    last_priority = 0
    remaining = budget
    while True:
        is_pending = priority > last_priority
        is_small = value * 2 <= remaining
        small_value = when(is_small, value).otherwise(0)
        candidates = OrderedBlocks(
            ranked_df.filter(is_pending & (value <= remaining)), ["priority"]
        )
        spent_before = col("spent") - small_value
        fits_budget = spent_before + value <= remaining
        pivot_row = (
            candidates.running_total(small_value, "spent")
            .filter(is_small != fits_budget)
            .select(
                priority,
                value,
                fits_budget.alias("fits"),
                spent_before.alias("spent_before"),
            )
            .orderBy(priority)
            .first()
        )
        if pivot_row is None:
            return is_funded | (is_pending & is_small)
        is_funded |= is_pending & is_small & (priority < pivot_row.priority)
        last_priority = pivot_row.priority
        remaining = remaining - pivot_row.spent_before
        if pivot_row.fits:
            is_funded |= priority == pivot_row.priority
            remaining -= pivot_row.need_value
