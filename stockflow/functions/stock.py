"""Shared ledger expressions: stock classes, flags, latest values and planning formulas."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, max_by, sin, sqrt, weekday, when

from stockflow.functions.arithmetic import clip_lower
from stockflow.functions.dates import DAYS_PER_YEAR

SERIALISED = "serialised"
BULK = "non-serialised"

# Lower bounds, in units per day, that keep plans, policies and cover defined for zero-demand items.
MIN_SERIALISED_PLAN = 0.002
MIN_BULK_PLAN = 0.05
MIN_POLICY_DEMAND = 0.001
MIN_COVER_DEMAND = 0.1


def is_serialised() -> Column:
    """Check whether an item is tracked in whole units. Any other spelling, or null, means bulk."""
    return col("tracking_type").eqNullSafe(SERIALISED)


def stock_class() -> Column:
    """Normalise the tracking type, mapping unrecognised values to bulk."""
    return when(is_serialised(), SERIALISED).otherwise(BULK)


def unit_margin() -> Column:
    """Return the unit margin, i.e. the cost of one lost sale; negative if sold below cost."""
    return col("unit_price") - col("unit_cost")


def target_cover_days(review_period: int) -> Column:
    """Return the target days of cover: lead time plus review period."""
    return col("lead_time_days").cast("long") + review_period


def is_stockout() -> Column:
    """Check whether the row is flagged as a stockout (lost demand)."""
    return col("is_stockout") == 1


def is_overstock() -> Column:
    """Check whether the row is flagged as overstocked."""
    return col("is_overstock") == 1


def imbalance_direction() -> Column:
    """Label the row ``stockout`` or ``overstock``, in that order of precedence; otherwise null."""
    return when(is_stockout(), "stockout").when(is_overstock(), "overstock")


def latest_values(*column_names: str) -> list[Column]:
    """Return aggregates that select each column, nulls included, from the group's latest row.

    Using one ``max_by`` per column allows a hash aggregation with partial aggregation before the
    shuffle. Dates are unique within a SKU, so all columns come from the same row.
    """
    return [max_by(name, "date").alias(name) for name in column_names]


def date_if(condition: Column) -> Column:
    """Return the row's date if the condition is true, otherwise null."""
    return when(condition, col("date"))


def last_order_date() -> Column:
    """Return an aggregate for the latest date on which an order was placed."""
    return F.max(date_if(col("order_placed_units") > 0))


def latest_non_null(column_name: str) -> Column:
    """Return an aggregate for the column's latest non-null value."""
    return max_by(column_name, date_if(col(column_name).isNotNull())).alias(column_name)


def weekly_seasonality(day: Column | str) -> Column:
    """Return the weekly demand seasonality in [-1, 1]: highest on Tuesday, lowest on Friday."""
    return sin(2 * math.pi * (weekday(day) + 1) / 7)


def planned_demand(day: Column, trend_start: Column) -> Column:
    """Compute daily demand from an item's planning parameters, trending from ``trend_start``."""
    base, slope, amplitude = (
        col(name).cast("double")
        for name in ("base_daily_demand", "trend_per_year", "weekly_amplitude")
    )
    level = base * (1 + slope * datediff(day, trend_start) / DAYS_PER_YEAR)
    return when(is_serialised(), clip_lower(level, MIN_SERIALISED_PLAN)).otherwise(
        clip_lower(level * (1 + amplitude * weekly_seasonality(day)), MIN_BULK_PLAN)
    )


def reorder_levels(
    mean: Column,
    stddev: Column,
    safety_factor: Column | float,
    review_period: Column | int,
) -> dict[str, Column]:
    """Compute safety stock, reorder point and order-up-to level from daily demand statistics."""
    lead_time = col("lead_time_days")
    safety_stock = safety_factor * stddev * sqrt(clip_lower(lead_time, 1))
    reorder_point = mean * lead_time + safety_stock
    order_up_to = reorder_point + mean * review_period
    return {
        "safety_stock": safety_stock,
        "reorder_point": reorder_point,
        "order_up_to_level": when(
            is_serialised(), clip_lower(order_up_to, 1)
        ).otherwise(order_up_to),
    }
