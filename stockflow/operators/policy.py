"""Reorder levels derived from demand, and the resulting order proposals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from stockflow.functions.arithmetic import (
    TOLERANCE,
    percent,
    monetary_value,
    safe_ratio,
    to_decimal,
)
from stockflow.functions.dates import date_literal
from stockflow.functions.stock import (
    date_if,
    is_serialised,
    last_order_date,
    latest_values,
    latest_non_null,
    reorder_levels,
    is_stockout,
    target_cover_days,
    unit_margin,
)
from stockflow.functions.windows import (
    sku_date_window,
    reaches_cumulative_share,
    unbounded_frame,
)
from stockflow.operators.actions import latest_state
from stockflow.operators.joins import join_sku_attributes
from stockflow.operators.series import demand_moments
from stockflow.schemas import UNITS
from stockflow.settings import DEFAULT_POLICY, PolicySettings

POLICY_COLUMNS = (
    "sku_id",
    "window_days",
    "mean_demand",
    "sd_demand",
    "safety_stock",
    "reorder_point",
    "order_up_to_level",
)


def filter_orderable_skus(skus: DataFrame) -> DataFrame:
    """Return the SKUs whose orders can be scheduled: those with a lead time of at least one day."""
    return skus.filter(col("lead_time_days") >= 1)


def filter_unorderable_skus(skus: DataFrame) -> DataFrame:
    """Return the SKUs excluded by :func:`filter_orderable_skus`."""
    return skus.filter(coalesce("lead_time_days", lit(0)) < 1)


def reorder_policy(
    demand: DataFrame, skus: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Compute each SKU's reorder levels and cover thresholds from its initial demand window."""
    target_days = target_cover_days(settings.review_period)
    return _compute_reorder_levels(demand, skus, settings, from_end=False).select(
        *POLICY_COLUMNS,
        target_days.alias("target_cover_days"),
        (target_days + settings.buffer_days).alias("overstock_days"),
    )


def refreshed_reorder_points(
    demand: DataFrame,
    ledger: DataFrame,
    skus: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute each SKU's levels from its latest demand and compare with its current reorder point."""
    current_reorder_points = ledger.groupBy("sku_id").agg(
        latest_non_null("reorder_point").alias("current_reorder_point")
    )
    return (
        _compute_reorder_levels(demand, skus, settings, from_end=True)
        .join(current_reorder_points, "sku_id", "left")
        .select(
            *POLICY_COLUMNS,
            "current_reorder_point",
            safe_ratio("reorder_point", "current_reorder_point").alias("change_ratio"),
        )
    )


def reorder_proposals(
    demand: DataFrame,
    ledger: DataFrame,
    skus: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compute today's order quantities and costs using reorder levels from the latest demand."""
    stock = (
        latest_state(ledger)
        .select("sku_id", "on_hand_units", "in_transit_units")
        .filter(col("on_hand_units").isNotNull())
    )
    on_hand = col("on_hand_units").cast("double")
    nothing_in_transit = coalesce("in_transit_units", lit(0)) <= 0
    needs_reorder = nothing_in_transit & (on_hand <= col("reorder_point") + TOLERANCE)
    shortfall = col("order_up_to_level") - on_hand
    order_units = (
        when(~needs_reorder, 0)
        .when(is_serialised(), ceil(shortfall - TOLERANCE))
        .otherwise(shortfall)
    )
    return (
        _compute_reorder_levels(
            demand, filter_orderable_skus(skus), settings, from_end=True
        )
        .join(stock, "sku_id")
        .select(
            "sku_id",
            "supplier",
            "on_hand_units",
            "unit_cost",
            order_units.alias("order_units"),
        )
        .withColumn("order_units", to_decimal("order_units", UNITS))
        .withColumn("order_value", monetary_value("order_units", "unit_cost"))
        .drop("unit_cost")
    )


def empirical_reorder_points(
    demand: DataFrame, skus: DataFrame, cover_pct: int = 95
) -> DataFrame:
    """Compute reorder points as the ``cover_pct`` percentile of each SKU's lead-time demand.

    A rolling total changes only when a day with demand enters or leaves the window, so each total
    is computed once and weighted by its duration in days, regardless of the lead time.
    """
    day = unix_date("date").cast("long")
    lead_time = col("lead_time_days")
    history_window = unbounded_frame(sku_date_window())
    day_bounds = {
        "first_day": F.min(day).over(history_window),
        "last_day": F.max(day).over(history_window),
    }
    entry_event = struct(day.alias("day"), col("demand_units").alias("change"))
    exit_event = struct(
        (day + lead_time).alias("day"), (-col("demand_units")).alias("change")
    )
    change_events = (
        demand.withColumns(day_bounds)
        .filter((col("demand_units") > 0) | (day == col("first_day")))
        .join(filter_orderable_skus(skus), "sku_id")
        .select(
            "sku_id",
            (col("first_day") + lead_time - 1).alias("first_end"),
            "last_day",
            inline(array(entry_event, exit_event)),
        )
    )
    day_window = Window.partitionBy("sku_id").orderBy("day")
    next_change_day = least(lead("day").over(day_window), col("last_day") + 1)
    duration_days = next_change_day - greatest("day", "first_end")
    histogram = (
        change_events.withColumns(
            {"units": F.sum("change").over(day_window), "windows": duration_days}
        )
        .filter(col("windows") > 0)
        .groupBy("sku_id", "units")
        .agg(F.sum("windows").alias("windows"))
    )
    units_window = Window.partitionBy("sku_id").orderBy("units")
    window_count = F.sum("windows")
    return (
        histogram.withColumn(
            "covers", reaches_cumulative_share("windows", cover_pct, units_window)
        )
        .groupBy("sku_id")
        .agg(
            window_count.alias("window_count"),
            (F.sum(col("units").cast("double") * col("windows")) / window_count).alias(
                "mean_lead_demand"
            ),
            F.max("units").alias("max_lead_demand"),
            F.min(when(col("covers"), col("units"))).alias("reorder_point"),
        )
    )


def policy_periods(ledger: DataFrame) -> DataFrame:
    """Return one row per SKU and period of unchanged reorder levels, with performance metrics.

    Rows with a null level are skipped and do not end a period.
    """
    level_columns = ["reorder_point", "order_up_to_level"]
    levels = struct(*level_columns)
    levels_changed = ~levels.eqNullSafe(lag(levels).over(sku_date_window()))
    return (
        ledger.dropna(subset=level_columns)
        .withColumn("revised_on", date_if(levels_changed))
        .withColumn("valid_from", F.max("revised_on").over(sku_date_window()))
        .groupBy("sku_id", *level_columns, "valid_from")
        .agg(
            F.max("date").alias("valid_to"),
            percent(F.sum("units_sold"), F.sum("demand_units")).alias(
                "service_level_pct"
            ),
            count_if(is_stockout()).alias("stockout_days"),
            safe_ratio(F.sum("on_hand_units"), count("on_hand_units")).alias(
                "mean_stock"
            ),
        )
    )


def projected_stockouts(
    demand: DataFrame,
    ledger: DataFrame,
    skus: DataFrame,
    days: int = DEFAULT_POLICY.recent_window,
) -> DataFrame:
    """Return SKUs projected to stock out before resupply, at their demand over the last ``days``.

    The next receipt is expected on the due date of an ``on_schedule`` order, or one lead time from
    now with ``no_order``. An ``overdue`` or ``undated`` order is treated as unreliable and assumed
    to take another full lead time, with a minimum of two days. ``units_short`` is the unmet demand
    on the days before that receipt. A SKU ``is_stale`` if its latest record is more than ``days``
    before the ledger's latest date.
    """
    latest_stock = ledger.groupBy("sku_id").agg(
        F.max("date").alias("as_of"),
        *latest_values("on_hand_units", "in_transit_units"),
        datediff(F.max("date"), last_order_date()).alias("since_order"),
    )
    ledger_end_date = date_literal(ledger.agg(F.max("date")).first()[0])
    lead_time = col("lead_time_days")
    days_since_order = col("since_order")
    status = (
        when(~(col("in_transit_units") > 0).eqNullSafe(True), "no_order")
        .when(days_since_order < lead_time, "on_schedule")
        .when(days_since_order.isNull(), "undated")
        .otherwise("overdue")
    )
    days_to_supply = (
        when(status == "no_order", lead_time)
        .when(status == "on_schedule", lead_time - days_since_order)
        .otherwise(greatest(lead_time, lit(2)))
    )
    window_demand = col("window_demand")
    window_days = col("window_days")
    scaled_shortfall = (
        window_demand * (days_to_supply - 1) - col("on_hand_units") * window_days
    )
    return (
        join_sku_attributes(
            latest_stock,
            filter_orderable_skus(skus),
            "lead_time_days",
            "unit_cost",
            "unit_price",
        )
        .join(demand_moments(demand, days, from_end=True), "sku_id")
        .filter(scaled_shortfall > 0)
        .select(
            "sku_id",
            "as_of",
            "on_hand_units",
            safe_ratio(col("on_hand_units") * window_days, window_demand).alias(
                "days_of_stock"
            ),
            days_to_supply.alias("days_to_supply"),
            safe_ratio(scaled_shortfall, window_days).alias("units_short"),
            (safe_ratio(scaled_shortfall, window_days) * unit_margin()).alias(
                "margin_at_risk"
            ),
            status.alias("supply_status"),
            (datediff(ledger_end_date, "as_of") > days).alias("is_stale"),
        )
    )


def _compute_reorder_levels(
    demand: DataFrame, skus: DataFrame, settings: PolicySettings, from_end: bool
) -> DataFrame:
    levels = reorder_levels(
        col("mean_demand"),
        col("sd_demand"),
        settings.safety_factor,
        settings.review_period,
    )
    return (
        demand_moments(demand, settings.policy_window, from_end)
        .join(skus.filter(col("lead_time_days").isNotNull()), "sku_id")
        .withColumns(levels)
    )
