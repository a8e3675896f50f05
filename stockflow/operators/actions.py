"""Stockout and overstock reports: current SKU state, flagged days and lists ranked by impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    lag,
    lit,
    unix_date,
    when,
)

from stockflow.functions.arithmetic import round_half_up, sum_daily_amounts
from stockflow.functions.dates import month_start
from stockflow.functions.stock import (
    imbalance_direction,
    latest_values,
    is_overstock,
    is_stockout,
    target_cover_days,
)
from stockflow.operators.joins import filter_known_skus, join_sku_attributes
from stockflow.operators.ordered import OrderedBlocks, sort_by_value, top_k
from stockflow.schemas import TOTAL
from stockflow.settings import DEFAULT_POLICY, PolicySettings

STATE_COLUMNS = (
    "on_hand_units",
    "in_transit_units",
    "days_of_cover",
    "reorder_point",
    "order_up_to_level",
    "overstock_value",
    "is_stockout",
    "is_overstock",
)


def latest_state(ledger: DataFrame) -> DataFrame:
    """Return each SKU's state on its latest date (``as_of``), with its cumulative lost sales.

    This is a single aggregation, so it also works on a stream. Catalyst prunes unused columns.
    """
    return ledger.groupBy("sku_id").agg(
        F.max("date").alias("as_of"),
        *latest_values(*STATE_COLUMNS),
        sum_daily_amounts("lost_sales_value").cast(TOTAL).alias("lost_sales_to_date"),
    )


def filter_actionable(df: DataFrame) -> DataFrame:
    """Keep the rows that are stocked out or overstocked."""
    return df.filter(is_stockout() | is_overstock())


def with_impact(states: DataFrame) -> DataFrame:
    """Add the financial impact: total lost sales for a stockout, otherwise the overstock value."""
    lost_sales = round_half_up(col("lost_sales_to_date"))
    impact = (
        when(is_stockout(), lost_sales)
        .when(is_overstock(), col("overstock_value"))
        .otherwise(0)
    )
    return states.withColumns(
        {
            "direction": imbalance_direction(),
            "total_lost_sales": lost_sales,
            "impact_value": impact.cast(TOTAL),
        }
    )


def action_list(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the SKUs that are currently stocked out or overstocked, highest impact first."""
    flagged = with_impact(filter_actionable(latest_state(ledger)))
    actions = join_sku_attributes(flagged, skus, "sku_name", "category").select(
        "sku_id",
        "sku_name",
        "category",
        "on_hand_units",
        "reorder_point",
        "overstock_value",
        "total_lost_sales",
        "is_stockout",
        "is_overstock",
        "impact_value",
    )
    return order_by_impact(actions)


def order_by_impact(actions: DataFrame) -> DataFrame:
    """Sort an action list by descending impact, breaking ties by SKU."""
    return sort_by_value(actions, "impact_value", "sku_id")


def sku_status(
    ledger: DataFrame, skus: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Return each SKU's current and target days of cover, and its imbalance direction."""
    target_cover = target_cover_days(settings.review_period)
    return join_sku_attributes(latest_state(ledger), skus, "lead_time_days").select(
        "sku_id",
        col("as_of").alias("date"),
        "on_hand_units",
        "days_of_cover",
        target_cover.alias("target_cover_days"),
        "reorder_point",
        coalesce(imbalance_direction(), lit("ok")).alias("direction"),
    )


def top_stockout_days(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` stockout days with the highest lost margin."""
    return _top_days(ledger, is_stockout(), "stockout_units", "lost_sales_value", k)


def top_overstock_days(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` overstock days that tied up the most capital."""
    return _top_days(ledger, is_overstock(), "overstock_units", "overstock_value", k)


def month_end_action_lists(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the action list as of each month end, ranked within the month."""
    month_ends = ledger.groupBy("sku_id", month_start("date").alias("month")).agg(
        *latest_values("overstock_value", "is_stockout", "is_overstock"),
        sum_daily_amounts("lost_sales_value").alias("lost_in_month"),
    )
    month_window = Window.partitionBy("sku_id").orderBy("month")
    prev_flagged_month = lag(
        when(imbalance_direction().isNotNull(), col("month"))
    ).over(month_window)
    states = filter_known_skus(month_ends, skus).withColumns(
        {
            "lost_sales_to_date": F.sum("lost_in_month").over(month_window),
            "listed_before": prev_flagged_month.eqNullSafe(add_months("month", -1)),
        }
    )
    actions = with_impact(filter_actionable(states)).select(
        "month", "sku_id", "direction", "impact_value", "listed_before"
    )
    ranked = OrderedBlocks.of(
        actions, [desc_nulls_last("impact_value"), "sku_id"], by=["month"]
    )
    return ranked.row_numbers("list_rank").select(
        "month", "sku_id", "direction", "impact_value", "list_rank", "listed_before"
    )


def flag_episodes(ledger: DataFrame) -> DataFrame:
    """Group consecutive stockout or overstock days into episodes, with their duration and cost.

    The cost is total lost sales for a stockout and peak overstock value for an overstock.
    """
    directions = array(
        when(is_stockout(), "stockout"), when(is_overstock(), "overstock")
    )
    flagged_days = filter_actionable(ledger).withColumn(
        "direction", explode(directions)
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("sku_id").orderBy("direction", "date")
    )
    episode_value = when(
        col("direction") == "stockout", sum_daily_amounts("lost_sales_value")
    ).otherwise(F.max("overstock_value"))
    episodes = (
        flagged_days.filter(col("direction").isNotNull())
        .withColumn("run", unix_date("date") - row_number)
        .groupBy("sku_id", "direction", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            episode_value.cast(TOTAL).alias("episode_value"),
        )
    )
    return episodes.join(latest_state(ledger), "sku_id").select(
        "sku_id",
        "direction",
        "start_date",
        "end_date",
        "days",
        (col("end_date") == col("as_of")).alias("ongoing"),
        "episode_value",
    )


def _top_days(
    ledger: DataFrame, condition: Column, units_col: str, value_col: str, k: int
) -> DataFrame:
    flagged_days = ledger.filter(condition).select(
        "sku_id", "date", units_col, value_col
    )
    return top_k(flagged_days, value_col, k, "sku_id", "date")
