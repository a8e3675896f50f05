"""Days of cover, overstock, flags and valuation for simulated, recorded or counted stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, least, lit, max_by
from pyspark.sql.types import DecimalType

from stockflow.functions.arithmetic import (
    TOLERANCE,
    clip_lower,
    monetary_value,
    to_decimal,
)
from stockflow.functions.dates import inclusive_day_count
from stockflow.functions.stock import (
    MIN_COVER_DEMAND,
    date_if,
    target_cover_days,
    unit_margin,
)
from stockflow.functions.windows import (
    sku_day_number_window,
    trailing_sum,
    unbounded_frame,
)
from stockflow.operators.joins import lookup_prices, join_sku_attributes
from stockflow.schemas import COVER, LEDGER, TOTAL, UNITS, VALUE
from stockflow.settings import DEFAULT_POLICY, PolicySettings

VALUE_COLUMNS = ("lost_sales_value", "on_hand_value", "overstock_value")


def with_cover_metrics(
    stock: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Add days of cover, overstock units and an overstock flag from stock, demand and lead time.

    Overstock is the stock in excess of recent demand over the lead time, review period and buffer.
    """
    on_hand = col("on_hand_units").cast("double")
    demand_rate = clip_lower("recent_demand", MIN_COVER_DEMAND)
    max_cover_days = target_cover_days(settings.review_period) + settings.buffer_days
    excess_units = clip_lower(on_hand - max_cover_days * demand_rate, 0)
    return stock.withColumns(
        {
            "days_of_cover": to_decimal(on_hand / demand_rate, COVER),
            "overstock_units": to_decimal(excess_units, UNITS),
            "is_overstock": positive_quantity_flag(excess_units),
        }
    )


def positive_quantity_flag(units: Column) -> Column:
    """Return 1 if the unrounded quantity is positive, even when it would round to 0.00."""
    return (units > TOLERANCE).cast("short")


def with_value_columns(df: DataFrame, data_type: DecimalType = TOTAL) -> DataFrame:
    """Value lost sales at unit margin, and on-hand stock and overstock at unit cost."""
    return df.withColumns(
        {
            "lost_sales_value": monetary_value(
                "stockout_units", unit_margin(), data_type
            ),
            "on_hand_value": monetary_value("on_hand_units", "unit_cost", data_type),
            "overstock_value": monetary_value(
                "overstock_units", "unit_cost", data_type
            ),
        }
    )


def revalue_ledger(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Recompute the value columns at the costs and prices in ``skus``; null for unknown SKUs."""
    return with_value_columns(lookup_prices(ledger, skus)).select(
        "sku_id", "date", *VALUE_COLUMNS
    )


def restate_ledger(
    ledger: DataFrame, skus: DataFrame, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Recompute cover, overstock, flags and values for recorded movements using backtest rules.

    This makes a manually maintained ledger comparable with a backtest. Recent demand comes from
    the ledger, treating missing days, nulls and negatives as 0. Rows with unknown SKUs are dropped.
    """
    window_days = settings.recent_window
    age_days = inclusive_day_count(first("date").over(sku_day_number_window()), "date")
    recent_demand = trailing_sum(clip_lower("demand_units", 0), window_days) / least(
        age_days, lit(window_days)
    )
    with_demand = ledger.withColumn("recent_demand", recent_demand)
    stock = join_sku_attributes(
        with_demand, skus, "lead_time_days", "unit_cost", "unit_price"
    )
    flagged = stock.withColumn(
        "is_stockout", positive_quantity_flag(col("stockout_units"))
    )
    return with_value_columns(with_cover_metrics(flagged, settings), VALUE).select(
        *LEDGER.columns
    )


def counted_stock_cover(
    counts: DataFrame,
    demand: DataFrame,
    skus: DataFrame,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compute cover, overstock and value from the latest stock count per SKU and day.

    Counts outside the date range of the SKU's demand history are dropped.
    """
    latest_counts = (
        counts.dropna(subset=["sku_id", "date", "counted_units"])
        .groupBy("sku_id", "date")
        .agg(max_by("counted_units", "count_id").alias("counted_units"))
    )
    demand_date = date_if(col("counted_units").isNull())
    first_date, last_date = (
        agg_func(demand_date).over(unbounded_frame(sku_day_number_window()))
        for agg_func in (F.min, F.max)
    )
    counts_in_range = (
        demand.unionByName(latest_counts, allowMissingColumns=True)
        .withColumns(
            {
                "age": inclusive_day_count(first_date, "date"),
                "last_date": last_date,
                "recent_units": trailing_sum("demand_units", settings.recent_window),
            }
        )
        .filter(col("counted_units").isNotNull())
        .filter((col("age") >= 1) & (col("date") <= col("last_date")))
    )
    stock = join_sku_attributes(
        counts_in_range, skus, "lead_time_days", "unit_cost"
    ).withColumns(
        {
            "on_hand_units": clip_lower("counted_units", 0).cast(UNITS),
            "recent_demand": col("recent_units")
            / least("age", lit(settings.recent_window)),
        }
    )
    return with_cover_metrics(stock, settings).select(
        "sku_id",
        "date",
        "on_hand_units",
        "days_of_cover",
        "overstock_units",
        "is_overstock",
        monetary_value("on_hand_units", "unit_cost").alias("on_hand_value"),
        monetary_value("overstock_units", "unit_cost").alias("overstock_value"),
    )
