"""Inventory capital metrics: tied-up capital, turnover, dead stock and stock ageing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from stockflow.functions.arithmetic import monetary_value, safe_ratio, sum_daily_amounts
from stockflow.functions.dates import DAYS_PER_YEAR
from stockflow.functions.stock import date_if, latest_non_null, unit_margin
from stockflow.functions.windows import before, sku_date_window, so_far, unbounded_frame
from stockflow.operators.joins import join_sku_attributes
from stockflow.schemas import TOTAL, UNITS

BALANCE_COLUMNS = ("on_hand_value", "overstock_value")


def daily_tied_capital(ledger: DataFrame) -> DataFrame:
    """Return total stock and overstock value per calendar day, forward-filling each SKU's gaps.

    No per-SKU rows are generated for the gaps. Each row contributes the delta in its SKU's
    balances, and the SKU's last row also reverses its closing balances; a running sum by date
    turns the deltas into daily totals.
    """
    is_last = lead("date").over(sku_date_window()).isNull()
    deltas = {
        "live_skus_in": lag("date").over(sku_date_window()).isNull().cast("int"),
        "live_skus_out": is_last.cast("int"),
    }
    for name in BALANCE_COLUMNS:
        opening, closing = (
            coalesce(
                last(name, ignorenulls=True).over(frame(sku_date_window())), lit(0)
            )
            for frame in (before, so_far)
        )
        deltas[f"{name}_in"] = closing - opening
        deltas[f"{name}_out"] = when(is_last, closing).otherwise(0)
    daily_deltas_df = (
        ledger.withColumns(deltas)
        .groupBy("date")
        .agg(count("*").alias("rows"), *(F.sum(name).alias(name) for name in deltas))
    )

    date_window = Window.orderBy("date")
    metric_cols = ("live_skus", *BALANCE_COLUMNS)
    running_totals = {
        name: F.sum(col(f"{name}_in") - col(f"{name}_out")).over(date_window)
        for name in metric_cols
    }
    days_until_next = coalesce(datediff(lead("date").over(date_window), "date"), lit(1))
    calendar_df = daily_deltas_df.withColumns(
        running_totals | {"days": days_until_next}
    ).withColumn("offset", explode(sequence(lit(0), col("days") - 1)))

    def zero_on_gap_days(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(0)

    daily_totals = {
        name: col(name) + zero_on_gap_days(f"{name}_out") for name in metric_cols
    }
    return calendar_df.select(
        date_add("date", "offset").alias("date"),
        daily_totals["live_skus"].alias("live_skus"),
        (daily_totals["live_skus"] - zero_on_gap_days("rows")).alias("carried_skus"),
        *(daily_totals[name].cast(TOTAL).alias(name) for name in BALANCE_COLUMNS),
    )


def inventory_turnover(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Return each SKU's annual inventory turns and annual margin per unit of capital (GMROI)."""
    totals_df = (
        ledger.dropna(subset=["units_sold", "on_hand_units"])
        .groupBy("sku_id")
        .agg(
            count("*").alias("days"),
            sum_daily_amounts("units_sold").cast(TOTAL).alias("total_sold"),
            sum_daily_amounts("on_hand_units").alias("stock_days"),
        )
    )
    annual_turns = safe_ratio("total_sold", "stock_days") * DAYS_PER_YEAR
    return join_sku_attributes(totals_df, skus, "unit_cost", "unit_price").select(
        "sku_id",
        "days",
        "total_sold",
        safe_ratio("stock_days", "days").alias("mean_stock"),
        annual_turns.alias("annual_turns"),
        (annual_turns * safe_ratio(unit_margin(), "unit_cost")).alias("margin_return"),
    )


def dead_stock(ledger: DataFrame, skus: DataFrame, idle_days: int = 90) -> DataFrame:
    """Return SKUs with stock on hand and no sales for at least ``idle_days``."""
    last_sale_date = F.max(date_if(col("units_sold") > 0))
    idle_df = (
        ledger.groupBy("sku_id")
        .agg(
            F.max("date").alias("as_of"),
            last_sale_date.alias("last_sale_date"),
            datediff(F.max("date"), coalesce(last_sale_date, F.min("date"))).alias(
                "idle_days"
            ),
            latest_non_null("on_hand_units"),
        )
        .filter((col("idle_days") >= idle_days) & (col("on_hand_units") > 0))
    )
    return join_sku_attributes(idle_df, skus, "unit_cost").select(
        *idle_df.columns,
        monetary_value("on_hand_units", "unit_cost").alias("stock_value"),
    )


def stock_ageing(ledger: DataFrame) -> DataFrame:
    """Allocate each SKU's current stock to its receipts, assuming FIFO consumption.

    Stock that predates all recorded receipts has a null ``receipt_date``.
    """
    stock_df = (
        ledger.filter(col("on_hand_units").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.max("date").alias("as_of"), max_by("on_hand_units", "date").alias("stock")
        )
        .filter(col("stock") > 0)
    )
    receipts_df = ledger.filter(col("received_units") > 0).select(
        "sku_id", col("date").alias("receipt_date"), col("received_units").alias("lot")
    )
    # The stock row also acts as the oldest lot, absorbing any stock not covered by receipts.
    newest_first = Window.partitionBy("sku_id").orderBy(desc_nulls_last("receipt_date"))
    lots_df = (
        receipts_df.unionByName(
            stock_df.withColumn("lot", col("stock")), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.max(name).over(unbounded_frame(newest_first))
                for name in ("as_of", "stock")
            }
        )
        .filter(coalesce("receipt_date", "as_of") <= col("as_of"))
    )
    newer_lot_units = F.sum("lot").over(newest_first) - col("lot")
    return lots_df.select(
        "sku_id",
        "receipt_date",
        "as_of",
        least("lot", greatest(col("stock") - newer_lot_units, lit(0)))
        .cast(UNITS)
        .alias("units"),
        datediff("as_of", "receipt_date").alias("age_days"),
    ).filter(col("units") > 0)
