"""Purchase orders and receipts derived from the ledger, and supplier performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from stockflow.functions.arithmetic import (
    decimal_sum,
    percent,
    safe_ratio,
    sum_daily_amounts,
    total,
)
from stockflow.functions.stock import date_if, last_order_date, is_stockout
from stockflow.functions.windows import (
    before,
    sku_date_window,
    reaches_cumulative_share,
)
from stockflow.operators.joins import null_safe_join, join_sku_attributes


def purchase_orders(ledger: DataFrame) -> DataFrame:
    """Match each order to its subsequent receipts, up to and including the next order's date."""
    is_order = col("order_placed_units") > 0
    is_receipt = col("received_units") > 0
    previous_order_date = last_order_date().over(before(sku_date_window()))
    # One row can record both a receipt and the next order, in which case it counts towards both.
    related_order_dates = array(
        date_if(is_order), when(is_receipt, previous_order_date)
    )
    is_order_date = col("date") == col("order_date")
    return (
        ledger.filter(is_order | is_receipt)
        .withColumn("concerns", related_order_dates)
        .withColumn("order_date", explode("concerns"))
        .filter(col("order_date").isNotNull())
        .groupBy("sku_id", "order_date")
        .agg(
            F.max(when(is_order_date, col("order_placed_units"))).alias(
                "ordered_units"
            ),
            count_if(~is_order_date).alias("receipt_count"),
            decimal_sum(when(~is_order_date, col("received_units"))).alias(
                "received_units"
            ),
            datediff(F.min(date_if(~is_order_date)), "order_date").alias("lead_days"),
        )
    )


def order_lead_times(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Compare each order's actual and planned lead time, and add its fulfilment status."""
    orders = purchase_orders(ledger)
    status = (
        when(col("receipt_count") == 0, "unreceived")
        .when(col("received_units") < col("ordered_units"), "partial")
        .otherwise("complete")
    )
    return orders.join(
        skus.select("sku_id", "lead_time_days"), "sku_id", "left"
    ).select(
        *orders.columns,
        (col("lead_days").cast("long") - col("lead_time_days")).alias("delay_days"),
        status.alias("status"),
    )


def supplier_scorecard(
    ledger: DataFrame, skus: DataFrame, supplier_terms: DataFrame
) -> DataFrame:
    """Summarize each supplier's lead times, late deliveries against its terms, and lost sales.

    Orders are pre-aggregated by supplier and lead time, so the exact 90th percentile is computed
    from a histogram, regardless of how many orders a supplier has.
    """
    received_orders = when(col("lead_days").isNotNull(), col("orders"))
    late_orders = when(col("lead_days") > col("max_lead_days"), received_orders)
    mean_lead_days = safe_ratio(
        F.sum(received_orders * col("lead_days")), F.sum(received_orders)
    )
    lead_time_window = Window.partitionBy("supplier").orderBy("lead_days")
    delivery_stats = (
        join_sku_attributes(purchase_orders(ledger), skus, "supplier")
        .groupBy("supplier", "lead_days")
        .agg(count("*").alias("orders"))
        .withColumn(
            "reaches_p90",
            reaches_cumulative_share(received_orders, 90, lead_time_window),
        )
        .join(supplier_terms, "supplier", "left")
        .groupBy("supplier")
        .agg(
            F.sum("orders").alias("order_count"),
            total(received_orders).alias("received_orders"),
            mean_lead_days.alias("mean_lead_days"),
            F.min(when(col("reaches_p90"), col("lead_days"))).alias("p90_lead_days"),
            total(late_orders).alias("late_orders"),
        )
    )
    lost_sales = ledger.groupBy("sku_id").agg(
        sum_daily_amounts("lost_sales_value").alias("lost")
    )
    suppliers = (
        skus.join(lost_sales, "sku_id", "left")
        .groupBy("supplier")
        .agg(
            count("*").alias("sku_count"), decimal_sum("lost").alias("lost_sales_value")
        )
        .join(supplier_terms, "supplier", "left")
    )
    return (
        null_safe_join(suppliers, delivery_stats, ["supplier"], "left")
        .fillna(0, ["order_count", "received_orders", "late_orders"])
        .select(
            "supplier",
            "sku_count",
            "order_count",
            "received_orders",
            "mean_lead_days",
            "p90_lead_days",
            when(col("max_lead_days").isNotNull(), col("late_orders")).alias(
                "late_orders"
            ),
            "lost_sales_value",
        )
    )


def stockout_causes(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate each SKU's stockout days and lost sales by root cause.

    Based on the last order before the stockout day, the ``cause`` is ``no_order`` if none was open,
    ``late_delivery`` if it was open beyond the lead time, and ``levels_too_low`` if it was on
    schedule. It is ``unknown`` when the required ledger data or lead time is missing.
    """
    units_ordered_today = greatest("order_placed_units", lit(0))
    has_open_order = col("in_transit_units") > units_ordered_today
    is_late = datediff("date", "last_order_date") >= col("lead_time_days")
    cause = (
        when(~has_open_order, "no_order")
        .when(has_open_order & is_late, "late_delivery")
        .when(has_open_order & ~is_late, "levels_too_low")
        .otherwise("unknown")
    )
    stockouts = (
        ledger.filter(is_stockout() | (col("order_placed_units") > 0))
        .withColumn(
            "last_order_date", last_order_date().over(before(sku_date_window()))
        )
        .filter(is_stockout())
    )
    return (
        join_sku_attributes(stockouts, skus, "lead_time_days")
        .groupBy("sku_id", cause.alias("cause"))
        .agg(
            count("*").alias("stockout_days"),
            decimal_sum("stockout_units").alias("lost_units"),
            decimal_sum("lost_sales_value").alias("lost_sales_value"),
        )
    )


def cycle_service_level(ledger: DataFrame, target_pct: int = 95) -> DataFrame:
    """Compute each SKU's percentage of receipt-to-receipt cycles without a stockout."""
    is_receipt = col("received_units") > 0
    preceding_days_window = before(sku_date_window())
    cycles = (
        ledger.filter(is_receipt | is_stockout())
        .withColumn("began", F.max(date_if(is_receipt)).over(preceding_days_window))
        .withColumn(
            "last_stockout", F.max(date_if(is_stockout())).over(preceding_days_window)
        )
        .filter(is_receipt & col("began").isNotNull())
    )
    in_stock_cycles = col("cycles") - col("short_cycles")
    return (
        cycles.groupBy("sku_id")
        .agg(
            count("*").alias("cycles"),
            count_if(col("last_stockout") >= col("began")).alias("short_cycles"),
            avg(datediff("date", "began")).alias("mean_cycle_days"),
        )
        .withColumn("cycle_service_pct", percent(in_stock_cycles, "cycles"))
        .withColumn("meets_target", in_stock_cycles * 100 >= col("cycles") * target_pct)
    )
