"""Monthly inventory roll-forward."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    when,
)

from stockflow.functions.arithmetic import monetary_value, total
from stockflow.functions.dates import month_start
from stockflow.functions.stock import date_if
from stockflow.functions.windows import so_far, unbounded_frame
from stockflow.operators.joins import lookup_prices
from stockflow.schemas import TOTAL


def stock_rollforward(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Return opening stock, movements, closing stock and unexplained variance per SKU and month.

    A balance is a row with non-null on-hand stock. Each month runs from the last balance before it
    to its own last balance. A month without a balance carries stock forward and has no movements.
    """
    month_window = Window.partitionBy("sku_id").orderBy("closed_in")
    opening_date = coalesce(lag("closed_on").over(month_window), "first_balance")
    carry_forward_end = coalesce(
        date_sub(lead("closed_in").over(month_window), 1), "closed_in"
    )
    periods = _aggregate_by_balance_month(ledger).withColumns(
        {
            "opening": coalesce(lag("closing_units").over(month_window), "first_units"),
            "missing": datediff("closed_on", opening_date) - col("days"),
            "months": sequence(
                "closed_in", carry_forward_end, expr("INTERVAL 1 MONTH")
            ),
        }
    )

    def when_balance_month(name: str, default: Column | int = 0) -> Column:
        return when(col("month") == col("closed_in"), col(name)).otherwise(default)

    closing = col("closing_units")
    opening = when_balance_month("opening", closing)
    received = when_balance_month("received")
    sold = when_balance_month("sold")
    unexplained = closing - opening - received + sold
    return (
        lookup_prices(periods, skus)
        .withColumn("month", explode("months"))
        .select(
            "sku_id",
            "month",
            opening.alias("opening_units"),
            received.cast(TOTAL).alias("received_units"),
            sold.cast(TOTAL).alias("units_sold"),
            unexplained.cast(TOTAL).alias("unexplained_units"),
            closing,
            when_balance_month("missing").alias("missing_days"),
            monetary_value(closing, "unit_cost").alias("closing_value"),
            monetary_value(unexplained, "unit_cost").alias("unexplained_value"),
        )
    )


def _aggregate_by_balance_month(ledger: DataFrame) -> DataFrame:
    """Aggregate each ledger row into the month of the next balance on or after its date."""
    balance_date = date_if(col("on_hand_units").isNotNull())
    date_desc_window = Window.partitionBy("sku_id").orderBy(desc("date"))
    is_after_first_balance = col("date") > col("first_balance")
    return (
        ledger.withColumns(
            {
                "closed_in": month_start(
                    F.min(balance_date).over(so_far(date_desc_window))
                ),
                "first_balance": F.min(balance_date).over(
                    unbounded_frame(date_desc_window)
                ),
            }
        )
        .filter(col("closed_in").isNotNull())
        .groupBy("sku_id", "first_balance", "closed_in")
        .agg(
            F.max("date").alias("closed_on"),
            min_by("on_hand_units", balance_date).alias("first_units"),
            max_by("on_hand_units", balance_date).alias("closing_units"),
            total(when(is_after_first_balance, col("received_units"))).alias(
                "received"
            ),
            total(when(is_after_first_balance, col("units_sold"))).alias("sold"),
            count_if(is_after_first_balance).alias("days"),
        )
    )
