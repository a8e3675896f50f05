"""Ledger consistency checks and reconciliation against demand and physical stock counts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    date_add,
    date_sub,
    datediff,
    getbit,
    inline,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

from stockflow.functions.arithmetic import monetary_value
from stockflow.functions.dates import BLOCK_DAYS, day_block_start, day_bitmap_agg
from stockflow.functions.windows import sku_date_window
from stockflow.operators.joins import join_sku_attributes
from stockflow.schemas import UNIT_DIFFERENCE

ROUNDING_TOLERANCE = Decimal("0.02")


def ledger_audit(
    ledger: DataFrame, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return one row per ledger row and violated bookkeeping rule, with the signed difference."""
    is_consecutive_day = datediff("date", lag("date").over(sku_date_window())) == 1

    def daily_change(col_name: str) -> Column:
        return when(
            is_consecutive_day, col(col_name) - lag(col_name).over(sku_date_window())
        )

    def imbalance(difference: Column) -> Column:
        return when(F.abs(difference) > tolerance, difference)

    def unflagged_units(flag_col: str, units_col: str) -> Column:
        return when((col(flag_col) == 0) & (col(units_col) > 0), col(units_col))

    sold = col("units_sold")
    received = col("received_units")
    rules = {
        "demand_split": imbalance(sold + col("stockout_units") - col("demand_units")),
        "stock_balance": imbalance(daily_change("on_hand_units") - received + sold),
        "transit_balance": imbalance(
            daily_change("in_transit_units") - col("order_placed_units") + received
        ),
        "stockout_flag": unflagged_units("is_stockout", "stockout_units"),
        "overstock_flag": unflagged_units("is_overstock", "overstock_units"),
    }
    differences = [
        value.cast(UNIT_DIFFERENCE).alias(rule) for rule, value in rules.items()
    ]
    return (
        ledger.select("sku_id", "date", *differences)
        .unpivot(["sku_id", "date"], list(rules), "rule", "difference")
        .filter(col("difference").isNotNull())
    )


def reconcile_demand(demand: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each SKU and date where the demand table and the ledger disagree on demand."""
    ledger_demand = ledger.select(
        "sku_id",
        "date",
        col("demand_units").alias("ledger_demand_units"),
        lit(True).alias("in_ledger"),
    )
    issue = (
        when(col("in_ledger").isNull(), "no_ledger_row")
        .when(col("demand_units").isNull(), "no_demand_row")
        .when(col("ledger_demand_units").isNull(), "ledger_null")
        .when(col("demand_units") != col("ledger_demand_units"), "differs")
    )
    return (
        demand.join(ledger_demand, ["sku_id", "date"], "full")
        .select(
            "sku_id",
            "date",
            issue.alias("issue"),
            "demand_units",
            "ledger_demand_units",
        )
        .filter(col("issue").isNotNull())
    )


def series_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between consecutive rows of each SKU."""
    day_bitmap = col("present")
    offsets = sequence(lit(0), lit(BLOCK_DAYS - 1))

    def bitmap_to_dates(bitmap: Column) -> Column:
        positions = F.filter(offsets, lambda offset: getbit(bitmap, offset) == 1)
        return transform(positions, lambda offset: date_add("block", offset))

    # A run of dates starts where the previous day is missing and ends where the next day is.
    run_starts = bitmap_to_dates(
        day_bitmap.bitwiseAND(bitwise_not(shiftleft(day_bitmap, 1)))
    )
    run_ends = bitmap_to_dates(
        day_bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(day_bitmap, 1)))
    )
    runs = (
        facts.groupBy("sku_id", day_block_start("date").alias("block"))
        .agg(day_bitmap_agg("date").alias("present"))
        .select(
            "sku_id",
            inline(arrays_zip(run_starts, run_ends)).alias("first_date", "date"),
        )
    )
    next_run_start = lead("first_date").over(sku_date_window())
    return runs.select(
        "sku_id",
        date_add("date", 1).alias("gap_start"),
        date_sub(next_run_start, 1).alias("gap_end"),
        (datediff(next_run_start, "date") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def book_stock_as_of(sku_dates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest known stock on or before the date of each distinct (SKU, date) pair.

    The as-of join uses a union and one window pass per SKU instead of a range join.
    """
    book_stock = ledger.filter(col("on_hand_units").isNotNull()).select(
        "sku_id",
        "date",
        col("date").alias("book_date"),
        col("on_hand_units").alias("book_units"),
    )
    as_of_window = sku_date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        book_stock.unionByName(sku_dates, allowMissingColumns=True)
        .select(
            "sku_id",
            "date",
            col("book_date").isNull().alias("asked"),
            F.max("book_date").over(as_of_window).alias("book_date"),
            max_by("book_units", "book_date").over(as_of_window).alias("book_units"),
        )
        .filter("asked")
        .drop("asked")
    )


def count_variance(counts: DataFrame, ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Compare each physical count with book stock as of its date, valuing the variance at cost."""
    valid_counts = counts.select("count_id", "sku_id", "date", "counted_units").dropna()
    book_stock = book_stock_as_of(
        valid_counts.select("sku_id", "date").distinct(), ledger
    )
    variance = col("counted_units") - col("book_units")
    return (
        valid_counts.distinct()
        .join(join_sku_attributes(book_stock, skus, "unit_cost"), ["sku_id", "date"])
        .select(
            *valid_counts.columns,
            "book_date",
            "book_units",
            variance.cast(UNIT_DIFFERENCE).alias("variance_units"),
            monetary_value(variance, "unit_cost").alias("variance_value"),
        )
    )
