"""Extend the ledger incrementally by simulating new demand from its closing state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    greatest,
    lit,
)

from stockflow.functions.dates import DateSpan
from stockflow.functions.stock import last_order_date, latest_values
from stockflow.operators.joins import join_sku_attributes
from stockflow.operators.policy import filter_orderable_skus
from stockflow.operators.replay import (
    OpeningState,
    PolicySimulation,
    fixed_levels,
    to_ledger_movements,
)
from stockflow.operators.series import demand_series


def closing_state(ledger: DataFrame, skus: DataFrame, span: DateSpan) -> DataFrame:
    """Return each SKU's state on the day before the span, as input to :func:`continue_ledger`.

    SKUs with no row on that day, or with null stock or policy levels in it, are excluded.
    """
    closing_date = date_sub(lit(span.start), 1)
    required_cols = ["on_hand_units", "reorder_point", "order_up_to_level"]
    state = (
        ledger.filter(col("date") <= closing_date)
        .filter((col("date") == closing_date) | (col("order_placed_units") > 0))
        .groupBy("sku_id")
        .agg(
            F.max("date").alias("as_of"),
            *latest_values(*required_cols, "in_transit_units"),
            last_order_date().alias("last_order_date"),
        )
        .filter(col("as_of") == closing_date)
        .dropna(subset=required_cols)
    )
    return join_sku_attributes(
        state, filter_orderable_skus(skus), "tracking_type", "lead_time_days"
    )


def continue_ledger(state: DataFrame, demand: DataFrame, span: DateSpan) -> DataFrame:
    """Simulate the span's daily movements from a closing state; overdue orders arrive on day one."""
    span_demand = demand.filter(span.holds(col("date"))).withColumn(
        "demand_units", col("demand_units").cast("int")
    )
    start_date = lit(span.start)
    zero_demand = array_repeat(lit(0), span.length)
    leading_zeros = array_repeat(lit(0), datediff("first_date", start_date))
    padded_demand = concat(leading_zeros, "demand", zero_demand)
    series = state.join(demand_series(span_demand), "sku_id", "left").withColumns(
        {
            "first_date": start_date,
            "demand": coalesce(F.slice(padded_demand, 1, span.length), zero_demand),
        }
    )
    days_until_due = datediff("last_order_date", start_date).cast("long") + col(
        "lead_time_days"
    )
    opening_state = OpeningState(
        stock=col("on_hand_units"),
        on_order=greatest("in_transit_units", lit(0)),
        due=greatest(days_until_due, lit(0)),
    )
    return to_ledger_movements(
        PolicySimulation(fixed_levels(), opening=opening_state).days(series)
    )


def advance_state(state: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the new closing state after applying the movements from :func:`continue_ledger`."""
    balance_cols = ["on_hand_units", "in_transit_units"]
    closing_df = movements.groupBy("sku_id").agg(
        F.max("date").alias("as_of"),
        *latest_values(*balance_cols),
        last_order_date().alias("new_order_date"),
    )
    return (
        state.drop("as_of", *balance_cols)
        .join(closing_df, "sku_id")
        .withColumn("last_order_date", coalesce("new_order_date", "last_order_date"))
        .select(*state.columns)
    )
