"""Streaming queries for the action list and weekly service levels over out-of-order ledger rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from stockflow.functions.arithmetic import percent
from stockflow.functions.dates import week_of
from stockflow.operators.actions import latest_state, with_impact
from stockflow.operators.joins import join_sku_attributes
from stockflow.operators.service import demand_sales_aggregates
from stockflow.schemas import TOTAL, UNITS, Table, build_schema
from stockflow.sources.change_log import ChangeLog
from stockflow.streaming.feeds import start_change_log_query

ACTION_LIST = Table(
    name="current_action_list",
    schema=build_schema(
        sku_id=StringType(),
        as_of=DateType(),
        direction=StringType(),
        on_hand_units=UNITS,
        reorder_point=UNITS,
        total_lost_sales=LongType(),
        impact_value=TOTAL,
    ),
    key=("sku_id",),
)

WEEKLY_SERVICE = Table(
    name="weekly_service_level",
    schema=build_schema(
        week_start=DateType(),
        category=StringType(),
        ledger_rows=LongType(),
        total_demand=LongType(),
        total_sold=TOTAL,
        lost_sales_value=TOTAL,
        service_level_pct=DoubleType(),
    ),
    key=("week_start", "category"),
    dated_by="week_start",
)


def start_action_list_query(
    ledger_df: DataFrame,
    skus_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains ACTION_LIST, with one state row per SKU.

    A SKU that recovers drops off the list. Late-arriving rows count towards lost sales but
    never overwrite a newer state.
    """
    state_df = with_impact(join_sku_attributes(latest_state(ledger_df), skus_df))
    return start_change_log_query(
        state_df.select(*ACTION_LIST.columns), output_dir, ACTION_LIST, trigger_interval
    )


def read_action_list(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the SKUs whose latest state is flagged for action."""
    return (
        ChangeLog(spark, output_dir, ACTION_LIST)
        .read()
        .filter(col("direction").isNotNull())
    )


def start_weekly_service_query(
    ledger_df: DataFrame,
    skus_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the query that aggregates service level and lost sales by week and category."""
    weekly_df = (
        join_sku_attributes(ledger_df, skus_df, "category")
        .groupBy(week_of("date").alias("week_start"), "category")
        .agg(count("*").alias("ledger_rows"), *demand_sales_aggregates())
        .withColumn("service_level_pct", percent("total_sold", "total_demand"))
    )
    return start_change_log_query(
        weekly_df, output_dir, WEEKLY_SERVICE, trigger_interval
    )
