"""Change classification for upserts into a stored table, and post-merge summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from stockflow.functions.arithmetic import decimal_sum, total
from stockflow.functions.dates import month_start
from stockflow.functions.parsing import is_non_empty, parse_as_type
from stockflow.operators.partitioning import repartition_by_row_count
from stockflow.schemas import DEMAND, Table

INSERTED = "inserted"
RETAINED = "kept"


def classify_merge_actions(
    target: DataFrame, source: DataFrame, table: Table
) -> DataFrame:
    """Return each source key with its ``merge_action``: inserted, updated or unchanged."""
    row_struct = struct(*table.columns)
    existing_rows = target.select(*table.key, row_struct.alias("before"))
    action = (
        when(col("before").isNull(), INSERTED)
        .when(col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return source.join(existing_rows, list(table.key), "left").select(
        *table.key, action.alias("merge_action")
    )


def with_merge_actions(
    merged: DataFrame, actions: DataFrame, table: Table
) -> DataFrame:
    """Add ``merge_action`` to merged rows, labelling rows absent from the source as ``kept``."""
    return merged.join(actions, list(table.key), "left").fillna(
        {"merge_action": RETAINED}
    )


def sku_month_totals(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate the ledger by SKU and month for :func:`merged_ledger_totals`."""
    return ledger.groupBy("sku_id", month_start("date").alias("month")).agg(
        count("*").alias("row_count"),
        F.max("date").alias("last_date"),
        total("demand_units").alias("total_demand"),
        decimal_sum("units_sold").alias("total_sold"),
        decimal_sum("on_hand_units").alias("total_on_hand"),
        decimal_sum("lost_sales_value").alias("total_lost_sales"),
    )


def merged_ledger_totals(monthly_totals: DataFrame, actions: DataFrame) -> DataFrame:
    """Return per-SKU totals of a merged ledger, with counts of inserted and replaced rows."""
    totals = monthly_totals.groupBy("sku_id").agg(
        F.sum("row_count").alias("row_count"),
        F.max("last_date").alias("last_date"),
        *(
            F.sum(name).alias(name)
            for name in monthly_totals.columns
            if name.startswith("total_")
        ),
    )
    is_inserted = col("merge_action") == INSERTED
    action_counts = actions.groupBy("sku_id").agg(
        count_if(is_inserted).alias("inserted_rows"),
        count_if(~is_inserted).alias("replaced_rows"),
    )
    return (
        totals.join(action_counts, "sku_id", "left")
        .fillna({"inserted_rows": 0, "replaced_rows": 0})
        .select(
            "sku_id", "row_count", "inserted_rows", "replaced_rows", *totals.columns[2:]
        )
    )


def prepare_demand_for_staging(raw_demand: DataFrame) -> DataFrame:
    """Cast raw demand to its schema and drop rows with no SKU id or date, without other cleaning."""
    typed_columns = [
        parse_as_type(col(field.name), field.dataType).alias(field.name)
        for field in DEMAND.schema
    ]
    return raw_demand.select(*typed_columns).filter(
        is_non_empty(col("sku_id")) & col("date").isNotNull()
    )


def summarize_staging_overlap(staged: DataFrame) -> DataFrame:
    """Summarize a staging table by month: row counts by origin, distinct SKUs and duplicate keys.

    Nearly all keys are unique, so map-side aggregation would only fill a scan task's memory.
    Aggregation runs after the shuffle instead, where each task has a bounded number of keys.
    """
    sum_columns = ["stored_rows", "appended_rows", "total_demand"]
    repartitioned = repartition_by_row_count(
        staged.withColumn("month", month_start("date")), "sku_id", "month"
    )
    key_totals = repartitioned.groupBy("sku_id", "month", "date").agg(
        count_if(~col("appended")).alias("stored_rows"),
        count_if("appended").alias("appended_rows"),
        total("demand_units").alias("total_demand"),
    )
    return (
        key_totals.groupBy("month")
        .agg(
            count_distinct("sku_id").alias("distinct_skus"),
            count_if(col("stored_rows") + col("appended_rows") > 1).alias(
                "repeated_keys"
            ),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(
            "month",
            "stored_rows",
            "appended_rows",
            "distinct_skus",
            "repeated_keys",
            "total_demand",
        )
    )


def monthly_control_totals(ledger: DataFrame) -> DataFrame:
    """Return monthly control totals for a ledger load: row count, SKU count and stockout units."""
    return ledger.groupBy(month_start("date").alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct("sku_id").alias("sku_count"),
        decimal_sum("stockout_units").alias("total_stockout_units"),
    )
