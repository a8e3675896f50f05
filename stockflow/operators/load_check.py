"""Summary metrics for validating a warehouse load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from stockflow.operators.actions import top_overstock_days, top_stockout_days
from stockflow.operators.joins import union_by_name
from stockflow.operators.service import service_level
from stockflow.schemas import TOTAL
from stockflow.sources.warehouse import StarSchema


def post_load_check(tables: StarSchema) -> DataFrame:
    """Return row counts, the service level and the costliest stockout and overstock days.

    Rows are keyed by ``item`` (the metric name) and ``place`` (the rank).
    """

    def build_scalar_metric(metric_name: str, scalar_df: DataFrame) -> DataFrame:
        value = col("value").cast(TOTAL)
        return scalar_df.toDF("value").select(lit(metric_name).alias("item"), value)

    def build_ranked_metric(metric_name: str, top_days: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.orderBy(desc_nulls_last("value"), "sku_id", "date")
        )
        top_days = top_days.toDF("sku_id", "date", "units", "value")
        return top_days.select(lit(metric_name).alias("item"), rank.alias("place"), "*")

    metrics = [
        build_ranked_metric("stockout", top_stockout_days(tables.ledger)),
        build_ranked_metric("overstock", top_overstock_days(tables.ledger)),
        build_scalar_metric("service_level", service_level(tables.ledger)),
        *(
            build_scalar_metric(table.name, df.groupBy().count())
            for table, df in tables.by_table()
        ),
    ]
    return union_by_name(metrics).fillna({"place": 1})
