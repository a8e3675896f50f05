"""Count the requests and accounts affected by each stockout day, from request and ledger streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from stockflow.functions.dates import date_isin
from stockflow.functions.parsing import parse_day
from stockflow.operators.joins import union_by_name
from stockflow.schemas import Table, build_schema
from stockflow.sources.change_log import ChangeLog
from stockflow.streaming.feeds import for_each_batch

EXPOSURE = Table(
    name="stockout_exposure",
    schema=build_schema(
        sku_id=StringType(),
        date=DateType(),
        request_count=LongType(),
        demand_units=LongType(),
        account_count=LongType(),
    ),
    key=("sku_id", "date"),
    dated_by="date",
)

DAY_ACTIVITY = Table(
    name="day_activity",
    schema=build_schema(
        sku_id=StringType(),
        date=DateType(),
        account_id=LongType(),
        request_count=LongType(),
        demand_units=LongType(),
        stockout_lines=LongType(),
    ),
    key=("sku_id", "date", "account_id"),
    dated_by="date",
)


def start_stockout_exposure_query(
    requests: DataFrame,
    ledger_lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain EXPOSURE from :func:`~events.extract_unique_requests` and ledger lines.

    Either input may arrive first. Instead of a stream-stream join, both add to stored totals per
    SKU, day and account. The days affected by a batch are recomputed from those totals, because
    distinct account counts are not additive.
    """
    spark = requests.sparkSession
    stockout_lines = ledger_lines.filter(trim("is_stockout") == "1")
    stockouts = stockout_lines.select(
        "sku_id", parse_day(col("date")).alias("date")
    ).dropna()
    input_streams = [
        requests.drop("event_id").withColumn("request_count", lit(1)),
        stockouts.withColumn("stockout_lines", lit(1)),
    ]
    activity_log = ChangeLog(spark, f"{output_dir}/progress", DAY_ACTIVITY, fold=F.sum)
    exposure_log = ChangeLog(spark, output_dir, EXPOSURE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_log.append(batch_df, batch_id)
        affected_days = [day for (day,) in batch_df.select("date").distinct().collect()]
        affected_keys = batch_df.select(*EXPOSURE.key).distinct()
        sum_cols = ("request_count", "demand_units", "stockout_lines")
        daily_totals = (
            activity_log.look_up(
                affected_keys, batch_id + 1, date_isin(col("date"), affected_days)
            )
            .groupBy(*EXPOSURE.key)
            .agg(
                *(F.sum(c).alias(c) for c in sum_cols),
                count("account_id").alias("account_count"),
            )
        )
        exposure_log.append(daily_totals.dropna(), batch_id)

    return for_each_batch(
        union_by_name(input_streams), process_batch, output_dir, EXPOSURE.name, interval
    )
