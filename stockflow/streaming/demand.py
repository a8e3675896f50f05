"""Daily and four-week demand aggregations over :func:`~events.extract_unique_requests`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from stockflow.functions.dates import week_of
from stockflow.schemas import Table, build_schema
from stockflow.streaming.feeds import start_change_log_query

WINDOW_WEEKS = 4

DAILY_DEMAND = Table(
    name="daily_requests",
    schema=build_schema(
        sku_id=StringType(),
        date=DateType(),
        request_count=LongType(),
        demand_units=LongType(),
        largest_request=IntegerType(),
    ),
    key=("sku_id", "date"),
    dated_by="date",
)

DEMAND_WINDOWS = Table(
    name="demand_windows",
    schema=build_schema(
        sku_id=StringType(),
        window_start=DateType(),
        request_count=LongType(),
        demand_units=LongType(),
        daily_rate=DoubleType(),
    ),
    key=("sku_id", "window_start"),
    dated_by="window_start",
)


def start_daily_demand_query(
    requests: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain DAILY_DEMAND: request count, total units and largest request per SKU and day."""
    daily_demand = requests.groupBy("sku_id", "date").agg(
        *_request_aggregates(), F.max("demand_units").alias("largest_request")
    )
    return start_change_log_query(daily_demand, output_dir, DAILY_DEMAND, interval)


def start_demand_windows_query(
    requests: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain DEMAND_WINDOWS: demand per SKU in 28-day sliding windows starting every Monday."""
    window_starts = array(
        *(date_sub(week_of("date"), 7 * week) for week in range(WINDOW_WEEKS))
    )
    windowed_demand = (
        requests.withColumn("window_start", explode(window_starts))
        .groupBy("sku_id", "window_start")
        .agg(*_request_aggregates())
        .withColumn("daily_rate", col("demand_units") / (7 * WINDOW_WEEKS))
    )
    return start_change_log_query(windowed_demand, output_dir, DEMAND_WINDOWS, interval)


def _request_aggregates() -> list[Column]:
    return [
        count("*").alias("request_count"),
        F.sum("demand_units").alias("demand_units"),
    ]
