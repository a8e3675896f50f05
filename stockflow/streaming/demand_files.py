"""Ingest demand CSV files as they land, keeping the lowest ``line_no`` per SKU and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from stockflow.functions.parsing import parse_day
from stockflow.operators.cleaning import BAD_DATE, BAD_DEMAND, parse_measure
from stockflow.operators.joins import filter_known_skus
from stockflow.schemas import DEMAND, Table, build_schema
from stockflow.sources.change_log import ChangeLog
from stockflow.sources.csv_files import parse_rows_permissive
from stockflow.streaming.feeds import for_each_batch

LOADED_DEMAND = Table(
    name="loaded_demand",
    schema=StructType([*DEMAND.schema, *build_schema(line_no=LongType())]),
    key=DEMAND.key,
    dated_by="date",
)

QUARANTINED_LINES = Table(
    name="quarantined_demand_lines",
    schema=StructType([*DEMAND.raw.schema, *build_schema(reason=StringType())]),
    key=tuple(DEMAND.raw.columns),
)


def start_demand_load_query(
    lines: DataFrame, skus: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain LOADED_DEMAND and QUARANTINED_LINES from :func:`~feeds.read_csv_stream`.

    Files may arrive out of order or more than once. A line with invalid units still takes part in
    deduplication; if it has the lowest ``line_no``, its key is omitted from the result.
    """
    spark = lines.sparkSession
    quarantine_log = ChangeLog(spark, output_dir, QUARANTINED_LINES)
    reject_reason = when(col("day").isNull(), BAD_DATE).when(
        col("units").isNull(), BAD_DEMAND
    )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        parsed_cols = {
            "day": parse_day(col("date")),
            "units": parse_measure(DEMAND, "demand_units"),
        }
        return (
            parse_rows_permissive(batch_df, DEMAND.raw)
            .withColumns(parsed_cols)
            .withColumn("reason", reject_reason)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(batch_df.filter(col("reason").isNotNull()), batch_id)
        candidates = batch_df.filter(col("day").isNotNull()).select(
            "sku_id",
            col("day").alias("date"),
            col("units").alias("demand_units"),
            "line_no",
        )
        _loaded_demand_change_log(spark, output_dir).append(
            filter_known_skus(candidates, skus), batch_id
        )

    return for_each_batch(
        lines,
        process_batch,
        output_dir,
        LOADED_DEMAND.name,
        interval,
        prepare=parse_batch,
    )


def read_loaded_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the demand loaded so far, deduplicated by SKU and day."""
    return (
        _loaded_demand_change_log(spark, output_dir)
        .read()
        .filter(col("demand_units").isNotNull())
    )


def _loaded_demand_change_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    return ChangeLog(
        spark, output_dir, LOADED_DEMAND, lambda column: min_by(column, "line_no")
    )
