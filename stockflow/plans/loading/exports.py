"""Look up rows in stored tables and export them as CSV, partitioned or bucketed copies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockflow.functions.dates import DateSpan
from stockflow.functions.stock import SERIALISED
from stockflow.operators.joins import filter_skus_by_tracking_type, union_by_name
from stockflow.operators.validation import column_profiles, row_counts
from stockflow.schemas import DEMAND, LEDGER, StarTable
from stockflow.sources.csv_files import export_table, read_export
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import CATALOG_PREFIX, StarSchema, Warehouse
from stockflow.sources.workspace import run_concurrently, new_temp_path

FACT_TABLES = {table.name: table for table in (DEMAND, LEDGER)}
EXAMPLE_SKU_IDS = (
    "ORG-1000",
    "CRT-1001",
    "BST-1002",
    "CRT-1001",
    "drv-1003",
    "REA-1004 ",
    "ZZZ-0",
)


def export_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, then read it back and profile every column."""
    output_dir = output_dir or new_temp_path(spark, "export")

    def export_and_read(table: StarTable, df: DataFrame) -> DataFrame:
        export_table(df, output_dir, table)
        return read_export(spark, output_dir, table)

    return column_profiles(
        StarSchema(
            *run_concurrently(
                export_and_read, Warehouse(spark, data_dir).star.by_table()
            )
        )
    )


def read_fact_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2025, 11, 15),
    end: date = date(2026, 1, 15),
    tracking_type: str = SERIALISED,
) -> DataFrame:
    """Store the ledger by month and SKU, then read it filtered by date range and tracking type."""
    span = DateSpan(start, end)
    source = Warehouse(spark, data_dir)
    stored = StoredTable(
        spark, output_dir or new_temp_path(spark, "ledger-by-month"), LEDGER
    )
    stored.copy_from(source)
    return stored.read_slice(
        span, filter_skus_by_tracking_type(source.skus, tracking_type)
    )


def lookup_sku_history(
    spark: SparkSession,
    data_dir: str,
    sku_ids: Sequence[str] = EXAMPLE_SKU_IDS,
    tables: Sequence[str] = tuple(FACT_TABLES),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the daily rows for the given SKUs directly from one or both fact tables.

    IDs must match exactly, and ``start`` and ``end`` are inclusive.
    """
    if not tables or not set(tables) <= set(FACT_TABLES):
        raise ValueError(f"name one or both of the tables {' and '.join(FACT_TABLES)}")
    span = DateSpan(start or date.min, end or date.max) if start or end else None

    def read_history(table_name: str) -> DataFrame:
        df = Warehouse(spark, data_dir).read(FACT_TABLES[table_name], span)
        filtered = df.filter(col("sku_id").isin(list(sku_ids)))
        return filtered.select(lit(table_name).alias("table_name"), "*")

    return union_by_name(map(read_history, dict.fromkeys(tables)))


def bucket_by_sku(
    spark: SparkSession, data_dir: str, database: str, buckets: int = 1024
) -> DataFrame:
    """Copy the star schema into an existing catalog database, bucketed by SKU.

    Jobs that use ``catalog:<database>`` as their data directory can then join, aggregate and
    process each SKU's rows in date order without a shuffle. Choose ``buckets`` so that each
    bucket is small enough for a single task to sort.
    """

    def write_bucketed(table: StarTable, df: DataFrame) -> None:
        writer = df.repartition(buckets, "sku_id").write.bucketBy(buckets, "sku_id")
        writer.sortBy(*table.key).saveAsTable(
            f"{database}.{table.name}", "parquet", "overwrite"
        )

    run_concurrently(write_bucketed, Warehouse(spark, data_dir).star.by_table())
    return row_counts(Warehouse(spark, CATALOG_PREFIX + database).star)
