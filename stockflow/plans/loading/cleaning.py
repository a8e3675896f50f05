"""Clean a delivery's raw tables into typed rows and quarantine the rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.operators import cleaning
from stockflow.operators.joins import union_by_name
from stockflow.schemas import StarTable
from stockflow.sources.warehouse import Warehouse, write_report
from stockflow.sources.workspace import run_concurrently, new_temp_path


def clean_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw item file into a typed item master, keeping the first line per SKU ID."""
    return cleaning.clean_skus(Warehouse(spark, data_dir).sku_lines)


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated demand rows without unknown SKUs or negative quantities."""
    warehouse = Warehouse(spark, data_dir)
    return cleaning.clean_demand(warehouse.demand_lines, warehouse.sku_lines)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated ledger rows without unknown SKUs or negative stock."""
    warehouse = Warehouse(spark, data_dir)
    return cleaning.clean_ledger(warehouse.ledger_lines, warehouse.sku_lines)


def dropped_row_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line rejected by cleaning and return each with its rejection reason."""
    output_dir = output_dir or new_temp_path(spark, "dropped-rows")
    delivery = Warehouse(spark, data_dir).delivery

    def quarantine_and_report(table: StarTable, lines: DataFrame) -> DataFrame:
        keys = cleaning.validate_keys(lines, table, delivery.skus)
        return quarantine_rejected_lines(lines, keys, table, output_dir).select(
            lit(table.raw.name).alias("table_name"),
            "line_no",
            "sku_id",
            "reason",
            "first_line_no",
            "conflicts",
        )

    return union_by_name(run_concurrently(quarantine_and_report, delivery.by_table()))


def quarantine_rejected_lines(
    lines: DataFrame, keys: DataFrame, table: StarTable, output_dir: str
) -> DataFrame:
    """Write a table's rejected lines to the ``quarantine`` directory and return them."""
    rejected = cleaning.rejected_lines(lines, keys, table)
    return write_report(rejected, f"{output_dir}/quarantine", table.raw.name)
