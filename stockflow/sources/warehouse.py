"""Access to the tables in a data directory or a catalog database."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from stockflow.functions.dates import DateSpan, date_literal
from stockflow.schemas import (
    COUNTS,
    DEMAND,
    EVENTS,
    LEDGER,
    SKUS,
    STAR_TABLES,
    SUPPLIER_TERMS,
    StarTable,
    Table,
)
from stockflow.sources.load_marks import read_completed_partitions
from stockflow.sources.paths import Location

CATALOG_PREFIX = "catalog:"


class StarSchema(NamedTuple):
    """One DataFrame per star schema table, holding either typed rows or raw delivery lines."""

    skus: DataFrame
    demand: DataFrame
    ledger: DataFrame

    def by_table(self) -> list[tuple[StarTable, DataFrame]]:
        return list(zip(STAR_TABLES, self))


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, table: Table, span: DateSpan | None = None
) -> DataFrame:
    """Read a single-file or partitioned Parquet table, pruning partitions outside ``span``."""
    reader = spark.read.schema(table.schema)
    path = table_path(root, table.name)
    if not table.dated_by:
        return reader.parquet(path)
    df = read_completed_partitions(reader, Location(spark, path))
    if span and table.period in df.columns:
        first_period = trunc(date_literal(span.start), table.period)
        df = df.filter(col(table.period).between(first_period, date_literal(span.end)))
    return df.drop(table.period)


def write_report(report: DataFrame, root: str, name: str) -> DataFrame:
    """Write a report under ``root``, overwriting any previous version, and read it back."""
    path = table_path(root, name)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


class Warehouse:
    """A data directory or ``catalog:<database>``. Only the tables a job reads need to exist."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def read(self, table: Table, span: DateSpan | None = None) -> DataFrame:
        """Read a table, optionally filtering a dated table to the date range ``span``."""
        if self.root.startswith(CATALOG_PREFIX):
            database = self.root.removeprefix(CATALOG_PREFIX)
            df = self.spark.table(f"{database}.{table.name}").select(*table.columns)
        else:
            df = read_table(self.spark, self.root, table, span)
        return df.filter(span.holds(col(table.dated_by))) if span else df

    @property
    def skus(self) -> DataFrame:
        return self.read(SKUS)

    @property
    def demand(self) -> DataFrame:
        return self.read(DEMAND)

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    @property
    def events(self) -> DataFrame:
        return self.read(EVENTS)

    @property
    def counts(self) -> DataFrame:
        return self.read(COUNTS)

    @property
    def supplier_terms(self) -> DataFrame:
        return self.read(SUPPLIER_TERMS)

    @property
    def sku_lines(self) -> DataFrame:
        return self.read(SKUS.raw)

    @property
    def demand_lines(self) -> DataFrame:
        return self.read(DEMAND.raw)

    @property
    def ledger_lines(self) -> DataFrame:
        return self.read(LEDGER.raw)

    @property
    def star(self) -> StarSchema:
        return StarSchema(self.skus, self.demand, self.ledger)

    @property
    def delivery(self) -> StarSchema:
        """The lines of the next delivery, read from the raw landing tables."""
        return StarSchema(self.sku_lines, self.demand_lines, self.ledger_lines)
