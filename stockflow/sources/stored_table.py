"""Parquet tables that support overwrite, append and upsert."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, struct, trunc, when
from pyspark.sql.types import DateType, StructField, StructType

from stockflow.functions.dates import DateSpan, date_isin
from stockflow.schemas import Table
from stockflow.sources.load_marks import (
    read_completed_partitions,
    list_incomplete_partitions,
)
from stockflow.sources.paths import Location
from stockflow.sources.warehouse import CATALOG_PREFIX, Warehouse, table_path

_REPLACING = "replacing"
_PENDING = "pending"
_PUBLISHED = "published"


class StoredTable:
    """A single-writer Parquet table under ``root``.

    Dated tables are partitioned by month or week, so reads and upserts can prune partitions.
    Files hold sorted, disjoint key ranges, so Parquet statistics allow data skipping by SKU. A
    ``journal`` directory next to the table records whether its last write completed.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self.location = Location(spark, table_path(root, table.name))
        self._staged_rows = f"{root}/journal/{table.name}/rows"
        self._status = Location(spark, f"{root}/journal/{table.name}/status")

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table (empty before the first write). ``predicate`` may use the partition column."""
        schema = self.table.schema
        if self.table.dated_by:
            schema = StructType([*schema, StructField(self.table.period, DateType())])
        reader = self.spark.read.schema(schema)
        df = (
            read_completed_partitions(reader, self.location)
            if self.location.exists()
            else reader.parquet()
        )
        return (df if predicate is None else df.filter(predicate)).drop(
            self.table.period
        )

    def read_slice(
        self,
        span: DateSpan | None = None,
        skus: DataFrame | Iterable[str] | None = None,
    ) -> DataFrame:
        """Read rows filtered by date range and by SKU ids, given as an iterable or a DataFrame."""
        predicate = lit(True)
        if span:
            partition_filter = col(self.table.period).between(
                self._period_of(lit(span.start)), span.end
            )
            predicate = partition_filter & span.holds(col(self.table.dated_by))
        df = self.read(predicate)
        if isinstance(skus, DataFrame):
            return df.join(skus, "sku_id", "left_semi")
        return df if skus is None else df.filter(col("sku_id").isin(list(skus)))

    def periods_of(self, df: DataFrame) -> Column:
        """Build a filter for :meth:`read` that selects the partitions covered by ``df``."""
        if not self.table.dated_by:
            return lit(True)
        periods = self.distinct_periods(df)
        partition_col = col(self.table.period)
        matches_period = date_isin(partition_col, periods - {None})
        return when(partition_col.isNull(), None in periods).otherwise(matches_period)

    def distinct_periods(self, df: DataFrame) -> set[date | None]:
        """Return the start dates of the partitions covered by ``df``."""
        periods = df.select(self._period_of(col(self.table.dated_by))).distinct()
        return {start for (start,) in periods.collect()}

    def period_folder(self, start: date) -> Location:
        return self.location / f"{self.table.period}={start}"

    def stored_periods(self) -> list[date]:
        """Return the start dates of the existing partitions in ascending order."""
        pattern = re.compile(rf"{self.table.period}=([\d-]+)")
        matches = filter(None, map(pattern.fullmatch, self.location.names()))
        return [date.fromisoformat(match[1]) for match in matches]

    def is_written(self) -> bool:
        """Recover any interrupted upsert, then return whether the table is fully written."""
        self.recover()
        return self.location.exists() and not self._is_in_state(_REPLACING)

    def copy_from(self, source: Warehouse) -> None:
        """Overwrite the table with the table of the same name in another warehouse."""
        if not source.root.startswith(CATALOG_PREFIX):
            source_location = Location(
                self.spark, table_path(source.root, self.table.name)
            )
            if source_location.uri() == self.location.uri():
                raise ValueError(f"{source_location.path} cannot be copied onto itself")
        self.replace(source.read(self.table))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        writer = self._writer(df)
        self._status.write_text(_REPLACING)
        writer.save(mode="overwrite", partitionOverwriteMode="static")
        self._status.write_text(_PUBLISHED)

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions covered by ``df``, which must not read from this table."""
        self._writer(df).save(mode="overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and keeping duplicate keys."""
        self.recover()
        self._writer(df).save(mode="append")

    def upsert(self, changes: DataFrame) -> None:
        """Insert or update rows by key, rewriting only the partitions affected by ``changes``.

        The new partitions are fully staged before the table is modified, so a crash always leaves
        either the old or the new rows recoverable. ``changes`` is evaluated more than once, so
        materialize or checkpoint it first.
        """
        if not self.is_written():
            self.replace(changes)
            return
        if list_incomplete_partitions(self.location):
            raise ValueError(
                f"{self.location.path} has an unfinished load: resume that first"
            )
        if self.table.dated_by and any(
            name.endswith(".parquet") for name in self.location.names()
        ):
            raise ValueError(
                f"{self.location.path} is not laid out by period: merge into a copy"
            )
        join_key = struct(*self.table.key).alias("_key")
        unchanged_df = (
            self.read(self.periods_of(changes))
            .select("*", join_key)
            .join(changes.select(join_key), "_key", "left_anti")
            .drop("_key")
        )
        merged_df = unchanged_df.unionByName(changes.select(*self._typed_columns()))
        merged_df.write.mode("overwrite").parquet(self._staged_rows)
        self._status.write_text(_PENDING)
        self._publish()

    def recover(self) -> None:
        """Complete an upsert that was interrupted while rewriting the table."""
        if self._is_in_state(_PENDING):
            self._publish()

    def _is_in_state(self, state: str) -> bool:
        return self._status.exists() and self._status.read_text() == state

    def _publish(self) -> None:
        self.replace_periods(
            self.spark.read.schema(self.table.schema).parquet(self._staged_rows)
        )
        self._status.write_text(_PUBLISHED)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self._typed_columns())
        partition_cols = []
        if self.table.dated_by:
            partition_cols = [self.table.period]
            df = df.withColumn(
                self.table.period, self._period_of(col(self.table.dated_by))
            )
        sort_cols = [*partition_cols, *self.table.key]
        writer = (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write
        )
        return (
            writer.format("parquet")
            .partitionBy(partition_cols)
            .option("path", self.location.path)
        )

    def _typed_columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.table.schema]

    def _period_of(self, date_col: Column) -> Column:
        return trunc(date_col, self.table.period)
