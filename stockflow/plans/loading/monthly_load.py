"""Resumable ledger load that publishes one monthly partition at a time."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockflow.functions.dates import date_literal, date_isin, month_start
from stockflow.operators import cleaning, merging
from stockflow.schemas import LEDGER
from stockflow.sources.load_marks import list_completed_partitions, hidden_until_done
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workspace import discarding_stages, new_temp_path, stage


class MonthlyLedgerLoader:
    """Loads one delivery's ledger into an empty directory, over one or more runs.

    Monthly partitions are staged outside the table and then moved into it. The move need not be
    atomic: the partition is hidden from this library's readers until it completes, even if the
    job crashes.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._table = StoredTable(spark, output_dir, LEDGER)

    def finished_months(self) -> list[date]:
        completed = list_completed_partitions(self._table.location)
        partition_dir = self._table.period_folder
        return [
            month
            for month in self._table.stored_periods()
            if partition_dir(month).name in completed
        ]

    def run(self, ledger: DataFrame, until: date | None = None) -> list[date]:
        """Load the pending months that start on or before ``until`` and return them."""
        month_col = month_start("date")
        pending_df = ledger.filter(~date_isin(month_col, self.finished_months()))
        if until:
            pending_df = pending_df.filter(month_col <= date_literal(until))
        staging_table = StoredTable(
            self._spark, f"{self._output_dir}/incoming/{uuid.uuid4()}", LEDGER
        )
        staging_table.replace(pending_df)
        months = staging_table.stored_periods()
        for month in months:
            source = staging_table.period_folder(month)
            target = self._table.period_folder(month)
            with hidden_until_done(self._table.location, target.name):
                if target.exists():
                    # A previous run failed while moving this partition or before marking it complete.
                    self._spark.read.parquet(source.path).write.parquet(
                        target.path, "overwrite"
                    )
                else:
                    source.move_to(target)
        return months

    def read(self) -> DataFrame:
        """Read the completed monthly partitions."""
        return self._table.read(date_isin(col(LEDGER.period), self.finished_months()))


@discarding_stages()
def load_ledger_by_month(
    spark: SparkSession, data_dir: str, output_dir: str, until: date | None = None
) -> DataFrame:
    """Start or resume the ledger load and return control totals for the completed months."""
    loader = MonthlyLedgerLoader(spark, output_dir)
    loader.run(_stage_cleaned_ledger(spark, data_dir), until)
    return merging.monthly_control_totals(loader.read())


@discarding_stages()
def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: load the earliest month, then load the rest with a new loader."""
    output_dir = output_dir or new_temp_path(spark, "monthly-load")
    ledger = _stage_cleaned_ledger(spark, data_dir)
    MonthlyLedgerLoader(spark, output_dir).run(
        ledger, until=ledger.agg(F.min("date")).first()[0]
    )
    resumed_loader = MonthlyLedgerLoader(spark, output_dir)
    resumed_loader.run(ledger)
    return merging.monthly_control_totals(resumed_loader.read())


def _stage_cleaned_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Warehouse(spark, data_dir)
    return stage(
        cleaning.clean_ledger(tables.ledger_lines, tables.sku_lines), "cleaned-ledger"
    )
