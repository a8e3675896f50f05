"""Merge a delivery into the stored tables.

The first merge into an ``output_dir`` copies the table from ``data_dir``. Later merges update
that copy and rewrite only the month partitions present in the delivery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructType

from stockflow.operators import cleaning, merging
from stockflow.operators.joins import distinct_skus
from stockflow.plans.loading.full_load import enforce_constraints
from stockflow.plans.loading.month_totals import MonthlyTotalsCache
from stockflow.schemas import DEMAND, LEDGER, SKUS, StarTable, Table, build_schema
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import Warehouse, write_report
from stockflow.sources.workspace import (
    checkpoint,
    discarding_stages,
    new_temp_path,
    stage,
)

STAGED_DEMAND = Table(
    name="staged_demand",
    schema=StructType([*DEMAND.schema, *build_schema(appended=BooleanType())]),
    key=DEMAND.key,
    dated_by="date",
)


def upsert_skus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered items and return the full item master with each row's merge action."""
    source = Warehouse(spark, data_dir)
    stored = working_copy(
        source, SKUS, output_dir or new_temp_path(spark, "merged-skus")
    )
    actions = merge(stored, cleaning.clean_skus(source.sku_lines))
    enforce_constraints({SKUS: stored.read()})
    return merging.with_merge_actions(stored.read(), actions, SKUS)


def upsert_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected demand and return the full history with each row's merge action."""
    source = Warehouse(spark, data_dir)
    stored = working_copy(
        source, DEMAND, output_dir or new_temp_path(spark, "merged-demand")
    )
    actions = merge(
        stored, cleaning.clean_demand(source.demand_lines, _known_skus(source))
    )
    partition_filter = stored.periods_of(actions)
    unaffected = stored.read(~partition_filter).withColumn(
        "merge_action", lit(merging.RETAINED)
    )
    affected = merging.with_merge_actions(
        stored.read(partition_filter), actions, DEMAND
    )
    return affected.union(unaffected)


def upsert_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered ledger, then write and return the totals per SKU."""
    output_dir = output_dir or new_temp_path(spark, "merged-ledger")
    source = Warehouse(spark, data_dir)
    stored = working_copy(source, LEDGER, output_dir)
    totals_cache = MonthlyTotalsCache(stored)
    delivered = cleaning.clean_ledger(source.ledger_lines, _known_skus(source))
    actions = merge(stored, delivered, announce=totals_cache.mark_stale)
    totals = merging.merged_ledger_totals(totals_cache.refreshed(), actions)
    return write_report(totals, output_dir, "sku_totals")


def append_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage stored and delivered demand without deduplicating, and report overlap per month."""
    source = Warehouse(spark, data_dir)
    staging = StoredTable(
        spark, output_dir or new_temp_path(spark, "staged-demand"), STAGED_DEMAND
    )
    delivered = merging.prepare_demand_for_staging(source.demand_lines)
    staging.replace(source.demand.withColumn("appended", lit(False)))
    staging.append(delivered.withColumn("appended", lit(True)))
    return merging.summarize_staging_overlap(staging.read())


@discarding_stages()
def merge(
    stored: StoredTable,
    delivered: DataFrame,
    announce: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert typed rows into a table and return their keys with their ``merge_action``.

    ``announce`` is an optional callback, invoked with the delivered rows before the upsert.
    """
    stored.recover()
    delivered = stage(delivered, f"delivered-{stored.table.name}")
    existing = stored.read(stored.periods_of(delivered))
    actions = checkpoint(
        merging.classify_merge_actions(existing, delivered, stored.table)
    )
    if announce:
        announce(delivered)
    stored.upsert(delivered)
    return actions


def working_copy(source: Warehouse, table: StarTable, output_dir: str) -> StoredTable:
    """Return the table in ``output_dir``, copying it from ``source`` if missing or incomplete."""
    stored = StoredTable(source.spark, output_dir, table)
    if not stored.is_written():
        stored.copy_from(source)
    return stored


def _known_skus(source: Warehouse) -> DataFrame:
    return distinct_skus(source.skus, source.sku_lines)
