"""Data quality checks for stored tables, incoming SKU IDs and physical stock counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.operators import audits, service, validation
from stockflow.schemas import DEMAND, LEDGER
from stockflow.sources.warehouse import Warehouse


def load_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the overall service level to sanity-check a loaded star schema."""
    return service.load_sanity_check(Warehouse(spark, data_dir).star)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, SKU count and control total per table to reconcile with a load report."""
    return validation.row_counts(Warehouse(spark, data_dir).star)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows violating each primary key, not-null and foreign key constraint."""
    return validation.constraint_violations(
        dict(Warehouse(spark, data_dir).star.by_table())
    )


def unknown_sku_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming SKU IDs missing from the item master, with matches for spelling variants."""
    tables = Warehouse(spark, data_dir)
    sources = {
        "demand_lines": tables.demand_lines,
        "ledger_lines": tables.ledger_lines,
        "event_rows": tables.events,
        "count_rows": tables.counts,
    }
    return validation.unknown_skus(tables.skus, sources)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows that violate accounting identities or have inconsistent flags."""
    return audits.ledger_audit(Warehouse(spark, data_dir).ledger)


def reconcile_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the demand table and the demand recorded in the ledger."""
    tables = Warehouse(spark, data_dir)
    return audits.reconcile_demand(tables.demand, tables.ledger)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing dates in both fact tables."""
    tables = Warehouse(spark, data_dir)
    demand_gaps, ledger_gaps = (
        audits.series_gaps(tables.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (DEMAND, LEDGER)
    )
    return demand_gaps.union(ledger_gaps)


def count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physical stock count with the ledger and value the variance at cost."""
    tables = Warehouse(spark, data_dir)
    return audits.count_variance(tables.counts, tables.ledger, tables.skus)
