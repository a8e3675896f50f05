"""Jobs for reorder levels, order proposals, valuations, and stock and budget allocation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import budgeting, cleaning, ledger, policy, requests
from stockflow.schemas import SKUS
from stockflow.settings import DEFAULT_POLICY, PolicySettings
from stockflow.sources.warehouse import Warehouse


def reorder_policy(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Compute safety stock, reorder point, order-up-to level and cover limits per SKU."""
    tables = Warehouse(spark, data_dir)
    return policy.reorder_policy(tables.demand, tables.skus, settings)


def refreshed_reorder_points(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Recompute each SKU's reorder point from recent demand and compare it with the current one."""
    tables = Warehouse(spark, data_dir)
    return policy.refreshed_reorder_points(
        tables.demand, tables.ledger, tables.skus, settings
    )


def empirical_reorder_points(
    spark: SparkSession, data_dir: str, cover_pct: int = 95
) -> DataFrame:
    """Compute reorder points from observed lead-time demand, for items with lumpy demand."""
    tables = Warehouse(spark, data_dir)
    return policy.empirical_reorder_points(tables.demand, tables.skus, cover_pct)


def reorder_proposals(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Propose order quantities and costs using reorder levels recomputed from recent demand."""
    tables = Warehouse(spark, data_dir)
    return policy.reorder_proposals(tables.demand, tables.ledger, tables.skus, settings)


def budgeted_replenishment(
    spark: SparkSession, data_dir: str, budget: Decimal | None = None
) -> DataFrame:
    """Select SKUs to replenish within a budget, which defaults to half the total required spend."""
    tables = Warehouse(spark, data_dir)
    return budgeting.budgeted_replenishment(tables.ledger, tables.skus, budget)


def allocate_stock_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate closing and in-transit stock to requests in FIFO order."""
    tables = Warehouse(spark, data_dir)
    return requests.allocate_stock(tables.events, tables.ledger)


def counted_stock_cover(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Compute days of cover, overstock and their values from physical stock counts."""
    tables = Warehouse(spark, data_dir)
    return ledger.counted_stock_cover(
        tables.counts, tables.demand, tables.skus, settings
    )


def policy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's reorder level history, with service and stock metrics per period."""
    return policy.policy_periods(Warehouse(spark, data_dir).ledger)


def projected_stockouts(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_POLICY.recent_window
) -> DataFrame:
    """Find SKUs that will run out before the next possible receipt at their recent demand rate."""
    tables = Warehouse(spark, data_dir)
    return policy.projected_stockouts(tables.demand, tables.ledger, tables.skus, days)


def restate_ledger(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Recompute the ledger's cover, overstock, flags and values under a single policy."""
    tables = Warehouse(spark, data_dir)
    return ledger.restate_ledger(tables.ledger, tables.skus, settings)


def revalue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue the full ledger using costs and prices from the incoming SKU file."""
    tables = Warehouse(spark, data_dir)
    return ledger.revalue_ledger(
        tables.ledger, cleaning.validate_keys(tables.sku_lines, SKUS)
    )
