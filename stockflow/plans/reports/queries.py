"""Reports over the stored ledger and item master."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import (
    actions,
    capital,
    purchasing,
    revenue_classes,
    rollforward,
    service,
)
from stockflow.operators.revenue_classes import DEFAULT_ABC_THRESHOLDS, AbcThresholds
from stockflow.settings import DEFAULT_POLICY, PolicySettings
from stockflow.sources.sql_files import read_statement, run_sql
from stockflow.sources.warehouse import Warehouse

EXAMPLE_SQL_FILE = Path(__file__).with_name("top_lost_sales.sql")


def action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currently stocked-out or overstocked SKUs by financial impact."""
    tables = Warehouse(spark, data_dir)
    return actions.action_list(tables.ledger, tables.skus)


def sku_status(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Return each SKU's current and target cover and its status: short, overstocked or OK."""
    tables = Warehouse(spark, data_dir)
    return actions.sku_status(tables.ledger, tables.skus, settings)


def month_end_action_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action list for each month end, flagging SKUs that remain on it."""
    tables = Warehouse(spark, data_dir)
    return actions.month_end_action_lists(tables.ledger, tables.skus)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest stock, reorder levels and flags, with its lost sales to date."""
    return actions.latest_state(Warehouse(spark, data_dir).ledger)


def needs_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stockout and overstock rows in the ledger."""
    return actions.filter_actionable(Warehouse(spark, data_dir).ledger)


def stockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each SKU's lost sales by cause: no order, late delivery or low reorder levels."""
    tables = Warehouse(spark, data_dir)
    return purchasing.stockout_causes(tables.ledger, tables.skus)


def top_stockout_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` stockout days by lost margin."""
    return actions.top_stockout_days(Warehouse(spark, data_dir).ledger, k)


def top_overstock_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` overstock days by tied-up capital."""
    return actions.top_overstock_days(Warehouse(spark, data_dir).ledger, k)


def stockout_overstock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stockout or overstock days into episodes with their duration and cost."""
    return actions.flag_episodes(Warehouse(spark, data_dir).ledger)


def service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall service level: the share of demanded units sold from stock."""
    return service.service_level(Warehouse(spark, data_dir).ledger)


def service_level_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service level and total demand per SKU."""
    return service.service_level_by_sku(Warehouse(spark, data_dir).ledger)


def lost_sales_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin lost to stockouts per SKU."""
    return service.lost_sales_by_sku(Warehouse(spark, data_dir).ledger)


def revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per SKU as units sold times list price."""
    tables = Warehouse(spark, data_dir)
    return revenue_classes.revenue_by_sku(tables.ledger, tables.skus)


def worst_served_skus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` SKUs with the lowest service level, along with their demand."""
    return service.worst_served_skus(Warehouse(spark, data_dir).ledger, k)


def top_lost_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` SKUs by lost margin across the full ledger."""
    return service.top_lost_sales(Warehouse(spark, data_dir).ledger, k)


def sku_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise service level, revenue, lost sales and flagged days per SKU."""
    tables = Warehouse(spark, data_dir)
    return service.sku_scorecard(tables.ledger, tables.skus)


def class_breakdown(
    spark: SparkSession, data_dir: str, by: str = "stock_class"
) -> DataFrame:
    """Aggregate service level, lost sales and overstock by stock class or an item master column."""
    tables = Warehouse(spark, data_dir)
    return service.class_breakdown(tables.ledger, tables.skus, by)


def monthly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up service level, lost sales and flags by month and category, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return service.monthly_kpi_rollup(tables.ledger, tables.skus)


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the warehouse."""
    return service.ledger_summary(Warehouse(spark, data_dir).star)


def abc_classes(
    spark: SparkSession, data_dir: str, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Classify each SKU as A, B or C by cumulative revenue share."""
    tables = Warehouse(spark, data_dir)
    return revenue_classes.abc_classes(tables.ledger, tables.skus, cuts)


def abc_summary(
    spark: SparkSession, data_dir: str, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Summarise SKUs and revenue per ABC class."""
    tables = Warehouse(spark, data_dir)
    return revenue_classes.abc_summary(tables.ledger, tables.skus, cuts)


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Classify by revenue (ABC) and demand variability (XYZ) to show where simple policies fit."""
    tables = Warehouse(spark, data_dir)
    return revenue_classes.abc_xyz_classes(tables.ledger, tables.skus, cuts)


def abc_migration(
    spark: SparkSession, data_dir: str, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Count quarter-over-quarter SKU transitions between ABC classes."""
    tables = Warehouse(spark, data_dir)
    return revenue_classes.abc_migration(tables.ledger, tables.skus, cuts)


def daily_tied_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily capital tied up in stock and overstock, filling gaps left by missing rows."""
    return capital.daily_tied_capital(Warehouse(spark, data_dir).ledger)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual inventory turnover and margin return on inventory capital per SKU."""
    tables = Warehouse(spark, data_dir)
    return capital.inventory_turnover(tables.ledger, tables.skus)


def dead_stock(spark: SparkSession, data_dir: str, idle_days: int = 90) -> DataFrame:
    """Report stock with no recent sales and the capital tied up in it."""
    tables = Warehouse(spark, data_dir)
    return capital.dead_stock(tables.ledger, tables.skus, idle_days)


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly inventory roll-forward per SKU, with the value of unexplained variances."""
    tables = Warehouse(spark, data_dir)
    return rollforward.stock_rollforward(tables.ledger, tables.skus)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down current stock by originating receipt to show inventory age."""
    return capital.stock_ageing(Warehouse(spark, data_dir).ledger)


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchase orders to receipts and compare actual with planned lead times."""
    tables = Warehouse(spark, data_dir)
    return purchasing.order_lead_times(tables.ledger, tables.skus)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual lead times, late deliveries and lost sales per supplier."""
    tables = Warehouse(spark, data_dir)
    return purchasing.supplier_scorecard(
        tables.ledger, tables.skus, tables.supplier_terms
    )


def cycle_service_level(
    spark: SparkSession, data_dir: str, target_pct: int = 95
) -> DataFrame:
    """Compare each SKU's share of stockout-free replenishment cycles with the target."""
    return purchasing.cycle_service_level(Warehouse(spark, data_dir).ledger, target_pct)


def run_sql_file(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement from a file against the three star schema tables."""
    statement = read_statement(sql_file)
    return run_sql(spark, Warehouse(spark, data_dir).star, statement)


def run_example_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled example query, which returns the top five SKUs by lost sales."""
    return run_sql_file(spark, data_dir, str(EXAMPLE_SQL_FILE))
