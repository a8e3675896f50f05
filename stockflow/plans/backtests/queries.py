"""Backtest jobs that need only the catalogue and demand history, or the current policy levels."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import backtests, capital_policy, scenarios
from stockflow.operators.actions import order_by_impact
from stockflow.operators.policy import filter_unorderable_skus
from stockflow.schemas import LEDGER
from stockflow.settings import DEFAULT_POLICY, PolicySettings
from stockflow.sources.csv_files import export_table, read_export, write_csv
from stockflow.sources.warehouse import Warehouse, write_report
from stockflow.sources.workspace import new_temp_path


def build_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Build the valued daily ledger for a policy fitted on the initial demand window.

    The ledger is written as CSV and returned. SKUs without a positive lead time are skipped and
    written to ``skipped_skus.csv``.
    """
    output_dir = output_dir or new_temp_path(spark, "backtest-ledger")
    warehouse = Warehouse(spark, data_dir)
    skipped_skus = filter_unorderable_skus(warehouse.skus).select(
        "sku_id", "lead_time_days"
    )
    write_csv(skipped_skus, f"{output_dir}/skipped_skus.csv", "overwrite")
    export_table(
        backtests.build_ledger(warehouse.demand, warehouse.skus, settings),
        output_dir,
        LEDGER,
    )
    return read_export(spark, output_dir, LEDGER)


def backtest_action_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return the SKUs that end up out of stock or overstocked under a static policy."""
    output_dir = output_dir or new_temp_path(spark, "backtest-actions")
    warehouse = Warehouse(spark, data_dir)
    action_list = backtests.backtest_action_list(
        warehouse.demand, warehouse.skus, settings
    )
    return order_by_impact(
        write_report(action_list, output_dir, "backtest_action_list")
    )


def replay_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily stock movements over the full history using the current policy levels."""
    warehouse = Warehouse(spark, data_dir)
    return backtests.replay_policy(warehouse.demand, warehouse.ledger, warehouse.skus)


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service level and stock value over a grid of safety factors and review periods."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.policy_sweep(warehouse.demand, warehouse.skus)


def smallest_safety_factor(
    spark: SparkSession, data_dir: str, target_pct: float = 95
) -> DataFrame:
    """Find the smallest safety factor per SKU whose backtest meets the target service level."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.smallest_safety_factor(
        warehouse.demand, warehouse.skus, target_pct
    )


def rolling_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    revision_days: int = 28,
    settings: PolicySettings = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the cost of a static policy with one recalculated every ``revision_days`` days."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.rolling_policy_backtest(
        warehouse.demand, warehouse.skus, revision_days, settings
    )


def slow_supplier_backtest(
    spark: SparkSession, data_dir: str, settings: PolicySettings = DEFAULT_POLICY
) -> DataFrame:
    """Compute lost margin per supplier if every order took the maximum contractual lead time."""
    warehouse = Warehouse(spark, data_dir)
    return scenarios.slow_supplier_backtest(
        warehouse.demand, warehouse.skus, warehouse.supplier_terms, settings
    )


def capital_constrained_policy(
    spark: SparkSession, data_dir: str, cap: Decimal | None = None
) -> DataFrame:
    """Choose policy levels across all SKUs to minimise lost margin under a total stock value cap."""
    warehouse = Warehouse(spark, data_dir)
    return capital_policy.capital_constrained_policy(
        warehouse.demand, warehouse.skus, cap
    )
