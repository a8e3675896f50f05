"""Recurring refresh that upserts a delivery and atomically publishes the four standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stockflow.functions.stock import imbalance_direction
from stockflow.operators import actions, cleaning, revenue_classes, service
from stockflow.plans.loading.full_load import enforce_constraints
from stockflow.plans.loading.merges import working_copy
from stockflow.plans.loading.month_totals import MonthlyTotalsCache
from stockflow.schemas import STAR_TABLES
from stockflow.sources.paths import Location
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import StarSchema, Warehouse, table_path, write_report
from stockflow.sources.workspace import (
    checkpoint,
    run_concurrently,
    discarding_stages,
    new_temp_path,
    stage,
)

PUBLISHED_MARKER = "_PUBLISHED"


@discarding_stages()
def refresh_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery, publish the standard reports and return SKU status before and after.

    A failed run leaves the previously published reports in place and is safe to retry.
    """
    output_dir = output_dir or new_temp_path(spark, "refresh")
    source = Warehouse(spark, data_dir)
    copy_args = [(source, table, output_dir) for table in STAR_TABLES]
    skus, demand, ledger = run_concurrently(working_copy, copy_args)
    previous_df = checkpoint(
        _latest_action_directions(ledger.read(), "previous_direction")
    )

    def stage_and_upsert(target: StoredTable, cleaned_df: DataFrame) -> None:
        staged_df = stage(cleaned_df, f"delivered-{target.table.name}")
        if target is ledger:
            MonthlyTotalsCache(ledger).mark_stale(staged_df)
        target.upsert(staged_df)

    stage_and_upsert(skus, cleaning.clean_skus(source.sku_lines))
    fact_updates = {
        demand: cleaning.clean_demand(source.demand_lines, skus.read()),
        ledger: cleaning.clean_ledger(source.ledger_lines, skus.read()),
    }
    run_concurrently(stage_and_upsert, fact_updates.items())
    merged = StarSchema(skus.read(), demand.read(), ledger.read())
    enforce_constraints(dict(merged.by_table()))
    _publish(merged, Location(spark, f"{output_dir}/reports"))
    return (
        read_published_report(spark, output_dir, "abc_classes")
        .join(_latest_action_directions(merged.ledger, "direction"), "sku_id")
        .join(previous_df, "sku_id", "left")
        .select("sku_id", "previous_direction", "direction", "revenue", "abc_class")
    )


def read_published_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a standard report from the latest successful refresh."""
    reports_dir = Location(spark, f"{output_dir}/reports")
    for version in reversed(reports_dir.names()):
        if (reports_dir / version / PUBLISHED_MARKER).exists():
            return spark.read.parquet(table_path((reports_dir / version).path, name))
    raise FileNotFoundError(f"no reports have been published in {output_dir}")


def _publish(tables: StarSchema, reports_dir: Location) -> None:
    """Write the reports to a new version directory, then commit it with a single marker file."""
    latest_version = max(
        (int(name) for name in reports_dir.names() if name.isdigit()), default=0
    )
    version_dir = reports_dir / f"{latest_version + 1:08}"
    reports = {
        "service_level": service.service_level(tables.ledger),
        "worst_served_skus": service.worst_served_skus(tables.ledger),
        "abc_classes": revenue_classes.abc_classes(tables.ledger, tables.skus),
        "action_list": actions.action_list(tables.ledger, tables.skus),
    }
    run_concurrently(
        write_report, [(df, version_dir.path, name) for name, df in reports.items()]
    )
    (version_dir / PUBLISHED_MARKER).write_text("")


def _latest_action_directions(ledger: DataFrame, name: str) -> DataFrame:
    direction = coalesce(imbalance_direction(), lit("ok"))
    return actions.latest_state(ledger).select("sku_id", direction.alias(name))
