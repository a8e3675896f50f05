"""Approximate reports based on sketches and histograms, and cycle count sampling."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import estimates, revenue_classes
from stockflow.sources.warehouse import Warehouse, write_report
from stockflow.sources.workspace import new_temp_path


def approx_cover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days-of-cover quantiles per category over the full ledger."""
    warehouse = Warehouse(spark, data_dir)
    return estimates.approx_cover_quantiles(warehouse.ledger, warehouse.skus)


def approx_demand_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active SKUs and accounts per category, saving the weekly sketches for reuse."""
    output_dir = output_dir or new_temp_path(spark, "demand-reach")
    warehouse = Warehouse(spark, data_dir)
    sketches = estimates.weekly_reach_sketches(warehouse.events, warehouse.skus)
    return estimates.reach_by_week(
        write_report(sketches, output_dir, "weekly_reach_sketches")
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` SKUs by number of request events."""
    return estimates.top_skus_by_events(Warehouse(spark, data_dir).events, k)


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes from approximate cumulative shares, for very large catalogues."""
    warehouse = Warehouse(spark, data_dir)
    return revenue_classes.approx_abc_classes(warehouse.ledger, warehouse.skus)


def cycle_count_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of SKUs for cycle counting, stratified by category."""
    return estimates.cycle_count_sample(Warehouse(spark, data_dir).skus, one_in, seed)
