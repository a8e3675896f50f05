"""Service level metrics and related totals, from SKU level up to warehouse level.

The ledger is aggregated by SKU before joining the item master, so joins see one row per SKU.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    grouping_id,
    lit,
    when,
)

from stockflow.functions.arithmetic import (
    decimal_sum,
    percent,
    round_half_up,
    rounded_percent,
    safe_ratio,
    sum_daily_amounts,
    total,
)
from stockflow.functions.dates import month_start
from stockflow.functions.stock import (
    is_serialised,
    is_overstock,
    stock_class,
    is_stockout,
)
from stockflow.operators.joins import lookup_prices, union_by_name, join_sku_attributes
from stockflow.operators.ordered import bottom_k, top_k
from stockflow.schemas import TOTAL
from stockflow.sources.warehouse import StarSchema


def sku_totals(ledger: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate the ledger by SKU into row counts, flag counts and sums.

    Sums keep their source column names. Reports share this base aggregation; Catalyst prunes
    the aggregates and columns that a given report does not use.
    """
    return ledger.groupBy("sku_id", *group_cols).agg(
        count("*").alias("ledger_rows"),
        count_if(is_stockout()).alias("stockout_rows"),
        count_if(is_overstock()).alias("overstock_rows"),
        *_sum_columns("demand_units", "is_stockout", "is_overstock"),
        *(
            sum_daily_amounts(name).alias(name)
            for name in ("units_sold", "lost_sales_value", "overstock_value")
        ),
    )


def service_level(ledger: DataFrame) -> DataFrame:
    """Return a single row with the percentage of total demand fulfilled from stock."""
    service_level_pct = rounded_percent(F.sum("units_sold"), F.sum("demand_units"))
    return ledger.agg(service_level_pct.alias("service_level_pct"))


def service_level_by_sku(ledger: DataFrame) -> DataFrame:
    """Return each SKU's total demand and the percentage of it fulfilled from stock."""
    return sku_totals(ledger).select(
        "sku_id",
        rounded_percent("units_sold", "demand_units").alias("service_level_pct"),
        col("demand_units").alias("total_demand"),
    )


def worst_served_skus(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` SKUs with the lowest service level.

    SKUs with no demand have a null service level and sort first.
    """
    return bottom_k(service_level_by_sku(ledger), "service_level_pct", k, "sku_id")


def lost_sales_by_sku(ledger: DataFrame) -> DataFrame:
    """Return each SKU's total lost margin as ``lost``, rounded to a whole number."""
    return sku_totals(ledger).select(
        "sku_id", round_half_up("lost_sales_value").alias("lost")
    )


def top_lost_sales(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` SKUs with the highest lost margin."""
    return top_k(lost_sales_by_sku(ledger), "lost", k, "sku_id")


def sku_scorecard(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Return demand, service level, revenue, lost sales and flagged days per ledger SKU."""
    return lookup_prices(sku_totals(ledger), skus).select(
        "sku_id",
        col("demand_units").alias("total_demand"),
        rounded_percent("units_sold", "demand_units").alias("service_level_pct"),
        round_half_up(col("units_sold") * col("unit_price")).alias("revenue"),
        round_half_up("lost_sales_value").alias("total_lost_sales"),
        col("ledger_rows").alias("ledger_days"),
        col("stockout_rows").alias("stockout_days"),
        col("overstock_rows").alias("overstock_days"),
    )


def demand_sales_aggregates() -> list[Column]:
    """Return aggregate expressions for demand, sales and lost sales, treating nulls as 0."""
    return [
        total("demand_units").alias("total_demand"),
        decimal_sum("units_sold").alias("total_sold"),
        decimal_sum("lost_sales_value").alias("lost_sales_value"),
    ]


def class_breakdown(
    ledger: DataFrame, skus: DataFrame, by: str = "stock_class"
) -> DataFrame:
    """Return service level, lost sales and overstock grouped by a SKU attribute.

    Groups by stock class (serialised or bulk) by default.
    """
    return (
        join_sku_attributes(
            sku_totals(ledger), skus.withColumn("stock_class", stock_class()), by
        )
        .groupBy(by)
        .agg(
            count("*").alias("sku_count"),
            *demand_sales_aggregates(),
            decimal_sum("overstock_value").alias("overstock_value"),
        )
        .select(
            by,
            "sku_count",
            "total_demand",
            "total_sold",
            rounded_percent("total_sold", "total_demand").alias("service_level_pct"),
            "lost_sales_value",
            "overstock_value",
        )
    )


def monthly_kpi_rollup(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate KPIs by month and category, with subtotals for each and a grand total.

    Totals across months count each SKU in its first month only, which avoids a distinct count.
    """
    measures = ["demand_units", "units_sold", "lost_sales_value"]
    flag_counts = ["stockout_rows", "overstock_rows"]
    sku_months = sku_totals(ledger, month_start("date").alias("month"))
    month_category_totals = (
        join_sku_attributes(sku_months, skus, "category")
        .withColumn(
            "is_first",
            col("month") == F.min("month").over(Window.partitionBy("sku_id")),
        )
        .groupBy("month", "category")
        .agg(
            count("*").alias("active_skus"),
            count_if("is_first").alias("new_skus"),
            *_sum_columns(*measures, *flag_counts),
        )
    )
    grains = array(*map(lit, ("month_category", "month", "category", "total")))
    sku_count = when(grouping("month") == 0, F.sum("active_skus")).otherwise(
        F.sum("new_skus")
    )
    return (
        month_category_totals.cube("month", "category")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            sku_count.alias("sku_count"),
            *demand_sales_aggregates(),
            *_sum_columns(*flag_counts),
        )
        .select(
            "grain",
            "month",
            "category",
            "sku_count",
            "total_demand",
            "total_sold",
            "lost_sales_value",
            percent("total_sold", "total_demand").alias("service_level_pct"),
            *flag_counts,
        )
    )


def load_sanity_check(star: StarSchema) -> DataFrame:
    """Return a single row with table row counts and ledger demand, sales and service level."""
    totals = _combine_summaries(
        star.skus.agg(count("*").alias("sku_rows")),
        star.demand.agg(count("*").alias("demand_rows")),
        star.ledger.agg(
            count("*").alias("ledger_rows"),
            F.sum("demand_units").alias("total_demand"),
            F.sum("units_sold").cast(TOTAL).alias("total_sold"),
        ),
    )
    return totals.withColumn("service_level", safe_ratio("total_sold", "total_demand"))


def ledger_summary(star: StarSchema) -> DataFrame:
    """Return a single-row summary of the star schema.

    Includes SKU counts by class, row and day counts, stockout and overstock rates, monetary
    totals and the share of overstock value in serialised SKUs.
    """
    per_sku = sku_totals(star.ledger)
    ledger_stats = per_sku.join(
        star.skus.select("sku_id", "tracking_type"), "sku_id", "left"
    ).agg(
        total("ledger_rows").alias("ledger_rows"),
        total("is_stockout").alias("stockout_rows"),
        total("is_overstock").alias("overstock_rows"),
        safe_ratio(total("is_stockout"), total("ledger_rows")).alias("stockout_share"),
        safe_ratio(total("is_overstock"), total("ledger_rows")).alias(
            "overstock_share"
        ),
        decimal_sum("lost_sales_value").alias("lost_sales_value"),
        decimal_sum("overstock_value").alias("overstock_value"),
        safe_ratio(
            total(when(is_serialised(), col("overstock_value"))),
            total("overstock_value"),
        ).alias("serialised_overstock_share"),
    )
    sku_stats = star.skus.agg(
        count("*").alias("sku_count"),
        count_if(is_serialised()).alias("serialised_skus"),
        count_if(~is_serialised()).alias("other_skus"),
    )
    demand_stats = star.demand.agg(
        count("*").alias("demand_rows"), count_distinct("date").alias("demand_days")
    )
    return _combine_summaries(sku_stats, demand_stats, ledger_stats)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
