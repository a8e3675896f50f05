"""ABC classification of SKUs by cumulative share of revenue."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    lag,
    lit,
    ln,
    shiftright,
    sqrt,
    trunc,
    when,
)

from stockflow.functions.arithmetic import (
    WIDE_INTEGER,
    percent,
    round_half_up,
    rounded_percent,
    scaled_variance,
    sum_of_squares,
    sum_daily_amounts,
    total,
)
from stockflow.functions.windows import before, unbounded_frame
from stockflow.operators.joins import null_safe_join, join_sku_attributes
from stockflow.operators.ordered import sort_by_value
from stockflow.sources.workspace import checkpoint

BAND_BITS = 16
BIN_GROWTH_FACTOR = 1.01


@dataclass(frozen=True)
class AbcThresholds:
    """Inclusive upper bounds on the cumulative revenue percentage for classes A and B."""

    a: float = 80
    b: float = 95

    def class_of(self, cum_pct: Column) -> Column:
        return when(cum_pct <= self.a, "A").when(cum_pct <= self.b, "B").otherwise("C")


DEFAULT_ABC_THRESHOLDS = AbcThresholds()


def revenue_by_sku(
    ledger: DataFrame,
    skus: DataFrame,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute units sold times list price, rounded to an integer, and any aggregates in ``also``."""
    sales = ledger.groupBy("sku_id", *by).agg(
        sum_daily_amounts("units_sold").alias("sold"), *also
    )
    return (
        join_sku_attributes(sales, skus, "unit_price")
        .withColumn("revenue", round_half_up(col("sold") * col("unit_price")))
        .drop("sold", "unit_price")
    )


def cumulative_revenue_totals(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``sku_count``, ``running_total`` and ``grand_total`` per distinct revenue value.

    The running total covers all SKUs with at least that revenue, so ties share it. It is computed
    within bands of 65,536 revenue values and then across bands. Both windows stay small for any
    catalogue, as ``k`` non-empty bands require at least ``32,768 * k * (k - 1)`` in total revenue.
    """
    revenue_totals = (
        revenue.groupBy(*by, "revenue")
        .agg(count("*").alias("sku_count"), F.sum("revenue").alias("level_total"))
        .withColumn("band", shiftright("revenue", BAND_BITS))
    )
    band_desc_window = Window.partitionBy(*by).orderBy(desc_nulls_last("band"))
    band_totals = (
        revenue_totals.groupBy(*by, "band")
        .agg(F.sum("level_total").alias("band_total"))
        .select(
            *by,
            "band",
            F.sum("band_total").over(band_desc_window).alias("through_band"),
            F.sum("band_total")
            .over(unbounded_frame(band_desc_window))
            .alias("grand_total"),
        )
    )
    within_band_window = Window.partitionBy(*by, "band").orderBy("revenue")
    lower_revenue_sum = F.sum("level_total").over(before(within_band_window))
    return null_safe_join(revenue_totals, band_totals, [*by, "band"]).select(
        *by,
        "revenue",
        "sku_count",
        (col("through_band") - coalesce(lower_revenue_sum, lit(0))).alias(
            "running_total"
        ),
        "grand_total",
    )


def with_abc_class(
    revenue: DataFrame,
    by: Sequence[str] = (),
    cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS,
) -> DataFrame:
    """Add running and grand totals, the rounded cumulative percentage and the ABC class."""
    class_lookup = _assign_abc_class(cumulative_revenue_totals(revenue, by), cuts).drop(
        "sku_count"
    )
    return null_safe_join(revenue, class_lookup, [*by, "revenue"])


def abc_classes(
    ledger: DataFrame, skus: DataFrame, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Return each SKU's ABC class, sorted by descending revenue."""
    classified = with_abc_class(revenue_by_sku(ledger, skus), cuts=cuts)
    return sort_by_value(classified, "revenue", "sku_id")


def abc_summary(
    ledger: DataFrame, skus: DataFrame, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Summarise SKU count and revenue per ABC class."""
    class_totals = (
        _assign_abc_class(cumulative_revenue_totals(revenue_by_sku(ledger, skus)), cuts)
        .groupBy("abc_class")
        .agg(
            F.sum("sku_count").alias("sku_count"),
            total(col("revenue") * col("sku_count")).alias("revenue"),
        )
    )
    all_classes_window = Window.partitionBy()
    return class_totals.select(
        "abc_class",
        "sku_count",
        percent("sku_count", F.sum("sku_count").over(all_classes_window)).alias(
            "sku_pct"
        ),
        "revenue",
        percent("revenue", F.sum("revenue").over(all_classes_window)).alias(
            "revenue_pct"
        ),
    )


def abc_xyz_classes(
    ledger: DataFrame, skus: DataFrame, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Return each SKU's ABC class and its XYZ class of demand variability.

    The XYZ class is X for a coefficient of variation up to 0.5, Y up to 1, and Z otherwise.
    """
    total_demand = F.sum("demand_units")
    scaled_var = scaled_variance(
        count("demand_units"), total_demand, sum_of_squares("demand_units")
    )
    positive_demand = when(total_demand > 0, total_demand).cast(WIDE_INTEGER)
    moments = [positive_demand.alias("demand"), scaled_var.alias("scatter")]
    sku_stats = checkpoint(revenue_by_sku(ledger, skus, also=moments))
    demand_squared = col("demand") * col("demand")
    return with_abc_class(sku_stats, cuts=cuts).select(
        "sku_id",
        "abc_class",
        (sqrt("scatter") / col("demand")).alias("demand_cv"),
        when(col("scatter") * 4 <= demand_squared, "X")
        .when(col("scatter") <= demand_squared, "Y")
        .otherwise("Z")
        .alias("xyz_class"),
    )


def abc_migration(
    ledger: DataFrame, skus: DataFrame, cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS
) -> DataFrame:
    """Count SKUs per quarter by their previous-quarter and current ABC class."""
    quarterly = ledger.withColumn("quarter", trunc("date", "quarter"))
    classified = with_abc_class(
        revenue_by_sku(quarterly, skus, ["quarter"]), ["quarter"], cuts
    )
    quarter_window = Window.partitionBy("sku_id").orderBy("quarter")
    is_consecutive = lag("quarter").over(quarter_window) == add_months("quarter", -3)
    transitions = classified.select(
        "quarter",
        when(is_consecutive, lag("abc_class").over(quarter_window))
        .otherwise("new")
        .alias("from_class"),
        col("abc_class").alias("to_class"),
    )
    return transitions.groupBy(*transitions.columns).agg(count("*").alias("sku_count"))


def approx_abc_classes(
    ledger: DataFrame,
    skus: DataFrame,
    max_error_pct: float = 0.4,
    cuts: AbcThresholds = DEFAULT_ABC_THRESHOLDS,
) -> DataFrame:
    """Approximate ABC classes from a revenue histogram without sorting or shuffling the long tail.

    Bins are 1% wide, so bigint revenues need at most 4,400 bins and the histogram is broadcast.
    Each SKU is assigned the cumulative percentage at its bin's midpoint. SKUs are ranked exactly
    only in the few bins with too much revenue for that estimate to be within ``max_error_pct``.
    """
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    bin_index = floor(ln(positive_revenue) / math.log(BIN_GROWTH_FACTOR))
    binned = checkpoint(revenue_by_sku(ledger, skus).withColumn("bin", bin_index))
    bin_desc_window = Window.orderBy(desc("bin"))
    histogram = (
        binned.filter(col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.sum("revenue").alias("in_bin"))
        .withColumn("above_bin", F.sum("in_bin").over(bin_desc_window) - col("in_bin"))
        .withColumn(
            "all_revenue", F.sum("in_bin").over(unbounded_frame(bin_desc_window))
        )
    )
    with_bin_totals = binned.join(broadcast(histogram), "bin", "left")
    is_heavy_bin = (percent("in_bin", "all_revenue") > 2 * max_error_pct).eqNullSafe(
        True
    )
    heavy_bin_skus = with_bin_totals.filter(is_heavy_bin)
    exact = heavy_bin_skus.join(
        cumulative_revenue_totals(heavy_bin_skus, ["bin"]), ["bin", "revenue"]
    )
    estimated = with_bin_totals.filter(~is_heavy_bin).withColumn(
        "running_total", col("in_bin") / 2
    )
    cum_pct = percent(col("above_bin") + col("running_total"), "all_revenue")
    return exact.unionByName(estimated, allowMissingColumns=True).select(
        "sku_id",
        "revenue",
        cum_pct.alias("cum_pct"),
        cuts.class_of(cum_pct).alias("abc_class"),
    )


def _assign_abc_class(revenue_totals: DataFrame, cuts: AbcThresholds) -> DataFrame:
    return revenue_totals.withColumn(
        "cum_pct", rounded_percent("running_total", "grand_total")
    ).withColumn("abc_class", cuts.class_of(col("cum_pct")))
