"""Approximate aggregations using sketches and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    to_date,
    xxhash64,
)

from stockflow.functions.arithmetic import total
from stockflow.functions.dates import DateSpan, week_of
from stockflow.functions.windows import unbounded_frame
from stockflow.operators.joins import null_safe_join, join_sku_attributes
from stockflow.operators.ordered import top_k
from stockflow.operators.requests import is_valid_request
from stockflow.sources.workspace import checkpoint

COVER_PERCENTILES = (10, 50, 90, 99)
QUANTILE_ACCURACY = 2000
HLL_LG_CONFIG_K = 14
SAMPLE_BUCKET_BITS = 12


def approx_cover_quantiles(ledger: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate days-of-cover percentiles per category, with a rank error of at most 1/2000."""
    probabilities = [percentile / 100 for percentile in COVER_PERCENTILES]
    quantiles = percentile_approx("days_of_cover", probabilities, QUANTILE_ACCURACY)
    return (
        join_sku_attributes(
            ledger.filter(col("days_of_cover").isNotNull()), skus, "category"
        )
        .groupBy("category")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"cover_p{p}")
                for i, p in enumerate(COVER_PERCENTILES)
            ),
        )
    )


def weekly_reach_sketches(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of active SKUs and accounts per category and week.

    Events are pre-aggregated to one row per SKU and week, so hot SKUs do not skew the join.
    """
    sku_sketches = (
        events.filter(is_valid_request())
        .groupBy("sku_id", week_of(to_date("requested_at")).alias("week_start"))
        .agg(hll_sketch_agg("account_id", HLL_LG_CONFIG_K).alias("accounts"))
    )
    return (
        join_sku_attributes(sku_sketches, skus, "category")
        .groupBy("category", "week_start")
        .agg(
            hll_sketch_agg(xxhash64("sku_id"), HLL_LG_CONFIG_K).alias("skus"),
            hll_union_agg("accounts").alias("accounts"),
        )
    )


def reach_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate active SKUs and accounts per category and week; a null week is the overall rollup."""
    grouping_sets = [("category", "week_start"), ("category",)]
    return sketches.groupingSets(grouping_sets, "category", "week_start").agg(
        *_reach_estimates()
    )


def reach_in_span(sketches: DataFrame, span: DateSpan) -> DataFrame:
    """Estimate active SKUs and accounts per category over the weeks that start within the span."""
    return (
        sketches.filter(span.holds(col("week_start")))
        .groupBy("category")
        .agg(*_reach_estimates())
    )


def top_skus_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` SKUs by event count.

    Counts are exact. Partial aggregation runs before the shuffle, so a sketch would save little.
    """
    counts_df = checkpoint(
        events.filter(col("sku_id").isNotNull()).groupBy("sku_id").count()
    )
    total_rows = counts_df.agg(total("count")).first()[0]
    return top_k(counts_df, "count", k, "sku_id").select(
        row_number().over(Window.orderBy(desc("count"), "sku_id")).alias("place"),
        "sku_id",
        col("count").alias("estimated_rows"),
        lit(total_rows).cast("long").alias("total_rows"),
    )


def cycle_count_sample(
    skus: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of SKUs by category, with sampling weights.

    Exactly one in ``sampling_interval`` SKUs per category is selected, rounded up, in the order of
    a seeded hash of the id. The hash's leading bits split each category into uniform buckets, and
    only the buckets needed to fill the sample are sorted.
    """
    hashed_df = skus.select(
        "category", "sku_id", xxhash64(lit(seed), "sku_id").alias("ticket")
    )
    hashed_df = hashed_df.withColumn(
        "bucket", shiftright("ticket", 64 - SAMPLE_BUCKET_BITS)
    )
    category_window = Window.partitionBy("category").orderBy("bucket")
    sampled_buckets_df = (
        hashed_df.groupBy("category", "bucket")
        .count()
        .withColumn("earlier", F.sum("count").over(category_window) - col("count"))
        .withColumn(
            "stratum_size", F.sum("count").over(unbounded_frame(category_window))
        )
        .withColumn("draws", ceil(col("stratum_size") / sampling_interval))
        .filter(col("earlier") < col("draws"))
    )
    bucket_window = Window.partitionBy("category", "bucket").orderBy("ticket", "sku_id")
    return (
        null_safe_join(hashed_df, sampled_buckets_df, ["category", "bucket"])
        .withColumn("draw_no", col("earlier") + row_number().over(bucket_window))
        .filter(col("draw_no") <= col("draws"))
        .select(
            "category",
            "draw_no",
            "sku_id",
            "stratum_size",
            (col("stratum_size") / col("draws")).alias("weight"),
        )
    )


def _reach_estimates() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"active_{name}")
        for name in ("skus", "accounts")
    ]
