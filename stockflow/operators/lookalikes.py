"""Cold-start demand estimates for new SKUs from their nearest established neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from stockflow.functions.stock import is_serialised
from stockflow.operators.ordered import OrderedBlocks
from stockflow.operators.series import demand_moments
from stockflow.settings import DEFAULT_POLICY
from stockflow.sources.workspace import checkpoint


def new_sku_demand_estimate(
    demand: DataFrame,
    skus: DataFrame,
    k: int = 5,
    days: int = DEFAULT_POLICY.policy_window,
) -> DataFrame:
    """Estimate daily demand for SKUs with less than ``days`` of history.

    The estimate is the mean early demand of the ``k`` established SKUs nearest in unit cost within
    the same category and stock class. Each group's distinct costs are ranked and each new SKU is
    positioned in that ranking. Only the ``k`` costs on either side are compared, each with its
    first ``k`` SKUs. The search is still exact, since no other SKU can be nearer.
    """
    group_keys = ["category", "serialised"]
    sku_features = checkpoint(
        skus.dropna(subset=["category", "unit_cost"])
        .join(demand_moments(demand, days), "sku_id", "left")
        .select(
            "sku_id",
            "category",
            is_serialised().alias("serialised"),
            "unit_cost",
            when(col("window_days") == days, col("window_demand")).alias(
                "early_demand"
            ),
        )
    )
    is_new = col("early_demand").isNull()
    cost_window = Window.partitionBy(*group_keys, "unit_cost").orderBy("sku_id")
    peers_by_cost = (
        sku_features.filter(~is_new)
        .withColumn("place", row_number().over(cost_window))
        .filter(col("place") <= k)
        .groupBy(*group_keys, "unit_cost")
        .agg(
            collect_list(struct(col("sku_id").alias("peer"), "early_demand")).alias(
                "peers"
            )
        )
    )
    combined = peers_by_cost.unionByName(
        sku_features.filter(is_new).drop("early_demand"), allowMissingColumns=True
    )
    is_cost_row = col("sku_id").isNull()
    ranked = OrderedBlocks.of(
        combined, ["unit_cost", "sku_id"], group_keys
    ).running_total(is_cost_row.cast("int"), "position")
    candidate_position = explode(sequence(col("position") - k + 1, col("position") + k))
    peers = ranked.filter(is_cost_row).select(
        *group_keys, "position", col("unit_cost").alias("peer_cost"), inline("peers")
    )
    distance_window = Window.partitionBy("sku_id").orderBy(
        F.abs(col("unit_cost") - col("peer_cost")).asc_nulls_last(), "peer"
    )
    return (
        ranked.filter(~is_cost_row)
        .select(
            "sku_id", *group_keys, "unit_cost", candidate_position.alias("position")
        )
        .join(peers, [*group_keys, "position"], "left")
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .groupBy("sku_id")
        .agg(
            count("peer").cast("int").alias("neighbour_count"),
            min_by("peer", "place").alias("nearest_sku_id"),
            (avg("early_demand") / days).alias("estimated_daily_demand"),
        )
    )
