"""Cluster SKUs by demand volume, intermittency and cost."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from stockflow.operators.joins import join_sku_attributes
from stockflow.operators.series import series_length_days
from stockflow.sources.workspace import checkpoint

FEATURES = ("log_demand", "zero_share", "log_cost")
MAX_ITERATIONS = 200
MAX_STARTS = 10


def sku_features(demand: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every SKU that has demand rows and a positive cost."""
    zero_demand_days = series_length_days() - count_if(col("demand_units") > 0)
    demand_features = demand.groupBy("sku_id").agg(
        log1p(F.sum("demand_units") / series_length_days()).alias("log_demand"),
        (zero_demand_days / series_length_days()).alias("zero_share"),
    )
    return (
        join_sku_attributes(
            demand_features, skus.filter(col("unit_cost") > 0), "unit_cost"
        )
        .withColumn("log_cost", ln("unit_cost"))
        .select("sku_id", *FEATURES)
    )


def sku_segments(
    demand: DataFrame, skus: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each SKU's features and ``segment``, assigned by k-means on standardised features.

    A fit that leaves a cluster empty or does not converge is retried with the next seed. Raises
    ValueError if all ``MAX_STARTS`` attempts fail.
    """
    features = checkpoint(sku_features(demand, skus))
    k = features.select(*FEATURES).distinct().limit(k).count()
    if k < 2:
        return features.withColumn("segment", lit(0))
    assembled = features.withColumn(
        "features", array_to_vector(array(*_standardise_features(features)))
    )
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=MAX_ITERATIONS, predictionCol="segment"
        )
        model = kmeans.fit(assembled)
        all_clusters_non_empty = (
            sum(size > 0 for size in model.summary.clusterSizes) == k
        )
        if all_clusters_non_empty and model.summary.numIter < MAX_ITERATIONS:
            return model.transform(assembled).drop("features")
    raise ValueError(
        f"none of {MAX_STARTS} starts settled on {k} segments that all have SKUs"
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    moments = features.agg(*(struct(avg(name), stddev_pop(name)) for name in FEATURES))
    return [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments.first())
    ]
