"""Connected components: in-memory union-find within a task, and graph contraction in Spark."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stockflow.sources.workspace import stage

EDGES_PER_TASK = 250_000


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src`` with ``dst``, updating ``roots`` in place to each component's smallest index."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` id, given edges between longs ``a`` and ``b``.

    Each iteration ranks the nodes in a new random order and merges every node into the
    lowest-ranked of itself and its neighbours. This shrinks any graph, including long chains, by a
    roughly constant fraction and never increases the edge count. A component's id is the id of
    one of its nodes.
    """
    merge_dfs = []
    edges_df = stage(edges_df, "links")
    while edge_count := edges_df.count():
        num_partitions = math.ceil(edge_count / EDGES_PER_TASK)
        merge_dfs.append(
            stage(
                _min_rank_neighbours(edges_df, len(merge_dfs)).coalesce(num_partitions),
                "merges",
            )
        )
        edges_df = stage(
            _contract_edges(edges_df, merge_dfs[-1]).coalesce(num_partitions), "links"
        )
    labels_df = edges_df.select(col("a").alias("node"), col("b").alias("component"))
    for merge_df in reversed(merge_dfs):
        joined_df = merge_df.join(labels_df.toDF("into", "component"), "into", "left")
        labels_df = joined_df.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels_df


def _min_rank_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    min_rank_node = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        edges_df.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_rank_node, least(rank_a, rank_b)).alias("into"))
    )


def _contract_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(merge_df.toDF("a", "new_a"), "a")
        .join(merge_df.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
