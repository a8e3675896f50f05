"""Repartitioning helpers for cases where Spark's size- or hash-based partitioning falls short."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_sku(df: DataFrame) -> DataFrame:
    """Repartition by SKU across all shuffle partitions, for small inputs about to be exploded."""
    return df.repartition(get_shuffle_partitions(df), "sku_id")


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for at most about ROWS_PER_TASK rows each.

    Spark sizes tasks by compressed bytes, but daily rows need many times more memory once sorted
    or hashed. This triggers a count, so pass a stored or checkpointed DataFrame.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def salt(df: DataFrame, id_column: str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    return pmod(xxhash64(id_column), lit(get_shuffle_partitions(df))).cast("int")


def repartition_by_index(df: DataFrame, index_column: str) -> DataFrame:
    """Assign each salt or block index its own partition, avoiding hash collisions."""
    return df.repartitionById(get_shuffle_partitions(df), index_column)
