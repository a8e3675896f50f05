"""Item master joins, null-safe and salted joins, and union helpers.

None of them uses a broadcast hint. The item master grows with the catalogue, so Spark broadcasts it
only while it is below the session's size threshold.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stockflow.operators.partitioning import repartition_by_index

_KEY = "_join_key"


def join_sku_attributes(df: DataFrame, skus: DataFrame, *attributes: str) -> DataFrame:
    """Inner join the given item master columns, dropping rows with unknown SKUs."""
    return df.join(skus.select("sku_id", *attributes), "sku_id")


def lookup_prices(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Left join unit cost and unit price; both are null for unknown SKUs."""
    return df.join(skus.select("sku_id", "unit_cost", "unit_price"), "sku_id", "left")


def filter_known_skus(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Keep the rows whose SKU exists in ``skus``."""
    return df.join(skus, "sku_id", "left_semi")


def filter_skus_by_tracking_type(skus: DataFrame, tracking_type: str) -> DataFrame:
    """Return the SKUs that exactly match ``tracking_type``."""
    return skus.filter(col("tracking_type") == tracking_type)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_skus(*dfs: DataFrame) -> DataFrame:
    """Return the distinct SKU ids across all inputs."""
    return union_by_name(df.select("sku_id") for df in dfs).distinct()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal."""
    join_key = struct(*keys)
    joined = left.withColumn(_KEY, join_key).join(
        right.withColumn(_KEY, join_key).drop(*keys), _KEY, how
    )
    return joined.drop(_KEY)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Perform a many-to-one inner join, splitting skewed keys by ``salt_column``.

    Lookup rows are replicated only for the salts present for their key, so rare keys stay cheap.
    """
    salted_keys = [*keys, salt_column]
    salted_lookup = df.select(*salted_keys).distinct().join(lookup, list(keys))
    return repartition_by_index(df, salt_column).join(
        repartition_by_index(salted_lookup, salt_column), salted_keys
    )
