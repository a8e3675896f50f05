"""Parse, validate and deduplicate raw text lines, and report every rejected line.

Each line has a ``line_no`` of any sortable type. Deduplication keeps the entire line with the
lowest ``line_no`` per key. If that line is invalid, there is no fallback to a later duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_to_date,
    when,
)

from stockflow.functions.arithmetic import clip_lower
from stockflow.functions.parsing import is_non_empty, parse_as_type, parse_day
from stockflow.operators.joins import distinct_skus, null_safe_join
from stockflow.operators.partitioning import salt
from stockflow.schemas import DEMAND, LEDGER, SKUS, StarTable

NULL_SKU = "null_sku"
BAD_DATE = "bad_date"
DUPLICATE = "duplicate"
UNKNOWN_SKU = "unknown_sku"
BAD_DEMAND = "bad_demand"


def clean_skus(lines: DataFrame) -> DataFrame:
    """Return the typed item master, deduplicated by SKU id."""
    return accepted_rows(validate_keys(lines, SKUS), SKUS)


def clean_demand(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return typed, non-negative daily demand for known SKUs, deduplicated by SKU and date."""
    return accepted_rows(validate_keys(lines, DEMAND, skus), DEMAND)


def clean_ledger(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the typed ledger for known SKUs, one row per SKU and date, with non-negative stock."""
    return accepted_rows(validate_keys(lines, LEDGER, skus), LEDGER)


def normalize_dates(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert dates matching the given Spark patterns, such as ``M/d/yyyy``, to ISO strings."""
    parsed_dates = [try_to_date("date", pattern).cast("string") for pattern in formats]
    return lines.withColumn("date", coalesce(*parsed_dates, "date"))


def validate_keys(
    lines: DataFrame, table: StarTable, skus: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and validate lines, returning one row per key, including incomplete keys.

    Each row has the key (``sku_id``, plus ``day`` for fact tables), the typed values of its first
    line, the ``line_count``, and the rejection reason in ``fault``, if any. Fact rows also have a
    ``known`` flag for whether the SKU is in ``skus``. Keys with any rejected line retain their raw
    ``first_line``. Using an aggregation reduces skewed keys before the shuffle; ``salts`` lets
    :func:`rejected_lines` salt its join on those keys.
    """
    keys_df = (
        _with_key_columns(lines, table)
        .groupBy(*_key_columns(table))
        .agg(
            min_by(struct("line_no", *_measure_columns(table)), "line_no").alias(
                "first_line"
            ),
            count("*").alias("line_count"),
            collect_set("salt").alias("salts"),
        )
    )
    reject_reason = when(~is_non_empty(col("sku_id")), NULL_SKU)
    if table.is_fact:
        known_skus_df = distinct_skus(skus).withColumn("known", lit(True))
        keys_df = keys_df.join(known_skus_df, "sku_id", "left").fillna({"known": False})
        reject_reason = reject_reason.when(col("day").isNull(), BAD_DATE).when(
            ~col("known"), UNKNOWN_SKU
        )
    for name in table.not_null:
        reject_reason = reject_reason.when(col(name).isNull(), BAD_DEMAND)
    typed_measures = {
        name: parse_measure(table, name, "first_line")
        for name in _measure_columns(table)
    }
    has_rejected_lines = col("fault").isNotNull() | (col("line_count") > 1)
    return (
        keys_df.withColumns(typed_measures)
        .withColumn("fault", reject_reason)
        .withColumn("first_line", when(has_rejected_lines, col("first_line")))
    )


def accepted_rows(keys_df: DataFrame, table: StarTable) -> DataFrame:
    """Return the typed rows for the keys that passed :func:`validate_keys`."""
    valid_df = keys_df.filter(col("fault").isNull())
    return valid_df.withColumnRenamed("day", "date").select(*table.columns)


def rejected_lines(lines: DataFrame, keys_df: DataFrame, table: StarTable) -> DataFrame:
    """Return the rejected lines with all their fields and the first applicable ``reason``.

    Duplicates also have the ``first_line_no`` of their key and a ``conflicts`` flag for whether
    their values differ from that line.
    """
    flagged_keys_df = keys_df.filter(col("first_line").isNotNull()).select(
        *_key_columns(table), "first_line", "fault", explode("salts").alias("salt")
    )
    reject_reason = (
        when(col("fault").isin(NULL_SKU, BAD_DATE), col("fault"))
        .when(col("line_no") != col("first_line.line_no"), DUPLICATE)
        .otherwise(col("fault"))
    )
    is_duplicate = col("reason") == DUPLICATE
    has_conflict = struct(*_measure_columns(table)) != col("first_line").dropFields(
        "line_no"
    )
    return (
        null_safe_join(
            _with_key_columns(lines, table),
            flagged_keys_df,
            [*_key_columns(table), "salt"],
        )
        .withColumn("reason", reject_reason)
        .filter(col("reason").isNotNull())
        .select(
            "line_no",
            *table.columns,
            "reason",
            when(is_duplicate, col("first_line.line_no")).alias("first_line_no"),
            when(is_duplicate, has_conflict).alias("conflicts"),
        )
    )


def parse_measure(table: StarTable, name: str, struct_col: str | None = None) -> Column:
    """Parse a string column, or a field of ``struct_col``, to its type in the table schema."""
    data_type = table.schema[name].dataType
    raw_value = col(struct_col)[name] if struct_col else col(name)
    value = parse_as_type(raw_value.cast("string"), data_type)
    return clip_lower(value, 0).cast(data_type) if name in table.not_negative else value


def _key_columns(table: StarTable) -> list[str]:
    return ["sku_id", "day"] if table.is_fact else ["sku_id"]


def _measure_columns(table: StarTable) -> list[str]:
    return [name for name in table.columns if name not in table.key]


def _with_key_columns(lines: DataFrame, table: StarTable) -> DataFrame:
    if table.is_fact:
        lines = lines.withColumn("day", parse_day(col("date").cast("string")))
    return lines.withColumn("salt", salt(lines, "line_no"))
