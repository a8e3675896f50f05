"""Primary key, not-null and foreign key checks, and data profiles for reconciling copies."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    length,
    lit,
    posexplode,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

from stockflow.functions.arithmetic import decimal_sum, total
from stockflow.functions.dates import day_block_start, day_bitmap_agg
from stockflow.functions.parsing import is_non_empty
from stockflow.operators.cleaning import BAD_DATE, BAD_DEMAND, NULL_SKU, UNKNOWN_SKU
from stockflow.operators.joins import distinct_skus, union_by_name
from stockflow.schemas import DEMAND, LEDGER, SKUS, TOTAL, StarTable
from stockflow.sources.warehouse import StarSchema

DUPLICATE_KEY = "duplicate_key"


def delivery_violations(validated_keys: dict[StarTable, DataFrame]) -> DataFrame:
    """Count violating lines per table and rule from :func:`~cleaning.validate_keys` output.

    ``blocks_load`` is set when cleaning could only satisfy a rule by dropping data that should
    be recorded. Duplicate lines and lines for unknown SKUs do not block the load.
    """
    report = union_by_name(
        [_line_violations(keys, table) for table, keys in validated_keys.items()]
    )
    is_blocking_rule = col("rule").isin(BAD_DATE, BAD_DEMAND) | (
        (col("rule") == NULL_SKU) & (col("table_name") == SKUS.raw.name)
    )
    return report.withColumn("blocks_load", is_blocking_rule & (col("violations") > 0))


def constraint_violations(tables: dict[StarTable, DataFrame]) -> DataFrame:
    """Count violating rows per typed table and constraint, since Parquet enforces none."""
    known_skus = distinct_skus(tables[SKUS]).withColumn("known", lit(True))
    return union_by_name(
        [_row_violations(df, table, known_skus) for table, df in tables.items()]
    )


def row_counts(star: StarSchema) -> DataFrame:
    """Return the row count, distinct SKU count and control total of units for each table."""
    control_totals = {
        SKUS: lit(None).cast(TOTAL),
        DEMAND: decimal_sum("demand_units"),
        LEDGER: decimal_sum("on_hand_units"),
    }
    return union_by_name(
        [
            df.agg(
                lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                count_distinct("sku_id").alias("sku_count"),
                control_totals[table].alias("total_units"),
            )
            for table, df in star.by_table()
        ]
    )


def column_profiles(star: StarSchema) -> DataFrame:
    """Return row, null and distinct counts and total text length per star schema column."""
    return union_by_name(
        [_profile_table_columns(df, table) for table, df in star.by_table()]
    )


def unknown_skus(skus: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Return IDs missing from the item master, with row counts per source and a suggested match."""
    sku_references = union_by_name(
        [df.select("sku_id", lit(name).alias("source")) for name, df in sources.items()]
    )
    counts = (
        sku_references.filter(col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    normalized_id = translate(
        trim("sku_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    suggestions = skus.groupBy(normalized_id.alias("spelling")).agg(
        F.min("sku_id").alias("suggested_sku_id")
    )
    return (
        counts.join(skus, "sku_id", "left_anti")
        .withColumn("spelling", normalized_id)
        .join(suggestions, "spelling", "left")
        .select("sku_id", *sources, "suggested_sku_id")
    )


def _line_violations(keys: DataFrame, table: StarTable) -> DataFrame:
    line_count = col("line_count")
    has_id = is_non_empty(col("sku_id"))
    has_key = has_id & col("day").isNotNull() if table.is_fact else has_id
    rules = {
        NULL_SKU: when(~has_id, line_count),
        DUPLICATE_KEY: when(has_key, line_count - 1),
    }
    if table.is_fact:
        rules[BAD_DATE] = when(col("day").isNull(), line_count)
        rules[UNKNOWN_SKU] = when(has_id & ~col("known"), line_count)
    if table.not_null:
        rules[BAD_DEMAND] = when(col("fault") == BAD_DEMAND, 1)
    return _count_violations_by_rule(keys, table.raw.name, rules)


def _row_violations(
    df: DataFrame, table: StarTable, known_skus: DataFrame
) -> DataFrame:
    null_checks = {
        f"null_{name}": col(name).isNull() for name in (*table.key, *table.not_null)
    }
    if table.is_fact:
        grouped = df.groupBy("sku_id", day_block_start("date"))
        duplicate_count = F.count("date") - bit_count(day_bitmap_agg("date"))
    else:
        grouped = df.groupBy("sku_id")
        duplicate_count = F.count("*") - 1
    counts = grouped.agg(
        F.count("*").alias("row_count"),
        duplicate_count.alias("repeats"),
        *(count_if(is_null).alias(rule) for rule, is_null in null_checks.items()),
    )
    has_id = col("sku_id").isNotNull()
    rules = {rule: col(rule) for rule in null_checks}
    rules[DUPLICATE_KEY] = when(has_id, col("repeats"))
    if table.is_fact:
        counts = counts.join(known_skus, "sku_id", "left")
        rules[UNKNOWN_SKU] = when(has_id & col("known").isNull(), col("row_count"))
    return _count_violations_by_rule(counts, table.name, rules)


def _count_violations_by_rule(
    df: DataFrame, table_name: str, rules: dict[str, Column]
) -> DataFrame:
    totals = df.agg(
        lit(table_name).alias("table_name"),
        *(total(count).alias(rule) for rule, count in rules.items()),
    )
    return totals.unpivot("table_name", list(rules), "rule", "violations")


def _profile_table_columns(df: DataFrame, table: StarTable) -> DataFrame:
    """Profile every column, counting values in one shuffle regardless of the column count."""
    value_array = array(*(col(name).cast("string") for name in table.columns))
    values = df.select(posexplode(value_array).alias("position", "value"))
    frequencies = values.groupBy("position", "value").count()
    column_stats = frequencies.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        total(when(col("value").isNull(), col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        total(length("value") * col("count")).alias("text_length"),
    )
    column_metadata = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(isinstance(field.dataType, StringType)).alias("is_text"),
        )
        for position, field in enumerate(table.schema)
    ]
    return (
        df.sparkSession.tvf.inline(array(*column_metadata))
        .join(column_stats, "position", "left")
        .fillna(0)
        .select(
            lit(table.name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            when(col("is_text"), col("text_length")).alias("text_length"),
        )
    )
