"""An inverted index from trigrams to documents, built and queried with native Spark functions.

A posting list is a sequence of 64-bit bitmaps, one per block of 64 consecutive ``doc_id`` values.
Rows with a duplicate or null id share a bit, which can only cause false positives.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from stockflow.llm.trigram_queries import AND, Query
from stockflow.sources.workspace import stage

STRIP_BYTES = 4096


def build_posting_lists(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build the given trigrams' posting lists: ``trigram``, ``block`` and a ``members`` bitmap."""
    data = col("data")
    # Split texts into overlapping chunks first to bound the size of the position arrays.
    return (
        docs.filter(octet_length("text") >= 3)
        .select("doc_id", lower("text").cast("binary").alias("data"))
        .withColumn("start", explode(sequence(lit(1), length(data), lit(STRIP_BYTES))))
        .select("doc_id", substring(data, col("start"), STRIP_BYTES + 2).alias("data"))
        .withColumn("start", explode(sequence(lit(1), length(data))))
        .select(
            "doc_id", substring(data, col("start"), 3).cast("string").alias("trigram")
        )
        .filter(col("trigram").isin(sorted(trigrams)))
        .groupBy("trigram", _doc_block_id().alias("block"))
        .agg(bit_or(_doc_bitmask()).alias("members"))
    )


def find_candidates(docs: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``doc_id``, ``text`` and per-query ``passes`` flags for rows that match any query.

    Only the posting lists referenced by the queries are built. Every query must contain a trigram.
    """
    postings_map = map_from_entries(collect_list(struct("trigram", "members")))
    candidate_blocks = (
        build_posting_lists(docs, set().union(*(query.trigrams() for query in queries)))
        .groupBy("block")
        .agg(postings_map.alias("lists"))
        .select("block", array(*map(_matching_docs_bitmap, queries)).alias("passing"))
        .filter(exists("passing", lambda bitmap: bitmap != 0))
    )
    match_flags = transform(
        "passing", lambda bitmap: bitmap.bitwiseAND(_doc_bitmask()) != 0
    )
    return (
        docs.select("doc_id", "text", _doc_block_id().alias("block"))
        .join(stage(candidate_blocks, "candidate-blocks"), "block")
        .select("doc_id", "text", match_flags.alias("passes"))
        .filter(array_contains("passes", True))
    )


def _matching_docs_bitmap(query: Query | str) -> Column:
    """Return a block's bitmap of matching documents: the intersection or union of posting lists."""
    if isinstance(query, str):
        return coalesce(col("lists")[query], lit(0))
    bitwise_op = "bitwiseAND" if query.operator == AND else "bitwiseOR"
    return reduce(
        lambda left, right: getattr(left, bitwise_op)(right),
        map(_matching_docs_bitmap, query.terms),
    )


def _doc_block_id() -> Column:
    return expr("shiftright(coalesce(doc_id, 0L), 6)")


def _doc_bitmask() -> Column:
    return expr("shiftleft(1L, int(coalesce(doc_id, 0L) & 63))")
