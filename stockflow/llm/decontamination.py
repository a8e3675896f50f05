"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the item, so signatures are never compared directly. Instead, an item's smallest shingle hashes (its
bottom-k MinHash sketch) are looked up in the document's hashes. Each is present with probability
equal to the containment, regardless of document length. Items are partitioned by size in powers of
two, and a partition's sketch size exceeds the number of missing shingles allowed for its largest
item, so there are no false negatives. Candidates are then verified against the actual shingles.

This guarantee holds for any choice of sketch shingles. Common shingles, such as those of a question
template, are therefore selected last, to avoid pairing every document that contains the phrase with
every item that does. Identical document texts are deduplicated before matching.
"""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    ceil,
    col,
    explode,
    first,
    least,
    log2,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    unhex,
)

from stockflow.llm.arrays import WordCache, map_texts, counts_to_offsets, mix64
from stockflow.llm.bloom import BloomFilter
from stockflow.llm.documents import document_key, unique_column_name
from stockflow.sources.workspace import stage

GUARANTEED_HITS = 3
COMMON_SHINGLE_ITEMS = 8
_WORD_PATTERN = re.compile(r"\w+")
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it has at least ``threshold`` of its distinct word shingles."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def may_lack(self, num_shingles: Column) -> Column:
        """Return the maximum number of an item's shingles that a matching document may miss."""
        return num_shingles - ceil(num_shingles * self.threshold - 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored. An item shorter than one shingle must appear in full. Null and empty texts never match,
    and duplicate rows in either input produce duplicate matches.
    """
    return _find_matches(docs, benchmark, rule).select(
        "document.doc_id", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    key_col = unique_column_name(docs, "document")
    contaminated_keys = (
        _find_matches(docs, benchmark, rule)
        .select(col("document").alias(key_col))
        .distinct()
    )
    # Staging gives Spark the size of the keys, so it can broadcast a small set and shuffle no text.
    return docs.join(
        stage(contaminated_keys, "leaks"), document_key() == col(key_col), "left_anti"
    )


def shingle_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return a surrogate key ``item``, ``shingles`` and ``hashes`` for each item that has words."""

    def shingle_text(text: str) -> tuple:
        words = _words(text)
        width = max(min(len(words), rule.shingle_words), 1)
        hashes = _shingle_hashes(np.array(_word_hashes(words), np.uint64), width)
        return (
            width,
            _shingles(words, width, range(len(hashes))),
            np.unique(hashes.view(np.int64)),
        )

    def shingle_batch(texts: pa.Array) -> pa.Array:
        list_fields = {
            "shingles": pa.list_(pa.string()),
            "hashes": pa.list_(pa.int64()),
        }
        return pa.array(
            map(shingle_text, texts.to_pylist()),
            pa.struct({"width": pa.int32(), **list_fields}),
        )

    return_schema = "width int, shingles array<string>, hashes array<long>"
    return (
        benchmark.select(
            "item_id",
            map_texts("text", shingle_batch, return_schema).alias("described"),
        )
        .select("item_id", "described.*", monotonically_increasing_id().alias("item"))
        .filter(size("shingles") > 0)
    )


def sketch_items(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return a row per sketch ``hash`` of each staged ``item``, with the ``hits_needed`` to match."""
    num_shingles = size("shingles")
    partition_upper_bound = F.pow(2, ceil(log2(num_shingles))).cast("long")
    sketch_size = least(
        rule.may_lack(partition_upper_bound) + GUARANTEED_HITS, size("hashes")
    )
    item_hashes = items.select(
        "item",
        sketch_size.alias("length"),
        (sketch_size - rule.may_lack(num_shingles)).alias("hits_needed"),
        explode("hashes").alias("hash"),
    )
    common_hashes = (
        item_hashes.groupBy("hash").count().filter(col("count") >= COMMON_SHINGLE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    return (
        item_hashes.join(stage(common_hashes, "stock-phrases"), "hash", "left")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= col("length"))
        .select("item", "hits_needed", "hash")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items = stage(shingle_items(benchmark, rule), "benchmark-items")
    sketches = stage(sketch_items(items, rule), "sketches")
    widths = [width for (width,) in items.select("width").distinct().collect()]
    candidate_docs = stage(
        _prefilter_documents(docs, BloomFilter.of(sketches.select("hash")), widths),
        "suspects",
    )
    candidate_pairs = stage(
        candidate_docs.groupBy("content")
        .agg(F.min("suspect").alias("suspect"), first("hashes").alias("hashes"))
        .select("suspect", explode("hashes").alias("hash"))
        .join(sketches, "hash")
        .groupBy("suspect", "item", "hits_needed")
        .count()
        .filter(col("count") >= col("hits_needed"))
        .select("suspect", "item"),
        "candidates",
    )
    verified = stage(
        _verify_candidates(candidate_pairs, candidate_docs, items, widths, rule),
        "verified",
    )
    return candidate_docs.select("content", "document").join(verified, "content")


def _prefilter_documents(
    docs: DataFrame, sketch_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Keep documents with a hash that may be in a sketch, dropping the rest before any shuffle."""

    def hash_words(chunks: pa.Array) -> pa.Array:
        hashes = [
            _word_hashes(_words(chunk.decode())) for chunk in chunks.to_numpy(False)
        ]
        return pa.array(hashes, pa.large_list(pa.uint64()))

    cache = WordCache(hash_words)

    def probe_filter(texts: pa.Array) -> pa.Array:
        word_hashes, offsets = cache.concatenated(pc.ascii_split_whitespace(texts))
        hit_rows = np.empty(0, np.int64)
        hit_hashes = np.empty(0, np.int64)
        for width in widths:
            hashes = _shingle_hashes(word_hashes, width)
            positions = sketch_filter.find(hashes)
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            within_text = positions + width <= offsets[row_indices + 1]
            hit_rows = np.append(hit_rows, row_indices[within_text])
            hit_hashes = np.append(
                hit_hashes, hashes[positions[within_text]].view(np.int64)
            )
        hit_offsets = counts_to_offsets(np.bincount(hit_rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(hit_offsets, hit_hashes[np.argsort(hit_rows)])

    hashes = array_distinct(map_texts("text", probe_filter, "array<long>"))
    return (
        docs.select(document_key().alias("document"), "text", hashes.alias("hashes"))
        .filter(size("hashes") > 0)
        .withColumn("content", unhex(sha2("text", 256)))
        .withColumn("suspect", monotonically_increasing_id())
    )


def _verify_candidates(
    candidate_pairs: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    widths: Sequence[int],
    rule: ContainmentRule,
) -> DataFrame:
    """Count shared shingles with a join, so each text is shingled once rather than once per item."""
    item_filter = BloomFilter.of(items.select(explode("hashes").alias("hash")))

    def extract_candidate_shingles(text: str) -> list[str]:
        words = _words(text)
        word_hashes = np.array(_word_hashes(words), np.uint64)
        shingles = set()
        for width in widths:
            positions = item_filter.find(_shingle_hashes(word_hashes, width)).tolist()
            shingles.update(_shingles(words, width, positions))
        return sorted(shingles)

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_candidate_shingles, texts.to_pylist()), pa.list_(pa.string())
        )

    doc_shingles = (
        candidate_docs.join(candidate_pairs, "suspect", "left_semi")
        .select(
            "suspect",
            map_texts("text", shingle_batch, "array<string>").alias("shingles"),
        )
        .select("suspect", explode("shingles").alias("shingle"))
    )
    pair_cols = ["suspect", "item", "item_id"]
    return (
        candidate_pairs.join(items, "item")
        .select(
            *pair_cols,
            size("shingles").alias("size"),
            explode("shingles").alias("shingle")
        )
        .join(doc_shingles, ["suspect", "shingle"], "left_semi")
        .groupBy(*pair_cols, "size")
        .count()
        .filter(col("size") - col("count") <= rule.may_lack(col("size")))
        .join(candidate_docs.select("suspect", "content"), "suspect")
        .select("content", "item_id", (col("count") / col("size")).alias("containment"))
    )


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def _shingles(words: list[str], width: int, positions: Iterable[int]) -> list[str]:
    return list(
        dict.fromkeys(" ".join(words[start : start + width]) for start in positions)
    )


def _word_hashes(words: list[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(word.encode()) for word in words]


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[shift : shift + len(hashes)]
    return mix64(hashes)
