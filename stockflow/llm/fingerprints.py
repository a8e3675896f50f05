"""Similarity digests built from statistically improbable features, following Roussev (2010).

Byte windows whose entropy is rare in the corpus are unlikely to occur in two texts by chance.
A digest is a sequence of small Bloom filters that store a text's rarest windows in order. It grows
with the text, which allows a passage to be detected within a much longer document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from stockflow.llm.arrays import (
    expand_runs,
    from_byte_buffer,
    map_texts,
    counts_to_offsets,
    releasing_memory,
    slices_by_weight,
    split_text_batches,
    to_byte_buffer,
)
from stockflow.llm.byte_windows import BLOCK, NUM_LEVELS, LEVELS_PER_BIT, Windows
from stockflow.llm.documents import sanitize_text

ADDRESS_BITS = 11
FILTER_BITS = 1 << ADDRESS_BITS
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
WEAK_ENTROPY_BITS = 1.5
NOISE_STDDEVS = 4
FILTER_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Digester:
    """Computes digests from an entropy level ranking. Only same-ranking digests are comparable."""

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Digester":
        """Rank entropy levels by rarity across all windows in the corpus, breaking ties by entropy.

        Low-entropy windows, such as separator lines and padding, are uninformative and rank last
        regardless of rarity.
        """
        texts = docs.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(
            _count_entropy_levels, "level long, windows long"
        )
        counts = np.zeros(NUM_LEVELS, np.int64)
        for level, num_windows in (
            partial_counts.groupBy("level").sum("windows").collect()
        ):
            counts[level] = num_windows
        is_low_entropy = (
            np.arange(NUM_LEVELS) >= NUM_LEVELS - WEAK_ENTROPY_BITS * LEVELS_PER_BIT
        )
        return cls(np.argsort(np.lexsort((counts, is_low_entropy))))

    def digest(self, text: Column | str) -> Column:
        """Return a text's binary digest. Very short, empty or null text forms a single feature."""
        return map_texts(text, self._digests, "binary")

    def _digests(self, texts: pa.Array) -> pa.Array:
        row_indices, hashes = Windows.of(texts).features(self.ranks)
        is_first_seen = ~pd.Index(hashes + row_indices.astype(np.uint64)).duplicated()
        hashes = hashes[is_first_seen]
        feature_counts = np.bincount(row_indices[is_first_seen], minlength=len(texts))
        filter_offsets = counts_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
        row_indices, positions = expand_runs(feature_counts)
        bit_offsets = (
            filter_offsets[row_indices] + positions // FEATURES_PER_FILTER
        ) * FILTER_BITS
        bits = np.zeros(filter_offsets[-1] * FILTER_BITS, bool)
        for probe in range(BITS_PER_FEATURE):
            address = hashes >> probe * ADDRESS_BITS & FILTER_BITS - 1
            bits[bit_offsets + address.view(np.int64)] = True
        return from_byte_buffer(
            np.packbits(bits), filter_offsets * (FILTER_BITS // 8)
        ).cast(pa.binary())


def fingerprint_documents(
    docs: DataFrame, digester: Digester | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``digest`` for each row, fitting a digester on ``docs`` by default.

    Identical texts have identical digests, and null text is treated as empty. Duplicate rows and
    null ids are preserved, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", (digester or Digester.fit(docs)).digest("text").alias("digest")
    )


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the containment of the smaller digest in the other, from 0 to 1; 0 if either is null.

    Each filter is scored by its best overlap with a filter of the other digest, scaled between the
    overlap expected by chance and a full match. Statistically insignificant overlaps score 0.
    """
    digests = (coalesce(digest, lit(b"")) for digest in (first, second))
    return arrow_udf(_compute_similarity, "double")(*digests)


@releasing_memory
def _count_entropy_levels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_LEVELS + 1, np.int64)
    for texts in (
        chunk for batch in batches for chunk in split_text_batches(batch["text"])
    ):
        levels = Windows.of(texts).levels
        for start in range(0, len(levels), BLOCK):
            counts += np.bincount(
                levels[start : start + BLOCK], minlength=NUM_LEVELS + 1
            )
    yield pa.record_batch(
        {"level": np.arange(NUM_LEVELS), "windows": counts[:NUM_LEVELS]}
    )


def _compute_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(pa.concat_arrays([first, second]))
    filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
    offsets = offsets * 8 // FILTER_BITS
    set_bits = _popcount(filters)
    filter_counts = np.diff(offsets)
    bits_per_digest = np.diff(counts_to_offsets(set_bits)[offsets])
    digest_indices, _ = expand_runs(filter_counts)
    paired_indices = (digest_indices + len(first)) % len(filter_counts)
    best_overlap = np.zeros(len(filters))
    for chunk in slices_by_weight(
        filter_counts[paired_indices[: offsets[len(first)]]], FILTER_PAIRS_PER_BATCH
    ):
        left, positions = expand_runs(filter_counts[paired_indices[chunk]])
        left += chunk.start
        right = offsets[paired_indices[left]] + positions
        overlap = _overlap_score(
            _popcount(filters[left] & filters[right]), set_bits[left], set_bits[right]
        )
        shared_bits = overlap * np.minimum(set_bits[left], set_bits[right])
        np.maximum.at(best_overlap, left, shared_bits)
        np.maximum.at(best_overlap, right, shared_bits)
    containment = np.bincount(
        digest_indices, best_overlap, len(filter_counts)
    ) / np.maximum(bits_per_digest, 1)
    return pa.array(containment.reshape(2, -1).max(axis=0))


def _overlap_score(
    common_bits: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    expected = left_bits * right_bits / FILTER_BITS
    stddev = np.sqrt(
        expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
    )
    is_significant = (common_bits >= BITS_PER_FEATURE) & (
        common_bits > expected + NOISE_STDDEVS * stddev
    )
    return (
        is_significant
        * np.maximum(common_bits - expected, 0)
        / (np.minimum(left_bits, right_bits) - expected)
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
