"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Identical fingerprints are deduplicated first. Each fingerprint is split into more bit blocks than
the radius. Two fingerprints within the radius differ in at most ``radius`` blocks and match on the
rest, so each combination of the remaining blocks is a bucket key. Fingerprints within a bucket are
compared by :mod:`bit_planes`; oversized buckets are split into tile pairs spread across tasks. The
search has no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stockflow.llm.arrays import map_texts, releasing_memory, run_starts
from stockflow.llm.bit_planes import find_close_pairs
from stockflow.llm.components import connected_components, union_edges
from stockflow.llm.documents import document_key, unique_column_name
from stockflow.sources.workspace import stage

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 18
MAX_BUCKET_KEYS = 64

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between linked fingerprints.
        tile_size: Approximate number of fingerprints per bucket tile. Does not affect results.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 4096

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_size) < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "shingles and tiles cannot be empty, and the radius is from 0 to 31"
            )


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bitwise strict majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than ``shingle_words``
    is treated as one shingle. A text with no words, including a null or empty one, hashes to 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only
    if every id in the component is null. Texts with no words are grouped like any others.
    """
    members_df = _with_components(docs, settings)
    min_ids_df = members_df.groupBy("component").agg(
        F.min("document.doc_id").alias("component_id")
    )
    # Materialize the aggregate: Spark only splits a skewed join key when the other side is stored,
    # not when it comes directly from an aggregation.
    grouped_df = members_df.join(stage(min_ids_df, "smallest-ids"), "component")
    return grouped_df.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per group (nulls last, ties broken by text hash)."""
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    sort_key = struct(col("document.doc_id").isNull(), "document")
    canonical_df = (
        _with_components(docs, settings)
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    dedup_window = Window.partitionBy(key_col).orderBy("doc_id")
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .join(
            canonical_df.select(col("first.document").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_num_col)
    )


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within the radius.
    """
    masks = _bucket_masks(fingerprints_df.count(), settings)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("bucket", explode(array(*bucket_keys)))
    )
    oversized_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / settings.tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    tile_id = pmod(xxhash64("fingerprint"), "tiles")
    cell_id = xxhash64("bucket", least(tile_id, "other"), greatest(tile_id, "other"))
    return (
        bucketed_df.join(
            stage(oversized_buckets_df, "crowded-buckets"), "bucket", "left"
        )
        .fillna({"tiles": 1})
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .select(cell_id.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(partial(_link_cells, settings.radius), "a long, b long")
    )


def _with_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = simhash_fingerprint("text", settings.shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = stage(
        docs.select(document_key().alias("document"), fingerprint), "fingerprints"
    )
    components_df = connected_components(link_fingerprints(fingerprints_df, settings))
    components_df = stage(
        components_df.withColumnRenamed("node", "fingerprint"), "components"
    )
    members_df = fingerprints_df.join(components_df, "fingerprint", "left")
    return members_df.withColumn("component", coalesce("component", "fingerprint"))


def _bucket_masks(num_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return the fewest bit masks that keep buckets of random fingerprints well below tile size."""
    radius = settings.radius
    num_blocks = radius + 1
    while (
        4 * num_fingerprints
        > settings.tile_size * 2 ** (64 * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= MAX_BUCKET_KEYS
    ):
        num_blocks += 1
    boundaries = [64 * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


@releasing_memory
def _link_cells(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per row, linking it to its union-find root within this task."""
    for batch in _rebatch_by_cell(batches):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        cell_ends = np.searchsorted(cells, cells, "right")
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), cell_ends, radius
        ):
            union_edges(roots, left, right)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[roots][has_edge], "b": fingerprints[has_edge]}
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = run_starts(combined["cell"].to_numpy())[-1]
        pending = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from pending


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_counts = np.zeros((len(texts), 8, 8))
    shingle_counts = np.zeros(len(texts))
    for text_indices, shingles in _iter_shingle_batches(texts, shingle_words):
        encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), "<u8"
        )
        shingle_counts += np.bincount(text_indices, minlength=len(texts))
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_indices * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _iter_shingle_batches(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield all shingles in batches, as (source text indices, shingles) pairs."""
    space = pa.scalar(" ", pa.large_string())
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    word_counts = np.diff(word_lists.offsets.to_numpy())
    short_indices = np.flatnonzero(
        (word_counts <= shingle_words) & (pc.binary_length(trimmed).to_numpy() > 0)
    )
    yield short_indices, pc.binary_join(word_lists.take(short_indices), space)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    num_windows = len(text_indices) - shingle_words + 1
    for start in range(0, num_windows, SHINGLES_PER_BATCH):
        stop = min(start + SHINGLES_PER_BATCH, num_windows)
        words = (
            word_lists.values[start + shift : stop + shift]
            for shift in range(shingle_words)
        )
        first_idx = text_indices[start:stop]
        last_idx = text_indices[start + shingle_words - 1 : stop + shingle_words - 1]
        is_valid = (first_idx == last_idx) & (word_counts[first_idx] > shingle_words)
        yield first_idx[is_valid], pc.binary_join_element_wise(*words, space).filter(
            is_valid
        )
