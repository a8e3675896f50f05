"""Exact token counts, with large documents encoded as overlapping chunks across executors.

A tokenizer splits text into pre-tokens from left to right, carries no state between them, and
merges only within a pre-token. A chunk may start misaligned, but once it reaches a pre-token
boundary of the full text, its remaining tokens are correct. The previous chunk, correct by
induction, identifies those boundaries except near its truncated end. Counts are merged at the
first boundary that both chunks share.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    concat_ws,
    every,
    get,
    lead,
    left,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from stockflow.llm.arrays import map_texts, run_starts
from stockflow.llm.documents import sanitize_text
from stockflow.llm.encoder import Encoder
from stockflow.operators.joins import union_by_name
from stockflow.operators.partitioning import get_shuffle_partitions
from stockflow.sources.workspace import stage

OVERLAP_GROWTH_FACTOR = 8
LOOKAHEAD_PRE_TOKENS = 2

_BOUNDARY_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_ARROW_TYPE = pa.struct(
    {"tokens": pa.int64(), "head": _BOUNDARY_MAP_TYPE, "tail": _BOUNDARY_MAP_TYPE}
)
_CHUNK_DDL = "tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = 32_000,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row; counts are 0 for missing text.

    Text that fits in one chunk is counted directly, without a shuffle. If adjacent chunks share no
    stable boundary, e.g. inside a very long word, the document is retried with a larger overlap.
    Duplicate rows are counted separately, null ids are preserved, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.encode(texts)[1]))

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    fits_one_chunk = length("text") <= chunk_chars + overlap_chars
    results = [
        texts.filter(fits_one_chunk).withColumn(
            "n_tokens", map_texts("text", count_batch, "long")
        )
    ]
    pending = stage(
        texts.filter(~fits_one_chunk).withColumn("row", monotonically_increasing_id()),
        "huge",
    )
    while not pending.isEmpty():
        merged_counts = stage(
            _count_tokens_chunked(pending, encoder, chunk_chars, overlap_chars),
            "spliced",
        )
        results.append(merged_counts.filter("aligned"))
        if merged_counts.filter("NOT aligned").isEmpty():
            break
        pending = stage(
            pending.join(merged_counts.filter("NOT aligned"), "row", "left_semi"),
            "unaligned",
        )
        overlap_chars *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return union_by_name([df.select("doc_id", "n_bytes", "n_tokens") for df in results])


def _count_tokens_chunked(
    texts: DataFrame, encoder: Encoder, step: int, overlap: int
) -> DataFrame:
    """Compute ``n_tokens`` per ``row`` in one attempt; valid only where ``aligned`` is true."""
    doc_columns = ["row", "doc_id", "n_bytes"]
    encoded = map_texts(
        "chunk", partial(_encode_chunks, encoder, step, overlap), _CHUNK_DDL
    )
    chunks = (
        texts.withColumn(
            "blocks", regexp_extract_all("text", lit(f"(?s).{{1,{step}}}+"), 0)
        )
        .select(
            *doc_columns,
            posexplode(_add_overlap("blocks", overlap)).alias("place", "chunk"),
        )
        .filter((col("place") == 0) | (length("chunk") > overlap))
        .repartition(get_shuffle_partitions(texts), "row", "place")
        .select(*doc_columns, "place", encoded.alias("encoded"))
        .select(*doc_columns, "place", "encoded.*")
    )
    is_last = col("next_head").isNull()
    boundary = col("seam")
    shared_boundaries = array_intersect(map_keys("tail"), map_keys("next_head"))
    net_tokens = col("tail")[boundary] - col("next_head")[boundary]
    chunk_window = Window.partitionBy("row").orderBy("place")
    return (
        chunks.withColumn("next_head", lead("head").over(chunk_window))
        .withColumn("seam", array_min(shared_boundaries))
        .groupBy(*doc_columns)
        .agg(
            F.sum(when(is_last, col("tokens")).otherwise(net_tokens)).alias("n_tokens"),
            every(is_last | boundary.isNotNull()).alias("aligned"),
        )
    )


def _add_overlap(blocks_col: str, overlap: int) -> Column:
    def append_next_prefix(block: Column, index: Column) -> Column:
        return concat_ws("", block, left(get(blocks_col, index + 1), lit(overlap)))

    return transform(blocks_col, append_next_prefix)


def _encode_chunks(
    encoder: Encoder, step: int, overlap: int, chunks: pa.Array
) -> pa.Array:
    """Count each chunk's tokens, in total and before each boundary in its two overlaps.

    A boundary is keyed by its offset in the overlap and the id of the token that follows it.
    """

    def encode_chunk(chunk: str) -> tuple:
        encoding = encoder.tokenizer.encode(chunk, add_special_tokens=False)
        tokens_before = run_starts(np.array(encoding.word_ids))
        offsets = np.array([start for start, _ in encoding.offsets], np.int64)[
            tokens_before
        ]
        boundary_keys = (offsets << 32) + np.array(encoding.ids, np.int64)[
            tokens_before
        ]
        # Truncation may have split an added token and changed pre-tokens that look ahead to it.
        num_safe_boundaries = np.count_nonzero(
            offsets < len(chunk) - encoder.longest_added_token
        )
        is_stable = np.arange(len(offsets)) < num_safe_boundaries - LOOKAHEAD_PRE_TOKENS
        head_mask = offsets < overlap
        tail_mask = is_stable & (offsets >= step)
        return (
            len(encoding),
            dict(
                zip(
                    boundary_keys[head_mask].tolist(), tokens_before[head_mask].tolist()
                )
            ),
            dict(
                zip(
                    (boundary_keys[tail_mask] - (step << 32)).tolist(),
                    tokens_before[tail_mask].tolist(),
                )
            ),
        )

    return pa.array(
        [encode_chunk(chunk) for chunk in chunks.to_pylist()], _CHUNK_ARROW_TYPE
    )
