"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, the cost of an ``n``-token piece has a linear and a quadratic
term. Sequences of equal length can therefore differ widely in cost, and each training step is
bottlenecked by the most expensive one.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow.llm.arrays import releasing_memory, split_text_batches
from stockflow.llm.documents import sanitize_text
from stockflow.llm.encoder import Encoder

BYTES_PER_TASK = 128 << 20
ROW_BYTES = 16

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64())
    | {"cost": pa.float64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing and cost model settings.

    Attributes:
        end_id: ID of the end-of-document token appended to every document.
        capacity: Maximum number of tokens per sequence.
        linear_cost: Cost per token, excluding attention.
        quadratic_cost: Attention cost per token pair. The default assumes a hidden size of 2,048.
        pool_bytes: Approximate size in bytes of each pool of documents packed together.
    """

    end_id: int = 2
    capacity: int = 4096
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 2048)
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.capacity, self.pool_bytes) < 1:
            raise ValueError("capacity and pool_bytes must be positive")

    def cost(self, num_tokens: int) -> float:
        return self.linear_cost * num_tokens + self.quadratic_cost * num_tokens**2


class Placement(NamedTuple):
    """A document slice of ``length`` tokens from ``start``, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


class _Document(NamedTuple):
    pool: int
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame, encoder: Encoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in sequence order.

    Each piece covers ``length`` tokens from ``start`` in document ``doc_id``, which has
    ``doc_tokens`` tokens in total, and is placed at ``offset`` in ``sequence_id``. It also has a
    ``cost`` and its token ``ids`` as little-endian 32-bit integers. A null or empty text produces
    only the end token. Duplicate rows are packed once per occurrence.

    A single shuffle hash-partitions documents into pools, which mixes sources and makes the result
    independent of input file layout and row order. Unused capacity is under one sequence per pool.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length(sanitize_text()) + ROW_BYTES)).first()[0] or 1
    )
    pools = math.ceil(total_bytes / settings.pool_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        pools, parallelism * math.ceil(total_bytes / BYTES_PER_TASK / parallelism)
    )
    pool_id = pmod(xxhash64("doc_id", "text"), lit(pools)).cast("int")
    return (
        docs.select(
            pool_id.alias("pool"),
            col("doc_id").cast("long"),
            sanitize_text().alias("text"),
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(
            partial(_pack_pools, encoder, settings, pools),
            from_arrow_schema(_PIECES_SCHEMA),
        )
    )


def assign_to_sequences(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[Placement]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough space.

    Uses the minimum number of sequences that can hold all tokens. A document that does not fit in
    any sequence is split: it fills the one with the most free space and the remainder is requeued.
    Ties are broken by the lowest document and sequence index.
    """
    queue = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(queue)
    num_sequences = math.ceil(sum(lengths) / settings.capacity)
    free_space = [settings.capacity] * num_sequences
    costs = [0.0] * num_sequences
    # Lengths never increase, so a sequence stays in space_heap until documents are short enough
    # to fit in it, then moves to cost_heap.
    space_heap = [(-settings.capacity, seq_idx) for seq_idx in range(num_sequences)]
    cost_heap = []
    while queue:
        neg_length, doc_idx, start = heapq.heappop(queue)
        remaining = -neg_length
        while space_heap and -space_heap[0][0] >= remaining:
            _, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        _, seq_idx = heapq.heappop(cost_heap or space_heap)
        length = min(remaining, free_space[seq_idx])
        yield Placement(
            doc_idx, start, length, seq_idx, settings.capacity - free_space[seq_idx]
        )
        free_space[seq_idx] -= length
        costs[seq_idx] += settings.cost(length)
        heapq.heappush(space_heap, (-free_space[seq_idx], seq_idx))
        if length < remaining:
            heapq.heappush(queue, (length - remaining, doc_idx, start + length))


@releasing_memory
def _pack_pools(
    encoder: Encoder,
    settings: PackingSettings,
    pools: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pool_id, pool_docs in groupby(
        _encode_documents(batches, encoder, settings.end_id), attrgetter("pool")
    ):
        base_seq_idx = 0
        for documents in _batch_documents(pool_docs, 2 * settings.pool_bytes):
            placements = assign_to_sequences(
                [len(document.ids) for document in documents], settings
            )
            placements = sorted(placements, key=attrgetter("sequence", "offset"))
            rows = []
            for doc_idx, start, length, seq_idx, offset in placements:
                _, doc_id, token_ids = documents[doc_idx]
                sequence_id = (base_seq_idx + seq_idx) * pools + pool_id
                cost_and_ids = (
                    settings.cost(length),
                    token_ids[start : start + length].tobytes(),
                )
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        len(token_ids),
                        sequence_id,
                        offset,
                        *cost_and_ids,
                    )
                )
            yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)
            base_seq_idx += placements[-1].sequence + 1


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        encoded = (
            np.append(token_ids[start:end], end_id).astype("<u4")
            for token_ids, offsets in map(
                encoder.encode, split_text_batches(batch["text"])
            )
            for start, end in pairwise(offsets.tolist())
        )
        yield from map(
            _Document, batch["pool"].to_pylist(), batch["doc_id"].to_pylist(), encoded
        )


def _batch_documents(
    documents: Iterable[_Document], size_limit: int
) -> Iterator[list[_Document]]:
    """Yield a pool as one batch, or several if huge documents or duplicates exceed the limit."""
    batch, batch_size = [], 0
    for document in documents:
        batch.append(document)
        batch_size += len(document.ids) + ROW_BYTES
        if batch_size >= size_limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
