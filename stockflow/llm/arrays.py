"""Helpers for processing a task's texts as flat arrays, in size-bounded batches."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stockflow.llm.documents import sanitize_text

PART_BYTES = 4 << 20
MEMO_BYTES = 48 << 20


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to :func:`split_text_batches`, giving one value per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(batch) for batch in split_text_batches(texts)])
        release_memory()
        return results

    # The UDF is deterministic; the flag only stops Spark from duplicating the call into filters.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def release_memory() -> None:
    """Return unused memory to the OS; an idle worker would otherwise hold it until reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(produce: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to call :func:`release_memory` once it is exhausted."""

    @wraps(produce)
    def wrapper(*args: object) -> Iterator:
        yield from produce(*args)
        release_memory()

    return wrapper


def split_text_batches(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Split non-null texts into batches of at most PART_BYTES; a longer text gets its own batch."""
    for batch_slice in slices_by_weight(pc.binary_length(texts).to_numpy(), PART_BYTES):
        # Copy the slice, because Arrow's ascii_lower returns garbage for a non-zero offset.
        yield pa.concat_arrays([texts[batch_slice]]).cast(pa.large_string())


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_weight`` or contain a single item."""
    prefix_sums = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a null-free string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a buffer and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> pa.LargeListArray:
    """Split each text into a list of binary segments, before every byte set in ``split_mask``."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, offsets), from_byte_buffer(data, boundaries)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WordCache:
    """Per-task cache that computes a value once per distinct word, retaining up to MEMO_BYTES."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached values and each word's index into them, computing any cache misses."""
        while (
            len(self._words) and self._words.nbytes + self._values.nbytes > MEMO_BYTES
        ):
            # Frequent words tend to appear early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        # Probe the small batch dictionary with the cached words, so the hash table fits in CPU cache.
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values, cache_indices[encoded.indices.to_numpy()]

    def concatenated(self, word_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's list value and return the flattened items with per-text offsets."""
        cached_values, cache_indices = self.look_up(word_lists.values)
        value_lists = cached_values.take(cache_indices)
        return (
            value_lists.values.to_numpy(),
            value_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )
