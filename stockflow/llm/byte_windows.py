"""Rolling entropy of byte windows, and selection of feature windows by entropy rarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from stockflow.llm.arrays import run_starts, mix64, to_byte_buffer

WINDOW_BYTES = 32
MIN_VOTES = 8
BLOCK = 1 << 17

# A window's entropy level is the sum of 8 c log2(c) over its byte counts c. It is 0 at maximum
# entropy and increases by LEVELS_PER_BIT for each bit per byte that the entropy drops.
_LEVEL_BY_COUNT = np.rint(
    [8 * c * np.log2(max(c, 1)) for c in range(WINDOW_BYTES + 1)]
).astype(np.int16)
_LEVEL_DELTA_BY_COUNT = np.diff(_LEVEL_BY_COUNT)
LEVELS_PER_BIT = 8 * WINDOW_BYTES
NUM_LEVELS = int(_LEVEL_BY_COUNT[-1]) + 1
_POSITION_BITS = 18


class Windows(NamedTuple):
    """Concatenated texts and the entropy level of the window starting at each byte.

    Windows that extend past the end of their text have the sentinel level NUM_LEVELS.
    """

    data: np.ndarray
    offsets: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Compute entropy levels, padding texts shorter than a window with an invalid UTF-8 byte."""
        pad_byte, separator = (
            pa.scalar(value, pa.large_binary()) for value in (b"\xff", b"")
        )
        pad_lengths = np.maximum(WINDOW_BYTES - pc.binary_length(texts).to_numpy(), 0)
        texts_and_padding = texts.cast(pa.large_binary()), pc.binary_repeat(
            pad_byte, pad_lengths
        )
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(*texts_and_padding, separator)
        )
        levels = np.empty(len(data), np.int16)
        for start in range(0, len(data) - WINDOW_BYTES + 1, BLOCK):
            block = _rolling_entropy_levels(
                data[start : start + BLOCK + WINDOW_BYTES - 1]
            )
            levels[start : start + len(block)] = block
        levels[offsets[1:, None] - np.arange(1, WINDOW_BYTES)] = NUM_LEVELS
        return cls(data, offsets, levels)

    def features(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each selected window, given each level's rank.

        Each span of WINDOW_BYTES consecutive positions votes for its leftmost lowest-ranked
        window, and windows with at least MIN_VOTES votes are selected. No span covers windows
        from two texts, and every text gets at least one feature.
        """
        ranks = np.append(ranks, NUM_LEVELS).astype(np.int32) << _POSITION_BITS
        levels = np.pad(self.levels, (WINDOW_BYTES - 1, 0), constant_values=NUM_LEVELS)
        selected_positions = []
        for start in range(0, len(levels), BLOCK):
            block = levels[start : start + BLOCK + WINDOW_BYTES + MIN_VOTES - 2]
            selected_keys = _select_popular_keys(
                ranks.take(block) | np.arange(len(block), dtype=np.int32)
            )
            positions = (
                selected_keys[selected_keys < ranks[-1]].astype(np.int64)
                & (1 << _POSITION_BITS) - 1
            )
            selected_positions.append(positions + start - (WINDOW_BYTES - 1))
        positions = np.concatenate(selected_positions)
        positions = positions[run_starts(positions)]
        hashes = np.zeros(len(positions), np.uint64)
        for words in (
            sliding_window_view(self.data, WINDOW_BYTES)[positions].view("<u8").T
        ):
            hashes = mix64(hashes ^ words)
        return np.searchsorted(self.offsets, positions, "right") - 1, hashes


def _rolling_entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute levels incrementally from the in-window counts of the outgoing and incoming bytes."""
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_equal
        matches_behind[distance:] += is_equal
    deltas = np.empty(len(data) - WINDOW_BYTES + 1, np.int16)
    deltas[0] = _LEVEL_BY_COUNT[np.bincount(data[:WINDOW_BYTES])].sum()
    deltas[1:] = _LEVEL_DELTA_BY_COUNT.take(
        matches_behind[WINDOW_BYTES:]
    ) - _LEVEL_DELTA_BY_COUNT.take(matches_ahead[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int16)


def _select_popular_keys(keys: np.ndarray) -> np.ndarray:
    """Return keys that are the minimum of at least MIN_VOTES sliding spans of WINDOW_BYTES keys."""
    for exponent in range(WINDOW_BYTES.bit_length() - 1):
        keys = np.minimum(keys[: -(1 << exponent)], keys[1 << exponent :])
    starts = run_starts(keys)
    return keys[starts[np.diff(starts, append=len(keys)) >= MIN_VOTES]]
