"""Bit-sliced Hamming distance search on 64-bit fingerprints, 64 comparisons per machine word."""

from collections.abc import Iterator

import numpy as np

from stockflow.llm.arrays import expand_runs, slices_by_weight

LANES = 64
BLOCKS_PER_BATCH = 1 << 15
_ALL_LANES = np.uint64(2**64 - 1)

# Candidates share a contiguous range of bits, so visit the planes in strided order across the word.
_PLANE_PAIRS = np.arange(64).reshape(8, 8).T.reshape(-1, 2).tolist()


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch_slice in slices_by_weight(block_counts, BLOCKS_PER_BATCH):
        rows, block_offsets = expand_runs(block_counts[batch_slice])
        rows += batch_slice.start
        blocks = starts[rows] // LANES + block_offsets
        block_starts = blocks * LANES
        lane_masks = _lane_mask_from(starts[rows] - block_starts) & ~_lane_mask_from(
            ends[rows] - block_starts
        )
        matched, lane_masks = _within_radius(
            fingerprints[rows], planes, blocks, lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lane_masks))
        yield rows[matched[hit]], blocks[matched[hit]] * LANES + lane


def _within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes; return matching query indices and masks.

    Each lane's distance counter is bit-sliced, with one word per counter bit. It is biased to
    overflow when the distance exceeds the radius, which deactivates the lane. Blocks with no
    active lanes are pruned.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL_LANES * (bias >> i & 1))
        for i in range(counter_bits)
    ]
    query_indices = np.arange(len(lane_masks))
    for plane_pair in _PLANE_PAIRS:
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES
            for bit in plane_pair
        )
        # A carry-save adder adds two planes at once, so only its carry has to propagate.
        half_sum = diff_a ^ diff_b
        counter[0], carry = (
            counter[0] ^ half_sum,
            diff_a & diff_b | counter[0] & half_sum,
        )
        for i in range(1, counter_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            state = (
                values[active]
                for values in (query_indices, queries, blocks, lane_masks, *counter)
            )
            query_indices, queries, blocks, lane_masks, *counter = state
    return query_indices, lane_masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that row ``b`` holds bit ``b`` of each, packed 64 per word."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        _ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64),
        0,
    )
