"""A size-bounded Bloom filter, built in Spark and sent to tasks to prefilter a join's large side."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

BITS_PER_HASH = 256
MAX_BITS = 1 << 28
PROBE_SHIFTS = (0, 36, 12, 24)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MiB.

    Exceeding its capacity increases the false positive rate but never causes false negatives.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a ``hash`` column of uniformly distributed longs."""
        num_bits = min(BITS_PER_HASH << hashes.count().bit_length(), MAX_BITS)
        probes = [
            shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in PROBE_SHIFTS
        ]
        nonzero_words = (
            hashes.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("place"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in PROBE_SHIFTS:
            bit = (hashes[indices] >> shift).view(np.int64) & (64 * len(self.words) - 1)
            indices = indices[(self.words[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices
