"""A Bloom filter of bounded size over 64-bit hashes, built by Spark and probed in numpy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 128
# 32 MB cap. Beyond it, extra keys raise the false positive rate but never cause false negatives.
MAX_BITS = 2**28
# Each hash is split into two 32-bit halves, and each half selects one bit.
PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> Self:
        """Build a filter from a bigint column of well-mixed hashes, collecting only the bitmap."""
        num_bits = min(64 << (df.count() * BITS_PER_KEY // 64).bit_length(), MAX_BITS)
        probes = [
            F.shiftrightunsigned(hash_col, n).bitwiseAND(num_bits - 1)
            for n in PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words.view(np.uint64))

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, with no false negatives."""
        indices = np.arange(len(hashes))
        for shift in PROBE_SHIFTS:
            bits = hashes >> shift & (64 * len(self.words) - 1)
            is_set = (
                self.words.take((bits >> 6).view(np.int64)) >> (bits & 63) & 1
            ).astype(bool)
            indices, hashes = indices[is_set], hashes[is_set]
        return indices
