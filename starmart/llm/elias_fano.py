"""Elias-Fano encoding of non-decreasing integers, with random access by index.

For *n* values up to *u*, the low ``log2(u / n)`` bits are stored verbatim. The high parts go into
a bit vector in which the *i*-th value sets bit ``high + i``. This takes at most
``2 + log2(u / n)`` bits per value, about half a bit above the minimum. The *i*-th value is
decoded with a *select* query for the *i*-th set bit, starting from the preceding sampled position.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

WORD = np.dtype("<u8")
# Set-bit positions are sampled at this interval, which costs a quarter of a bit per value.
SELECT_SAMPLE_INTERVAL = 256
# Fields: value count, low bits per value, and word counts of the low and high parts.
HEADER = struct.Struct("<QBQQ")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of unsigned 64-bit values. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)
        bits = np.unpackbits(
            values.astype(WORD).view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        high_bitmap = np.zeros(positions.max(initial=0) + 1, np.uint8)
        high_bitmap[positions] = 1
        samples = positions[::SELECT_SAMPLE_INTERVAL].astype(WORD)
        return cls(
            len(values),
            low_bits,
            _pack_bits(bits[:, :low_bits]),
            _pack_bits(high_bitmap),
            samples,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        count, low_bits, low_words, high_words = HEADER.unpack_from(data)
        words = np.frombuffer(data[HEADER.size :], WORD)
        return cls(
            count, low_bits, *np.split(words, [low_words, low_words + high_words])
        )

    def to_bytes(self) -> bytes:
        header = HEADER.pack(self.count, self.low_bits, len(self.lows), len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are {self.count} values")
        high = (self._select(indices) - indices).astype(np.uint64)
        word_index, shift = np.divmod(indices.astype(np.uint64) * self.low_bits, 64)
        unmasked_low = self.lows[word_index] >> shift | self.lows[
            word_index + 1
        ] << 1 << (63 - shift)
        return high << self.low_bits | unmasked_low & np.uint64(2**self.low_bits - 1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Find the set-bit position for each rank by skipping whole words, then scanning one."""
        sample_index, remaining = np.divmod(ranks, SELECT_SAMPLE_INTERVAL)
        word_index, shift = np.divmod(self.samples[sample_index], 64)
        word = self.highs[word_index] >> shift << shift
        while (skip_mask := (popcount := np.bitwise_count(word)) <= remaining).any():
            remaining[skip_mask] -= popcount[skip_mask]
            word_index[skip_mask] += 1
            word[skip_mask] = self.highs[word_index[skip_mask]]
        bits = np.unpackbits(word.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_offset = (bits.cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]).sum(
            axis=1
        )
        return word_index.astype(np.int64) * 64 + bit_offset


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words, adding a padding word for reads that cross the last word boundary."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return np.frombuffer(packed.ljust((len(packed) // 8 + 2) * 8, b"\0"), WORD)
