"""A minimal perfect hash function over 128-bit keys, built as a cascade of bit arrays (Limasset et al., 2017).

At each level, a key that hashes to a position without a collision sets that bit; colliding keys move on to the
next level. A key's slot is the rank of its bit (the number of set bits before it). This uses about 3.3 bits per key.
"""

from typing import NamedTuple

import numpy as np

from passerby.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps the n keys it was built from one-to-one onto slots 0 to n - 1."""

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function from the high and low 64 bits of distinct keys."""
        levels = []
        while len(high):
            size = 8 * (_BITS_PER_KEY * len(high) // 8 + 1)
            positions = _hash_to_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        byte_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            byte, bit = np.divmod(
                level_offset
                + _hash_to_positions(high[pending], low[pending], level, size),
                8,
            )
            is_set = (self.bits[byte] >> bit) & 1 == 1
            rank = byte_ranks[byte] + np.bitwise_count(
                self.bits[byte] & ((1 << bit) - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(size)).astype(
        np.int64
    )
