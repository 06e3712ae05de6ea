"""Extract and hash words and word windows directly from the UTF-8 bytes of a text column."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from passerby.llm.arrays import run_start_mask, from_binary, mix64, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
# Process texts in slices of this size so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Words longer than this many bytes are rare and are hashed individually.
_LONG_WORD = 32
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Base of the rolling hash; any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of whole texts, each exceeding ``target_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


class Words:
    """Word offsets for an array of texts. A word is a run of bytes not in ``separators``; null texts have none.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at ``data[origins[t]]`` and contains
    ``counts[t]`` words, with indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        contents, offsets = from_binary(texts, np.uint8)
        # Surround each text with separators, and pad the end so an 8-byte read from any word stays in bounds.
        self.data = (
            np.insert(contents, offsets, separators[0]).tobytes() + separators[:1] * 8
        )
        self.origins = offsets + np.arange(1, len(offsets) + 1)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        boundaries = np.flatnonzero(
            run_start_mask(np.frombuffer(self.data.translate(is_word_byte), bool))
        )
        self.starts = boundaries[1::2].copy()
        self.ends = boundaries[2::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first word index of each ``size``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(
        self, starts: np.ndarray, size: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word window at each start. Different seeds give independent hashes."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            mix64(self._hashes + np.uint64(seed)) * _powers(_HASH_BASE, n_words),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[starts + size] - prefix_sums[starts])
            * _powers(pow(_HASH_BASE, -1, 1 << 64), n_words)[starts]
        )

    def phrase(self, start: int, size: int) -> bytes:
        """Return ``size`` consecutive words from index ``start``, joined by spaces."""
        spans = zip(
            self.starts[start : start + size].tolist(),
            self.ends[start : start + size].tolist(),
        )
        return b" ".join([self.data[begin:end] for begin, end in spans])

    @cached_property
    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.phrase(word_index, 1))
            for word_index in pending
        ]
        return hashes + lengths.astype(np.uint64) * np.uint64(_HASH_BASE)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
