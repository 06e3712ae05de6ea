"""Substring deduplication: remove passages that already occur in an earlier document.

A count-min sketch of all word windows filters out those that occur only once, which is most of them. Only the rest
are grouped exactly, by 128-bit fingerprint. The sketch never underestimates, so no duplicates are missed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from passerby.llm import count_min
from passerby.llm.arrays import (
    lengths_to_offsets,
    range_coverage_mask,
    factorize_keys,
    concat_ranges,
    min_by_group,
    to_binary,
)
from passerby.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    pack_messages,
    hash_to_shard,
    unpack_messages,
)
from passerby.llm.texts import Words, slice_by_bytes

# ``window`` is an index into the block's distinct windows.
_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("window", "<u4"), ("first_doc", "<i8")]
)
_DUPLICATE_DTYPE = np.dtype([("window", "<u4"), ("first_doc", "<i8")])


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on the original
    input, before any removal. Every row is returned with its other columns, its ``text`` without the removed
    words and their trailing whitespace, ``n_words`` (before removal) and ``n_removed``.

    Texts that are null, empty or shorter than a window are unchanged. Rows with the same ``doc_id`` are not
    deduplicated against each other, and null ids sort last. Long texts are not truncated.
    Existing ``n_words`` and ``n_removed`` columns are overwritten. Empty input produces empty output.
    """
    blocks = BlockedCorpus(docs, block_bytes)
    n_shards = blocks.shards

    def count_windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows.of(block, window)
        return windows.high, np.bincount(windows.numbers)

    def emit_candidates(block: Block, estimates: pa.Table) -> pa.Table:
        windows = _Windows.of(block, window)
        candidate_ids = np.flatnonzero(count_min.unpack_log2_counts(estimates))
        fields = [
            windows.high[candidate_ids],
            windows.low[candidate_ids],
            candidate_ids,
            windows.first_docs[candidate_ids],
        ]
        return pack_messages(
            block.number,
            hash_to_shard(fields[0], n_shards),
            np.rec.fromarrays(fields, dtype=_CANDIDATE_DTYPE),
        )

    candidates = blocks.receive(
        count_min.estimate_counts(blocks, count_windows),
        emit_candidates,
        MESSAGE_SCHEMA,
    )
    duplicates = candidates.groupBy("receiver").applyInArrow(
        _find_earlier_occurrences, MESSAGE_SCHEMA
    )
    return blocks.rewrite(
        duplicates,
        lambda block, replies: _deduplicate_block(block, replies, window),
        "n_words BIGINT, n_removed BIGINT",
    )


class _Windows(NamedTuple):
    """A block's distinct windows, the smallest document id for each, and the window id of every occurrence."""

    high: np.ndarray
    low: np.ndarray
    first_docs: np.ndarray
    numbers: np.ndarray
    word_counts: np.ndarray
    window_counts: np.ndarray

    @classmethod
    def of(cls, block: Block, window_size: int) -> "_Windows":
        def compute_fingerprints(words: Words) -> tuple[np.ndarray, ...]:
            starts = words.window_starts(window_size)
            return (
                words.window_hashes(starts, window_size),
                words.window_hashes(starts, window_size, seed=1),
                words.counts,
            )

        parts = (
            compute_fingerprints(Words(block.texts[rows]))
            for rows in slice_by_bytes(block.texts)
        )
        high, low, word_counts = map(np.concatenate, zip(*parts))
        window_counts = np.maximum(word_counts - window_size + 1, 0)
        unique_indices, window_ids = factorize_keys(high, low)
        first_docs = min_by_group(
            window_ids, np.repeat(block.ranks, window_counts), len(unique_indices)
        )
        return cls(
            high[unique_indices],
            low[unique_indices],
            first_docs,
            window_ids,
            word_counts,
            window_counts,
        )


def _find_earlier_occurrences(shard: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
    """Reply to each block with its windows that also occur in another block under a smaller document id."""
    candidates, senders = unpack_messages(messages, _CANDIDATE_DTYPE)
    unique_indices, group_ids = factorize_keys(
        candidates["high"].copy(), candidates["low"].copy()
    )
    first_docs = min_by_group(group_ids, candidates["first_doc"], len(unique_indices))[
        group_ids
    ]
    is_duplicate = first_docs < candidates["first_doc"]
    replies = np.rec.fromarrays(
        [candidates["window"][is_duplicate], first_docs[is_duplicate]],
        dtype=_DUPLICATE_DTYPE,
    )
    return pack_messages(shard[0].as_py(), senders[is_duplicate], replies)


def _deduplicate_block(block: Block, replies: pa.Table, window_size: int) -> pa.Table:
    windows = _Windows.of(block, window_size)
    duplicates, _ = unpack_messages(replies, _DUPLICATE_DTYPE)
    windows.first_docs[duplicates["window"]] = duplicates["first_doc"]
    is_duplicate = windows.first_docs[windows.numbers] < np.repeat(
        block.ranks, windows.window_counts
    )
    offsets = lengths_to_offsets(windows.word_counts)
    starts = concat_ranges(offsets[:-1], windows.window_counts)[is_duplicate]
    is_removed = range_coverage_mask(starts, starts + window_size, offsets[-1])
    texts = [
        _remove_words(
            block.texts[rows], is_removed[offsets[rows.start] : offsets[rows.stop]]
        )
        for rows in slice_by_bytes(block.texts)
    ]
    n_removed = np.diff(lengths_to_offsets(is_removed)[offsets])
    return pa.table(
        {
            "text": pa.concat_arrays(texts),
            "n_words": windows.word_counts,
            "n_removed": n_removed,
        }
    )


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    words = Words(texts)
    text_ends = np.repeat(words.origins[1:] - 1, words.counts)
    lengths = (
        np.minimum(np.append(words.starts[1:], len(words.data)), text_ends)
        - words.starts
    )
    drop_indices = np.concatenate(
        [
            concat_ranges(words.starts[is_removed], lengths[is_removed]),
            words.origins - 1,
        ]
    )
    output_lengths = (
        np.diff(words.origins)
        - 1
        - np.diff(lengths_to_offsets(lengths * is_removed)[words.bounds])
    )
    output_texts = to_binary(
        np.delete(np.frombuffer(words.data, np.uint8), drop_indices),
        lengths_to_offsets(output_lengths),
    )
    return pc.if_else(texts.is_valid(), output_texts.view(pa.string()), None)
