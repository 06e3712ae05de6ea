"""Build compact per-document shingle sets for similarity joins."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from passerby.llm import count_min
from passerby.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    lengths_to_run_ids,
    to_binary,
)
from passerby.llm.blocks import Block, BlockedCorpus
from passerby.llm.texts import Words, slice_by_bytes

_SHINGLE_SET_SCHEMA = (
    "block BIGINT, row BIGINT, doc_id BIGINT, size BIGINT, anchor BIGINT, shared BINARY"
)
# Sort key layout, from high to low bits: document index within the block, log2 frequency, shingle id.
_NUMBER_BITS, _MAGNITUDE_BITS = 32, 6
_DOC_SHIFT = _NUMBER_BITS + _MAGNITUDE_BITS
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1


def build_shingle_sets(
    blocks: BlockedCorpus, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return one row per document, with the ``size`` of its set of ``shingle_size``-word shingles.

    ``shared`` packs the 64-bit hashes of shingles that may also occur in other documents, rarest first, in a
    consistent corpus-wide order. ``anchor`` is the minimum hash among shingles at the set's median frequency.
    Near-duplicates usually have the same anchor, since neither their edits nor boilerplate determine it.
    The anchor is null if less than ``threshold_pct`` percent of the set is shared, which rules out any match.
    """

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, shingle_ids = _hash_shingles(block, shingle_size)
        return hashes, np.bincount(shingle_ids)

    def build_block_sets(block: Block, estimates: pa.Table) -> pa.Table:
        hashes, doc_indices, shingle_ids = _hash_shingles(block, shingle_size)
        log2_counts = count_min.unpack_log2_counts(estimates)[shingle_ids].astype(
            np.int64
        )
        sizes = np.bincount(doc_indices, minlength=len(block.texts))
        n_shared = np.bincount(doc_indices[log2_counts > 0], minlength=len(sizes))
        is_candidate = (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)
        keep_mask = is_candidate[doc_indices] & (log2_counts > 0)
        keys = np.sort(
            doc_indices[keep_mask] << _DOC_SHIFT
            | log2_counts[keep_mask] << _NUMBER_BITS
            | shingle_ids[keep_mask]
        )
        shared_hashes = hashes[keys & _NUMBER_MASK].view(np.int64)
        offsets = lengths_to_offsets(n_shared * is_candidate)
        median_keys = keys[((offsets[:-1] + offsets[1:]) // 2)[is_candidate]]
        anchors = np.zeros(len(sizes), np.int64)
        anchors[is_candidate] = shared_hashes[
            np.searchsorted(keys, median_keys & ~_NUMBER_MASK)
        ]
        return pa.table(
            {name: block.table[name] for name in ("block", "row", "doc_id")}
            | {
                "size": sizes,
                "anchor": pa.array(anchors, mask=~is_candidate),
                "shared": to_binary(shared_hashes, offsets),
            }
        )

    return blocks.receive(
        count_min.estimate_counts(blocks, count_shingles),
        build_block_sets,
        _SHINGLE_SET_SCHEMA,
    )


def _hash_shingles(
    block: Block, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes, plus the document index and shingle id of each distinct pair."""

    def hash_slice(words: Words) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
        return (
            words.window_hashes(concat_ranges(words.bounds[:-1], counts), lengths),
            counts,
        )

    parts = (
        hash_slice(Words(pc.ascii_lower(block.texts[rows])))
        for rows in slice_by_bytes(block.texts)
    )
    hashes, counts = map(np.concatenate, zip(*parts))
    hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    pair_keys = np.sort(lengths_to_run_ids(counts) << _NUMBER_BITS | shingle_ids)
    pair_keys = pair_keys[run_start_mask(pair_keys)]
    return hashes, pair_keys >> _NUMBER_BITS, pair_keys & _NUMBER_MASK
