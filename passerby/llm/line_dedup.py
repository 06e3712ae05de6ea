"""Cross-document line deduplication, for boilerplate such as menus, notices and licences.

The index has one row per shard of the corpus's distinct line hashes: a minimal perfect hash function and the
arrays it indexes, totalling 16.4 bytes per line. Documents probe these arrays one block at a time. Lines are
never shuffled or joined, and the index is neither collected nor broadcast.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from passerby.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    factorize_keys,
    from_binary,
    lengths_to_run_ids,
    min_by_group,
)
from passerby.llm.blocks import (
    BLOCK_BYTES,
    MAX_DOC_ID,
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    pack_messages,
    hash_to_shard,
    unpack_messages,
)
from passerby.llm.perfect_hash import PerfectHash
from passerby.storage import materialize

_KEY_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_DOC_STATS_DTYPE = np.dtype([("count", "<u4"), ("first_doc", "<i8")])
_COUNTED_KEY_DTYPE = np.dtype(_KEY_DTYPE.descr + _DOC_STATS_DTYPE.descr)
_SHARD_SCHEMA = "shard BIGINT, level_sizes ARRAY<BIGINT>, bits BINARY, fingerprints BINARY, holders BINARY"


class LineIndex(NamedTuple):
    """Document frequency and smallest document id for each line of at least ``min_length`` code points."""

    table: DataFrame
    shards: int
    min_length: int


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_docs: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines found in ``min_docs`` or more documents, keeping them only under the smallest ``doc_id``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter
    than ``min_length`` code points after normalization are always kept. Every row is returned with its other
    columns, the deduplicated ``text``, ``n_lines`` (the original count) and ``n_dropped``.

    A null or empty text counts as one empty line and is left unchanged. Duplicates within the first document are
    kept. Rows sharing a ``doc_id`` count as separate documents but are not deduplicated against each other, and
    null ids sort last. Long texts are not truncated. Existing ``n_lines`` and ``n_dropped`` columns are
    overwritten. Empty input gives empty output.
    """
    corpus = BlockedCorpus(docs, block_bytes)
    return drop_indexed_lines(corpus, build_line_index(corpus, min_length), min_docs)


def build_line_index(corpus: BlockedCorpus, min_length: int = 10) -> LineIndex:
    """Build the line index for a corpus and materialize it to shared storage."""
    n_shards = corpus.shards

    def count_lines(block: Block) -> pa.Table:
        lines = _BlockLines(block, min_length)
        line_doc_pairs = np.sort(lines.numbers * len(block.texts) + lines.docs)
        doc_counts = np.bincount(
            line_doc_pairs[run_start_mask(line_doc_pairs)] // len(block.texts)
        )
        first_docs = min_by_group(
            lines.numbers, block.ranks[lines.docs], len(lines.keys)
        )
        fields = [lines.keys["high"], lines.keys["low"], doc_counts, first_docs]
        return pack_messages(
            block.number,
            hash_to_shard(fields[0], n_shards),
            np.rec.fromarrays(fields, dtype=_COUNTED_KEY_DTYPE),
        )

    table = (
        corpus.send(count_lines)
        .groupBy("receiver")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(materialize(table, "line-index"), n_shards, min_length)


def drop_indexed_lines(
    corpus: BlockedCorpus, index: LineIndex, min_docs: int = 2
) -> DataFrame:
    """Drop lines that ``index`` records in at least ``min_docs`` documents, including one with a smaller id.

    The corpus need not be the indexed one: fingerprints reject unindexed lines with a false positive rate of 2^-32.
    """
    n_shards = index.shards
    min_length = index.min_length

    def build_requests(block: Block) -> pa.Table:
        keys = _BlockLines(block, min_length).keys
        return pack_messages(block.number, hash_to_shard(keys["high"], n_shards), keys)

    def drop_lines(block: Block, replies: pa.Table) -> pa.Table:
        lines = _BlockLines(block, min_length)
        doc_stats = unpack_messages(replies, _DOC_STATS_DTYPE)[0][lines.numbers]
        keep_mask = np.ones(len(lines.all), bool)
        keep_mask[lines.keyed] = (doc_stats["count"] < min_docs) | (
            doc_stats["first_doc"] >= block.ranks[lines.docs]
        )
        offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(lines.counts)]
        remaining = pa.LargeListArray.from_arrays(
            offsets, lines.all.filter(keep_mask), mask=block.texts.is_null()
        )
        n_dropped = lines.counts - np.diff(offsets)
        return pa.table(
            {
                "text": pc.binary_join(remaining, "\n"),
                "n_lines": lines.counts,
                "n_dropped": n_dropped,
            }
        )

    probes = (
        corpus.send(build_requests)
        .groupBy("receiver")
        .cogroup(index.table.groupBy("shard"))
    )
    return corpus.rewrite(
        probes.applyInArrow(_probe_shard, MESSAGE_SCHEMA),
        drop_lines,
        "n_lines BIGINT, n_dropped BIGINT",
    )


class _BlockLines:
    """The lines of a block and their hashes.

    ``keyed`` holds the indices of the lines that meet ``min_length``. For each of these, ``docs`` gives its
    document's index in the block and ``keys[numbers]`` gives its hash.
    """

    def __init__(self, block: Block, min_length: int):
        doc_lines = pc.split_pattern(block.texts.fill_null(""), "\n")
        self.all = doc_lines.flatten()
        self.counts = doc_lines.value_lengths().to_numpy().astype(np.int64)
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self.all))
        self.keyed = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
        self.docs = lengths_to_run_ids(self.counts)[self.keyed]
        digests = map(
            xxhash.xxh3_128_digest,
            normalized.take(self.keyed).cast(pa.binary()).to_pylist(),
        )
        hashes = np.frombuffer(b"".join(digests), _KEY_DTYPE)
        unique_idx, self.numbers = factorize_keys(hashes["high"], hashes["low"])
        self.keys = hashes[unique_idx]


def _build_shard(shard: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
    records, _ = unpack_messages(messages, _COUNTED_KEY_DTYPE)
    unique_idx, key_ids = factorize_keys(records["high"], records["low"])
    keys = records[unique_idx]
    perfect_hash = PerfectHash.build(keys["high"], keys["low"])
    slot_order = np.argsort(perfect_hash.slots(keys["high"], keys["low"]))
    doc_counts = np.minimum(
        np.bincount(key_ids, records["count"]), np.iinfo(np.uint32).max
    )
    doc_stats = np.rec.fromarrays(
        [doc_counts, min_by_group(key_ids, records["first_doc"], len(keys))],
        dtype=_DOC_STATS_DTYPE,
    )
    return pa.table(
        {
            "shard": [shard[0].as_py()],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits.tobytes()],
            "fingerprints": [_compute_fingerprints(keys)[slot_order].tobytes()],
            "holders": [doc_stats[slot_order].tobytes()],
        }
    )


def _probe_shard(
    shard: tuple[pa.Scalar], messages: pa.Table, arrays: pa.Table
) -> pa.Table:
    """Look up each key's document frequency and smallest document id, preserving request order."""
    keys, senders = unpack_messages(messages, _KEY_DTYPE)
    replies = np.full(len(keys), np.array((0, MAX_DOC_ID), _DOC_STATS_DTYPE))
    if len(arrays):
        perfect_hash = PerfectHash(
            arrays["level_sizes"][0].as_py(), from_binary(arrays["bits"], np.uint8)[0]
        )
        slots = perfect_hash.slots(keys["high"], keys["low"])
        found = (slots >= 0) & (
            from_binary(arrays["fingerprints"], "<u4")[0][slots]
            == _compute_fingerprints(keys)
        )
        replies[found] = from_binary(arrays["holders"], _DOC_STATS_DTYPE)[0][
            slots[found]
        ]
    return pack_messages(shard[0].as_py(), senders, replies)


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys["low"].astype("<u4")
