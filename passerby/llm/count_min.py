"""A corpus-wide count-min sketch (Cormode and Muthukrishnan, 2005), sharded to scale with the corpus.

A block updates few of a shard's counters, so its sketch is sent in sparse form: a 32-bit hash code, which selects
one counter per sketch row, and an increment, rounded up to a power of two so that it fits in a byte. Each shard
merges these updates into dense counters and returns the estimates to each block. No task holds more than one
shard, and nothing is broadcast.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passerby.llm.arrays import mix64
from passerby.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    pack_messages,
    hash_to_shard,
    unpack_messages,
)

# With these settings, about 1% of the keys that occur once are falsely reported as repeated.
DEPTH = 3
COUNTERS_PER_KEY = 4

_UPDATE_DTYPE = np.dtype([("code", "<u4"), ("exponent", "u1")])


def estimate_counts(
    corpus: BlockedCorpus, count_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return corpus-wide count estimates for each block's keys, as messages to decode with ``unpack_log2_counts``.

    ``count_keys`` must return a block's distinct 64-bit keys in ascending order, and their counts in that block.
    """
    num_shards = corpus.shards

    def build_sketch(block: Block) -> pa.Table:
        keys, counts = count_keys(block)
        _, exponents = np.frexp(counts - 1)
        updates = np.rec.fromarrays(
            [keys.astype(np.uint32), exponents], dtype=_UPDATE_DTYPE
        )
        return pack_messages(block.number, hash_to_shard(keys, num_shards), updates)

    return (
        corpus.send(build_sketch)
        .groupBy("receiver")
        .applyInArrow(_merge_and_estimate, MESSAGE_SCHEMA)
    )


def unpack_log2_counts(messages: pa.Table) -> np.ndarray:
    """Return ``floor(log2(estimated count))`` for each of a block's keys.

    The sketch never underestimates, so 0 guarantees that the key occurs exactly once in the corpus.
    """
    return unpack_messages(messages, np.uint8)[0]


def _merge_and_estimate(shard: tuple[pa.Scalar], sketches: pa.Table) -> pa.Table:
    updates, senders = unpack_messages(sketches, _UPDATE_DTYPE)
    codes = updates["code"].astype(np.uint64)
    counts = 1 << updates["exponent"].astype(np.int64)
    width = COUNTERS_PER_KEY * len(updates)
    estimates = np.full(len(updates), np.iinfo(np.int64).max)
    for row in range(DEPTH):
        buckets = hash_to_shard(mix64(codes + np.uint64(row << 32)), width)
        counters = np.zeros(width, np.int64)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return pack_messages(shard[0].as_py(), senders, np.log2(estimates).astype(np.uint8))
