"""Tests for corpus blocks, the count-min sketch and their underlying array helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from passerby.llm import count_min
from passerby.llm.arrays import factorize_keys
from passerby.llm.blocks import MESSAGE_SCHEMA, BlockedCorpus
from passerby.llm.texts import Words, slice_by_bytes
from tests.llm.brute_force import word_ngrams, split_words
from tests.llm.corpora import generate_prose, create_texts_df

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a", "é", "\0", " ", "\n", "b" * 7, "c" * 31])).map(
        "".join
    )
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_window_hashes_match_only_for_equal_ngrams(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:])
    hashes = words.window_hashes(words.window_starts(2), 2).tolist()
    ngrams = [ngram for text in texts for ngram in word_ngrams(split_words(text), 2)]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_slices_cover_all_rows_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 20)
        for text in texts[row_slice]
    ] == texts


def test_factorize_distinguishes_partially_equal_keys():
    _, codes = factorize_keys(
        np.array([5, 5, 1, 5], np.uint64), np.array([2, 1, 2, 2], np.uint64)
    )
    assert codes.tolist() == [2, 1, 0, 2]


def test_duplicate_rows_are_split_into_bounded_blocks_without_shuffle(spark):
    blocks = BlockedCorpus(
        create_texts_df(spark, [(1, "x" * 936)] * 200).coalesce(1), block_bytes=10_000
    )
    sizes_df = blocks.receive(
        spark.createDataFrame([], MESSAGE_SCHEMA),
        lambda block, _: pa.table({"rows": [len(block.texts)]}),
        "rows BIGINT",
    )
    assert [row.rows for row in sizes_df.collect()] == [10] * 20
    assert (
        "hashpartitioning(block"
        not in sizes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("passerby_")
    ]


def test_sketch_never_underestimates_and_rarely_overestimates_singletons(spark):
    def count_words(block):
        words = Words(block.texts)
        return np.unique(
            words.window_hashes(words.window_starts(1), 1), return_counts=True
        )

    def attach_estimates(block, messages):
        keys, counts = count_words(block)
        return pa.table(
            [
                keys.view(np.int64),
                counts,
                count_min.unpack_log2_counts(messages).astype(int),
            ],
            ["k", "n", "m"],
        )

    blocks = BlockedCorpus(
        create_texts_df(
            spark, [(seed, generate_prose(seed, 1000)) for seed in range(20)]
        ),
        block_bytes=30_000,
    )
    rows = blocks.receive(
        count_min.estimate_counts(blocks, count_words),
        attach_estimates,
        "k LONG, n LONG, m LONG",
    ).collect()
    totals = Counter()
    for key, n, _ in rows:
        totals[key] += n
    assert blocks.shards > 3 and all(
        2 ** (log2_count + 1) > totals[key] for key, _, log2_count in rows
    )
    assert (
        np.mean([log2_count > 0 for key, _, log2_count in rows if totals[key] == 1])
        < 0.02
    )
