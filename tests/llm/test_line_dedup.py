"""Tests for line deduplication and its underlying perfect hash function."""

import numpy as np
import pytest

from passerby.llm.blocks import BlockedCorpus
from passerby.llm.line_dedup import (
    drop_indexed_lines,
    build_line_index,
    remove_repeated_lines,
)
from passerby.llm.perfect_hash import PerfectHash
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    edge_case_texts,
    generate_prose,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("keys", [0, 1, 2, 100, 50_000])
def test_perfect_hash_is_minimal_and_compact(keys):
    high, low = np.random.default_rng(keys).integers(0, 2**64, (2, keys), np.uint64)
    high[: keys // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(keys))
    assert 8 * len(perfect_hash.bits) <= 3.5 * keys + 128


@pytest.mark.parametrize("min_docs", [2, 4])
def test_many_small_shards_match_brute_force_on_edge_cases(spark, min_docs):
    docs_df = with_clashing_columns(
        create_texts_df(spark, edge_case_texts()), "n_lines", "n_dropped"
    )
    rows = remove_repeated_lines(docs_df, min_docs=min_docs, block_bytes=4000).collect()
    assert_passthrough_columns_preserved(rows)
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert_same_rows(actual, without_repeated_lines(edge_case_texts(), min_docs))


def test_drops_only_indexed_lines_from_new_documents(spark):
    indexed_text = generate_prose(1, 3000)
    new_text = generate_prose(2, 3000, syllables="ba de fi go hu jy")
    index = build_line_index(
        BlockedCorpus(
            create_texts_df(spark, [(1, f"a known first line\n{indexed_text}")])
        )
    )
    new_corpus = BlockedCorpus(
        create_texts_df(spark, [(2, f"{new_text}\nA known first line")])
    )
    assert drop_indexed_lines(new_corpus, index, min_docs=1).first().text == new_text


def test_corpus_with_only_short_lines_is_unchanged(spark):
    docs = [(1, "short"), (2, "short"), (3, None)]
    assert_same_rows(
        remove_repeated_lines(create_texts_df(spark, docs)),
        [(*row, 1, 0) for row in docs],
    )
