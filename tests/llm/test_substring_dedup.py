"""Tests for substring deduplication, which removes repeated passages."""

import pytest

from passerby.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import without_repeated_passages, split_words
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    edge_case_texts,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("window", [2, 13])
def test_dedup_with_small_blocks_matches_brute_force_on_edge_cases(spark, window):
    docs_df = with_clashing_columns(
        create_texts_df(spark, edge_case_texts()), "n_words", "N_REMOVED"
    )
    rows = remove_repeated_passages(docs_df, window, block_bytes=4000).collect()
    assert_passthrough_columns_preserved(rows)
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed) for row in rows
    ]
    assert_same_rows(actual, without_repeated_passages(edge_case_texts(), window))


def test_preserves_whitespace_and_matches_windows_against_original_text(spark):
    docs = [
        (1, "a b c a b c"),
        (2, " x\ta b\nc  d\n\ne "),
        (3, "b c d"),
        (4, "x d e"),
        (5, None),
        (6, ""),
    ]
    expected = ["a b c a b c", " x\td\n\ne ", "", "x d e", None, ""]
    rows = remove_repeated_passages(create_texts_df(spark, docs), window=3).collect()
    assert [row.text for row in sorted(rows)] == expected
