"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from passerby.llm import decontamination
from passerby.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from passerby.llm.texts import Words
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    SCHEMAS,
    assert_passthrough_columns_preserved,
    edge_case_benchmark,
    edge_case_texts,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("part_bytes", [1, 1 << 20])
def test_edge_cases_match_brute_force_for_any_benchmark_partitioning(spark, part_bytes):
    docs_df = with_clashing_columns(
        create_texts_df(spark, edge_case_texts()), "n_hit", "spans", "item_ids"
    )
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], edge_case_benchmark())
    rows = find_contamination(docs_df, benchmark_df, part_bytes=part_bytes).collect()
    assert_passthrough_columns_preserved(rows)
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, list(map(tuple, row.spans)))
        for row in rows
    ]
    assert_same_rows(actual, contamination(edge_case_texts(), edge_case_benchmark()))
    assert ["10", "2"] in [row.item_ids for row in rows]


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = create_texts_df(
        spark,
        [
            (1, "Né: What is 2+2? Four."),
            (2, "What is 2+3?"),
            (3, None),
            (4, "what is 2 2"),
        ],
    )
    contamination_df = find_contamination(
        docs_df, create_df(spark, SCHEMAS["benchmark"], [(1, "what is 2 + 2")])
    )
    assert_same_rows(
        drop_contaminated(contamination_df), [(2, "What is 2+3?"), (3, None)]
    )
    cleaned_df = remove_contaminated_spans(contamination_df).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(1, "Né: ? Four."), (2, "What is 2+3?"), (3, None), (4, "")]
    )


def test_empty_benchmark_produces_no_matches(spark):
    contamination_df = find_contamination(
        create_texts_df(spark, [(1, "two words")]),
        create_df(spark, SCHEMAS["benchmark"], []),
    )
    assert_same_rows(contamination_df, [(1, "two words", 2, 0, [], [])])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "window_hashes",
        lambda self, starts, size: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._NgramIndex(["1", "2"], [b"a b", b"c d"], window=2)
    assert list(index.occurrences(Words(pa.array(["b c d a"])))) == [(1, 2, {"2"})]
