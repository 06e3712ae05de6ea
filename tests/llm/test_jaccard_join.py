"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from passerby.llm import jaccard_join
from passerby.llm.jaccard_join import JaccardJoin
from passerby.llm.token_groups import TokenGroup
from tests.llm.brute_force import components, build_shingles, find_similar_pairs
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    replace_random_words,
    edge_case_texts,
    generate_prose,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_token_group_matches_brute_force():
    rng = random.Random(1)
    sets = [set(rng.sample(range(9000), rng.randint(7000, 9000))) for _ in range(20)]
    queries, group = (
        TokenGroup.of(
            range(10),
            [len(tokens) for tokens in batch],
            [np.array(list(tokens)) for tokens in batch],
        )
        for batch in (sets[:10], sets[10:])
    )
    expected = [(i, j - 10) for i, j in find_similar_pairs(sets, 80) if i < 10 <= j]
    assert (
        0 < len(expected) < 100
        and list(zip(*group.matches(queries, 80)[:2])) == expected
    )


def test_edge_cases_chains_and_exact_thresholds_match_brute_force(spark):
    chain = [(1000 + step, make_numbered_words(10 * step, 94)) for step in range(12)]
    boundary_rows = [
        (2000, make_numbered_words(500, 104)),
        (2001, make_numbered_words(500, 84)),
        (2002, make_numbered_words(521, 83)),
    ]
    rows = edge_case_texts() + chain + boundary_rows
    actual = (
        JaccardJoin(block_bytes=8000)
        .components(with_clashing_columns(create_texts_df(spark, rows), "size"))
        .collect()
    )
    assert_same_rows(actual, components(rows))
    assert {(1011, 90, 1000, 12), (2001, 80, 2000, 2), (2002, 79, 2002, 1)} <= set(
        map(tuple, actual)
    )


def test_small_sets_of_frequent_tokens_in_small_groups_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 10))))
        for doc_id in range(300)
    ]
    components_df = JaccardJoin(words=1, percent=70, group_size=8).components(
        create_texts_df(spark, rows)
    )
    assert_same_rows(components_df, components(rows, size=1, percent=70))


def test_large_near_duplicate_cluster_avoids_pairwise_group_comparisons(
    spark, monkeypatch
):
    def spy_candidate_groups(matrix):
        pairs_df = original_candidate_groups(matrix)
        pair_counts.append(pairs_df.count())
        return pairs_df

    original_candidate_groups = jaccard_join._candidate_groups
    pair_counts = []
    monkeypatch.setattr(jaccard_join, "_candidate_groups", spy_candidate_groups)
    rows = [
        (doc_id, replace_random_words(generate_prose(1, 200), doc_id, 1 + doc_id % 2))
        for doc_id in range(640)
    ]
    components_df = JaccardJoin(group_size=16).components(create_texts_df(spark, rows))
    assert {
        (row.component_id, row.component_size) for row in components_df.collect()
    } == {(0, 640)}
    assert sum(pair_counts) < 640 / 16


def test_pairs_returns_all_edges_between_distinct_sets(spark):
    rows = list(enumerate(text for _, text in edge_case_texts()))
    sets = [build_shingles(text) for _, text in rows]
    edges_df, members_df = JaccardJoin(group_size=4).pairs(create_texts_df(spark, rows))
    representative_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in find_similar_pairs(sets, 80)
        if (representative_ids[i], representative_ids[j]) == (i, j)
    ]
    assert_same_rows(edges_df, expected)
    assert_same_rows(members_df, enumerate(representative_ids))


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 50)
    rows = [
        (None, text),
        (7, text),
        (5, replace_random_words(text, 1, 1)),
        (9, other_text),
        (9, other_text),
        (1, ""),
        (1, ""),
        (2, None),
    ]
    deduplicated_rows = (
        JaccardJoin()
        .deduplicate(with_clashing_columns(create_texts_df(spark, rows)))
        .collect()
    )
    assert_passthrough_columns_preserved(deduplicated_rows)
    assert_same_rows(
        [row[:2] for row in deduplicated_rows], [rows[2], rows[3], *rows[5:]]
    )


def test_threshold_must_be_a_percentage():
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(percent=0)
