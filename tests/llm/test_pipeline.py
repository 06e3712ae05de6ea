"""Per-stage and end-to-end tests for the corpus pipeline."""

from zlib import crc32

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from passerby.llm.queries import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    edge_case_benchmark,
    edge_case_documents,
    edge_case_texts,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, side_by_side


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def kept_by_language() -> list[tuple]:
    training_texts = [
        row[1]
        for row in edge_case_documents()
        if row[1] and row[2] and not is_held_out(row[0])
    ]
    score_bits = brute_force.train_ppm_scorer(training_texts)
    rows_with_letters = [row for row in edge_case_documents() if has_letter(row[1])]
    return [
        row
        for row in rows_with_letters
        if score_bits(row[1]) <= 8 * len(row[1].encode())
    ]


def kept_by_line_dedup() -> list[tuple]:
    dedup_results = zip(
        edge_case_documents(), brute_force.without_repeated_lines(edge_case_texts())
    )
    return [
        (row[0], text, *row[2:4], len(text) if n_dropped else row[4])
        for row, (_, text, _, n_dropped) in dedup_results
        if not n_dropped or text.encode().strip()
    ]


def kept_by_jaccard_join() -> list[tuple]:
    clustered_rows = list(
        zip(edge_case_documents(), brute_force.components(edge_case_texts()))
    )
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id, size) in clustered_rows
        if size > 1 and doc_id == canonical_id
    }
    return [*canonical_rows, *(row for row, (*_, size) in clustered_rows if size == 1)]


def kept_by_decontamination() -> list[tuple]:
    overlaps = brute_force.contamination(edge_case_texts(), edge_case_benchmark())
    return [
        row
        for row, (_, _, n_hit, *_) in zip(edge_case_documents(), overlaps)
        if not n_hit
    ]


EXPECTED = {
    "language_id": kept_by_language,
    "line_dedup": kept_by_line_dedup,
    "jaccard_join": kept_by_jaccard_join,
    "decontamination": kept_by_decontamination,
}


@pytest.fixture(scope="module")
def staged(request, spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    docs_df = with_clashing_columns(docs_df, "score", "n_hit", "n_dropped", "ids")
    with side_by_side(
        request, lambda plan: dict(STAGES)[plan](spark, docs_df, odd_corpus).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("plan", EXPECTED)
def test_stage_keeps_expected_edge_case_rows(staged, plan):
    rows = staged[plan].result()
    assert rows[0].__fields__ == DOCUMENT_COLUMNS
    assert_same_rows(rows, EXPECTED[plan]())


@pytest.mark.parametrize("plan", ["packing"])
def test_packing_stage_includes_every_edge_case_row(staged, plan):
    assert_same_rows(
        [row[:1] for row in staged[plan].result() if row.piece == 0],
        [row[:1] for row in edge_case_texts()],
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_prose(seed, 200).replace("\n", " ") for seed in range(8)]
    contaminated_text = f"{generate_prose(20, 50)} {generate_prose(900, 25)}"
    texts = [
        *clean_texts,
        "1234 5678",
        f"{clean_texts[0]}\nkalo",
        replace_random_words(clean_texts[1], 1, 1),
        contaminated_text,
        f"{clean_texts[2]}\n \n",
    ]
    documents = [
        (doc_id, text, "xx", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, benchmark=edge_case_benchmark()
    )
    token_counts = dict(
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length").collect()
    )
    assert sorted(token_counts) == [*range(8), 9] and token_counts[9] < 5


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
