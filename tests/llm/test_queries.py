"""Tests for the report queries: parity with reference SQL, edge cases and empty tables."""

import pytest

from passerby.llm import queries
from passerby.llm.definitions import definition
from tests.llm.corpora import run_corpus_sql, edge_case_documents, edge_case_pages
from tests.support import assert_same_rows, side_by_side

SQL_DEFINED_QUERIES = [
    "similar_documents",
    "repeated_passages",
    "repeated_lines",
    "benchmark_overlap",
]
PAGE_QUERIES = ["main_texts", "url_verdicts"]
DOCUMENT_QUERIES = ["secret_spans", "document_languages", "document_quality"]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with side_by_side(
        request, lambda plan: getattr(queries, plan)(spark, sample_dir).collect()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_corpus):
    with side_by_side(
        request, lambda plan: getattr(queries, plan)(spark, odd_corpus).collect()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_corpus):
    with side_by_side(
        request, lambda plan: getattr(queries, plan)(spark, empty_corpus).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("plan", SQL_DEFINED_QUERIES)
def test_report_matches_reference_sql(on_sample, sample_dir, plan):
    assert_same_rows(
        on_sample[plan].result(), run_corpus_sql(sample_dir, definition(plan))
    )


@pytest.mark.parametrize("plan", SQL_DEFINED_QUERIES)
def test_report_matches_reference_sql_on_edge_cases(on_odd_rows, odd_corpus, plan):
    assert_same_rows(
        on_odd_rows[plan].result(), run_corpus_sql(odd_corpus, definition(plan))
    )


@pytest.mark.parametrize("plan", PAGE_QUERIES + DOCUMENT_QUERIES)
def test_report_has_one_row_per_input_row_on_edge_cases(on_odd_rows, plan):
    expected = edge_case_pages() if plan in PAGE_QUERIES else edge_case_documents()
    assert_same_rows(
        [row[:1] for row in on_odd_rows[plan].result()], [row[:1] for row in expected]
    )


@pytest.mark.parametrize(
    "plan", SQL_DEFINED_QUERIES + PAGE_QUERIES + DOCUMENT_QUERIES + ["packed_pieces"]
)
def test_report_is_empty_for_empty_tables(on_no_rows, plan):
    assert on_no_rows[plan].result() == []
