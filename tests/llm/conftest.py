"""Fixtures for the corpus table directories."""

import pytest

from tests.llm.corpora import (
    edge_case_benchmark,
    edge_case_documents,
    edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        data_dir,
        documents=edge_case_documents(),
        pages=edge_case_pages(),
        benchmark=edge_case_benchmark(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
