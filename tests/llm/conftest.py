"""Fixtures for corpus data directories."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge cases: nulls in every column, empty and long texts, duplicates and name conflicts."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=corpora.EDGE_CASE_DOCUMENTS,
        benchmark=corpora.EDGE_CASE_BENCHMARK_ITEMS,
        conversations=corpora.EDGE_CASE_MESSAGES,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"))
