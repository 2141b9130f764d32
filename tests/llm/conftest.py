"""Corpus fixtures for the LLM job tests."""

import pytest

from tests.llm.texts import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_texts(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-texts"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def no_texts(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-texts"))
