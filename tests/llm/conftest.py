"""Fixtures for the corpus data directories and the two tokenizer vocabularies."""

import pytest

from stratafit.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from stratafit.llm.vocabulary import Vocabulary
from tests.llm import samples


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd-corpus"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request: pytest.FixtureRequest) -> Vocabulary:
    return Vocabulary.load(request.param)
