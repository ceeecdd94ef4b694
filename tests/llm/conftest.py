"""Shared fixtures for tokenizer file paths."""

import pytest

from surgeline.llm.lattice import tokenizer_path
from surgeline.llm.queries import PIECE_MODEL, WORD_TOKENIZER


@pytest.fixture(scope="session")
def piece_path() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_path() -> str:
    return tokenizer_path(WORD_TOKENIZER)
