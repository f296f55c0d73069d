"""Fixtures for vocabulary files and for session settings that speed up small jobs."""

import pytest

from footfall.llm.queries import RANKS_FILE, TOKENIZER_FILE
from footfall.llm.secret_scan import SecretScanner
from footfall.llm.vocabularies import vocabulary_path


@pytest.fixture(autouse=True)
def small_shuffles(few_partitions) -> None:
    """Use two shuffle partitions for every test in this package."""


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def scanner() -> SecretScanner:
    return SecretScanner(vocabulary_path(RANKS_FILE))
