"""Additional fixtures for the corpus tests."""

import os

import pytest

from ratebook.llm.jobs import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path to a public byte-level tokenizer vocabulary. Skip if `TOKENIZER_DIR` is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_tokenizer_file()
