from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tidetable.llm.jobs import VOCABULARY_FILE
from tidetable.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
