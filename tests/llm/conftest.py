"""Shared tokenizer fixtures."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tillroll.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
