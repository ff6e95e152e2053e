from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tillworks.llm import queries
from tillworks.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return queries.load_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
