import pytest
import tiktoken

from skytally.llm.bpe import SPLIT_PATTERN
from skytally.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="session")
def independent_encoding(tokenizer):
    """Build a reference tiktoken encoding with the same vocabulary as ``tokenizer``."""
    return tiktoken.Encoding(
        "same",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
