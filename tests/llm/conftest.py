import pytest

from peneira.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(WORD_TOKENIZER)
