"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from marketframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from marketframe.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> dict[int, str]:
    """Return the sample texts keyed by document ID."""
    return dict(sorted(read_table(spark, data_dir).select("doc_id", "text").collect()))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a tokenizer file name and a text to token IDs.

    It encodes the whole text directly with the ``tokenizers`` library.
    """
    tokenizers = {}
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER):
        tokenizers[name] = Tokenizer.from_file(resolve_tokenizer_path(name))
        tokenizers[name].encode_special_tokens = True
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
