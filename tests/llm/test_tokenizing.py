"""Tests that per-word encoding produces the same token IDs as full-text encoding."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from marketframe.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
    find_word_starts,
)
from marketframe.llm.word_memo import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aBs'  \n\n\t\r.,1<|>é \u0085 　́\x1f\x7fΣЖ漢",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    column = pa.array([(text or "").encode() for text in texts], pa.binary())
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encoder.encode(column).to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, plain_ids):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        f"a{chr(code_point)} {chr(code_point)}{chr(code_point + 1)}"
        for code_point in range(0x600)
    ]
    encoder = Encoder(read_tokenizer_definition(resolve_tokenizer_path(name)))
    assert encoder._words._find_starts is find_word_starts
    assert encode_texts(encoder, texts) == [plain_ids(name, text) for text in texts]
    assert encode_texts(encoder, []) == []
    assert encode_texts(encoder, ["", ""]) == [[], []]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        read_tokenizer_definition(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree"
    expected = Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    assert encode_texts(Encoder(json.dumps(definition)), [text]) == [expected]


def test_encoder_respects_added_tokens():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_tokens(["qorvx"])
    text = "buy qorvx now"
    assert encode_texts(Encoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


@pytest.mark.parametrize("slot_bits", [1, 16])
def test_cache_is_correct_at_any_size_and_large_cache_computes_short_words_once(
    slot_bits,
):
    cache_misses, long_word = [], b" " + b"w" * 30

    def uppercase_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.binary())

    cache = WordCache(find_word_starts, uppercase_words, slot_bits)
    for text in (b" a bb a", b" bb c d" + long_word, b"", b" a d" + long_word):
        assert cache.apply(pa.array([text])).to_pylist() == [text.upper()]
    assert slot_bits == 1 or cache_misses == [
        b" a",
        b" bb",
        b" c",
        b" d",
        long_word,
        long_word,
    ]
