"""Encode text with a ``tokenizers`` JSON file, caching the token ids of frequent words.

Ids are packed into binary values as little-endian unsigned 32-bit integers. Spark transfers these
much faster than arrays, and ``numpy.frombuffer`` reads them without conversion.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import compute
from tokenizers import Tokenizer

from marketframe.llm.word_memo import WordCache, decode_utf8, no_word_boundaries
from marketframe.llm.workers import build_binary_column

TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace. Some other characters share them.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes them with each other.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Covers every kind of boundary that ``find_word_starts`` detects.
_PROBE_TEXT = (
    "It's  one, two (three)\n\nfour5 \t six.\nSeven  été-x ΟΔΟΣ a \n b_c of the\r\nend "
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file into a string so that executors do not need access to the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a word-level pre-tokenizer always splits.

    These are the byte after a run of letters, the space or line break before a visible character,
    and a visible character after a line break.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = np.logical_and.reduce(
        [data > 0x20, *(data != lead_byte for lead_byte in _WHITESPACE_LEAD_BYTES)]
    )
    is_line_boundary = (data[:-1] == 0x0A) & is_visible[1:]
    starts = np.zeros(len(data), bool)
    starts[1:] = is_line_boundary | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    starts[:-1] |= is_line_boundary | ((data[:-1] == 0x20) & is_visible[1:])
    return starts


class Encoder:
    """Produces the same ids as the wrapped tokenizer, treating special tokens as ordinary text.

    Texts are encoded word by word. Normalization and pre-tokenization dominate the tokenizer's run
    time, so words of plain letters go through a translation table and directly to the model. If
    either optimization changes the ids of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        plain_letters = "".join(
            letter for letter in _LETTERS if len(self._prepared(f"a{letter}a")) == 1
        )
        self._plain_word = re.compile(f" ?[a{plain_letters}]+")
        self._spelling = {
            ord(letter): "".join(self._prepared(letter)) for letter in plain_letters
        }
        self._spelling[ord(" ")] = "".join(self._prepared(" a")).removesuffix("a")
        self._words = WordCache(
            find_word_starts, partial(_encode_to_binary_column, self._word_ids)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        if self.encode(pa.array([probe.encode()]))[0].as_py() != _pack_ids(
            self._text_ids(probe)
        ):
            self._words = WordCache(
                no_word_boundaries, partial(_encode_to_binary_column, self._text_ids)
            )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each UTF-8 text in a binary array as packed ids, appending ``end_id`` if given."""
        suffix = _pack_ids([] if end_id is None else [end_id])
        return compute.binary_join_element_wise(self._words.apply(texts), suffix, b"")

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._text_ids(word)

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _encode_to_binary_column(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.Array:
    ids = list(map(encode, decode_utf8(texts)))
    data = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
    return build_binary_column(
        data, TOKEN_ID_DTYPE.itemsize * np.cumsum([0, *map(len, ids)])
    )
