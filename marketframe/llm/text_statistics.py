"""Text statistics computed on UTF-8 bytes. Words are delimited by ASCII whitespace."""

from collections import Counter
from string import whitespace

import numpy as np

_NOT_WORD_CHARACTERS = whitespace.encode() + bytes(range(0x80, 0xC0))


def count_matching_bytes(text: bytes, characters: bytes) -> int:
    """Count the bytes of ``text`` that appear in ``characters``."""
    return len(text) - len(text.translate(None, characters))


def count_word_characters(text: bytes) -> int:
    """Count code points, excluding ASCII whitespace."""
    return len(text) - count_matching_bytes(text, _NOT_WORD_CHARACTERS)


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_repeated_words(words: list[bytes], window: int = 3) -> int:
    """Count the words covered by any n-gram of ``window`` words that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(window))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(window))))
