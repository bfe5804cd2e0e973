"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. The Viterbi pass then
tracks only the best score and its token count, and stores no backpointers.
The rules match the ``Unigram`` model of the ``tokenizers`` library:

- Scores are summed in double precision. Ties go to the path whose last piece starts earlier.
- A character that is not itself a piece may be treated as unknown, scoring 10 below the minimum.
- With byte fallback, an unknown character counts as one token per byte. Without it, consecutive
  unknown characters are fused into one token.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from marketframe.llm.documents import annotate
from marketframe.llm.tokenizing import read_tokenizer_definition
from marketframe.llm.word_memo import WordCache, decode_utf8, no_word_boundaries
from marketframe.llm.workers import (
    build_binary_column,
    flatten_binary_column,
    make_batch_udf,
    cache_per_worker,
    slice_by_bytes,
)

# The symbol that represents a space in vocabulary pieces.
SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 1 << 20
_COUNT_DTYPE = np.dtype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their scores. The only normalisation applied to a text is one leading space."""

    scores: Mapping[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary of a ``tokenizers`` JSON unigram model or any SentencePiece model.

    With a model trained as BPE, texts are still segmented by best total score, not by merge rules.
    """
    if path.endswith(".json"):
        model = json.loads(read_tokenizer_definition(path))["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"{path} has no scored pieces")
        return Vocabulary(dict(model["vocab"]), model.get("byte_fallback", False))
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = (
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in reserved_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    return Vocabulary(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each text's best segmentation, without a shuffle.

    A null or empty text has 0 tokens, long texts are not truncated, and duplicate rows get the same
    count. See the module docstring for tie-breaking. Empty input returns no rows.
    """
    vocabulary_dict = asdict(vocabulary)
    get_counter = cache_per_worker(
        docs.sparkSession,
        vocabulary_dict,
        lambda fields: TokenCounter(Vocabulary(**fields)),
    )

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    count_udf = make_batch_udf(count, "bigint")
    return annotate(docs, lambda text: struct(count_udf(text).alias("n_tokens")))


class TokenCounter:
    """Counts tokens word by word, or over whole texts if a token can span a word boundary."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        pieces_span_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocabulary.scores
        )
        unknowns_span_words = (
            SPACE_MARK not in self._characters and not self._byte_fallback
        )
        find_starts = (
            no_word_boundaries
            if pieces_span_words or unknowns_span_words
            else _find_space_run_starts
        )
        self._words = WordCache(find_starts, self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 text in a binary array."""
        totals = np.zeros(len(texts), np.int64)
        space_mark = SPACE_MARK.encode()
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            prefixed = [
                text and b" " + text.replace(space_mark, b" ")
                for text in texts[rows].to_pylist()
            ]
            counts, offsets = flatten_binary_column(
                self._words.apply(pa.array(prefixed, pa.binary()))
            )
            prefix_sums = np.append(0, counts.view(_COUNT_DTYPE).cumsum())
            totals[rows] = np.diff(prefix_sums[offsets // _COUNT_DTYPE.itemsize])
        return totals

    def _count_words(self, words: pa.Array) -> pa.Array:
        counts = [
            self._viterbi(word.replace(" ", SPACE_MARK)) for word in decode_utf8(words)
        ]
        return build_binary_column(
            np.array(counts, _COUNT_DTYPE),
            _COUNT_DTYPE.itemsize * np.arange(len(words) + 1),
        )

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0, *[-math.inf] * len(text)]
        token_counts = [0] * (len(text) + 1)
        unknown_end = -1
        for last_index, (length, score, num_tokens) in self._matches(text):
            start = last_index + 1 - length
            end = last_index + 1
            if best_scores[start] + score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = start != unknown_end
                    unknown_end = end
                best_scores[end], token_counts[end] = (
                    best_scores[start] + score,
                    token_counts[start] + num_tokens,
                )
        return token_counts[-1]

    def _matches(self, text: str):
        """Return ``(last_index, (length, score, num_tokens))`` for each matching piece.

        Matches are ordered by last index, then longest first. ``num_tokens`` is None for an unknown
        character that may be fused with the previous one.
        """
        if self._characters.issuperset(text):
            return self._automaton.iter(text)
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for index, char in enumerate(text)
            if char not in self._characters
        )
        return sorted(
            [*self._automaton.iter(text), *unknown_matches], key=lambda match: match[0]
        )


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == 0x20
    return is_space & np.diff(is_space, prepend=False)
