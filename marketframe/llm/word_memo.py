"""Apply an expensive per-word function to texts, caching the results for frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketframe.llm.workers import (
    build_binary_column,
    flatten_binary_column,
    slice_by_bytes,
)

_SLICE_BYTES = 1 << 20
_WORD_BYTES, _ANSWER_BYTES = 24, 40
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """Splits texts into words with ``find_starts`` and maps the words through ``compute_values``.

    Words and values are both binary arrays. Values are stored in a fixed-size, direct-mapped cache:
    each word hashes to one slot and evicts the previous entry. If a word or its value is too long
    for a slot, the value is recomputed on every lookup.
    """

    def __init__(
        self,
        find_starts: Callable[[np.ndarray], np.ndarray],
        compute_values: Callable[[pa.Array], pa.Array],
        slot_bits: int = 20,
    ):
        self._find_starts = find_starts
        self._answer = compute_values
        self._slot_bits = slot_bits
        self._table = np.zeros(1 << slot_bits, f"V{_WORD_BYTES + _ANSWER_BYTES}")

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated per-word values for each text."""
        chunks = (
            self._apply(texts[rows]) for rows in slice_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    def _apply(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = np.append(self._find_starts(data), True)
        # Whether a text's last byte starts a word must not depend on the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_column(data, word_offsets).dictionary_encode()
        values, value_offsets = flatten_binary_column(
            self._look_up(words.dictionary).take(words.indices)
        )
        return build_binary_column(
            values, value_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        keys = _pad_values(words, _WORD_BYTES)
        slots = keys.view(np.uint64) @ _HASH_MULTIPLIERS >> (64 - self._slot_bits)
        entries = self._table[slots].view(np.uint8).reshape(-1, self._table.itemsize)
        is_hit = (entries[:, :_WORD_BYTES].view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )
        misses = np.flatnonzero(~is_hit)
        new_values = self._answer(words.take(misses))

        new_entries = np.hstack([keys[misses], _pad_values(new_values, _ANSWER_BYTES)])
        is_cacheable = (new_entries[:, _WORD_BYTES - 1] < _WORD_BYTES) & (
            new_entries[:, -1] < _ANSWER_BYTES
        )
        self._table[slots[misses[is_cacheable]]] = (
            new_entries[is_cacheable].view(self._table.dtype).ravel()
        )

        all_values = pa.concat_arrays(
            [new_values, _unpad_values(entries[is_hit, _WORD_BYTES:])]
        )
        return all_values.take(
            np.where(is_hit, len(misses) + is_hit.cumsum(), (~is_hit).cumsum()) - 1
        )


def no_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return an all-false mask so that ``WordCache`` treats each text as a single word."""
    return np.zeros(len(data), bool)


def decode_utf8(words: pa.Array) -> list[str]:
    """Decode binary values as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Pad values to ``width`` bytes. The last byte stores the length, or ``width`` on overflow."""
    data, offsets = flatten_binary_column(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    is_data = np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]
    return build_binary_column(
        rows[is_data], np.append(0, lengths.cumsum(dtype=np.int64))
    )
