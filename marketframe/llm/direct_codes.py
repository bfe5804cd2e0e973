"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks of a few bits, least significant first. Level 0 stores the first
chunk of every value, level 1 the second chunk of the values that need one, and so on. Each level
has a continuation bitmap, and a value's rank (the number of set bits before it) is its index in the
next level. A rank directory answers rank queries in constant time, which allows random access
without decoding neighbouring values.

Binary layout, in little-endian 64-bit words::

    MAGIC, number of levels
    per level: chunk width in bits, chunk count
    per level: chunks, bit-packed from the least significant bit, plus one padding word
               for all but the last level, the bitmap, padded to whole 512-bit blocks,
               and two directory words per block: its absolute rank, and seven 9-bit relative
               ranks for its second to eighth words
"""

from functools import cache
from typing import NamedTuple

import numpy as np

MAGIC = b"TOKDAC01"

_WORD = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_COUNT_BITS = 9
# Cost of a continuation flag: one bitmap bit plus its share of the block's two directory words.
_MARK_BITS = 1 + 128 / _BLOCK_BITS


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``values`` using the chunk widths that minimise the output size."""
    widths = optimal_chunk_widths(values)
    header, body, remaining = [len(widths)], [], values.astype(_WORD)
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        body.append(_pack_chunks(remaining & ((1 << width) - 1), width))
        if level < len(widths):
            remaining = remaining >> width
            body += _build_bitmap_and_directory(remaining > 0)
            remaining = remaining[remaining > 0]
    return MAGIC + b"".join(
        np.asarray(words, _WORD).tobytes() for words in [header, *body]
    )


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimise total size, including bitmaps and rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(start_bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (counts_by_bit[start_bit] * (max_bits - start_bit), (max_bits - start_bit,))
        ]
        for width in range(1, max_bits - start_bit):
            cost, widths = find_best_split(start_bit + width)
            candidates.append(
                (
                    counts_by_bit[start_bit] * (width + _MARK_BITS) + cost,
                    (width, *widths),
                )
            )
        return min(candidates)

    return find_best_split(0)[1]


class _Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        word = bit_offset >> 6
        shift = (bit_offset & 63).astype(_WORD)
        combined = (self.chunks[word] >> shift) | (
            self.chunks[word + 1] << 1 << (63 - shift)
        )
        return combined & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(_WORD)) & 1 == 1

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        word, block = indices >> 6, indices // _BLOCK_BITS
        # For a block's first word, the shift selects the top bit, which is always 0.
        shift = ((word - 1) % _BLOCK_WORDS * _COUNT_BITS).astype(_WORD)
        rank_in_block = (self.directory[2 * block + 1] >> shift) & (
            (1 << _COUNT_BITS) - 1
        )
        rank_in_word = np.bitwise_count(
            self.bitmap[word] & ((1 << (indices & 63).astype(_WORD)) - 1)
        )
        return (self.directory[2 * block] + rank_in_block + rank_in_word).astype(
            np.int64
        )


class DirectCodes:
    """Zero-copy reader for encoded values. On a memory map, it reads only the words it needs."""

    def __init__(self, buffer):
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a directly addressable code")
        words = np.frombuffer(buffer, _WORD, offset=len(MAGIC))
        n_levels = int(words[0])
        headers = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * n_levels :]
        self._length = headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(headers, 1):
            n_blocks = -(-count // _BLOCK_BITS) if level < n_levels else 0
            sizes = [
                _chunk_word_count(count, width),
                n_blocks * _BLOCK_WORDS,
                n_blocks * 2,
            ]
            if sum(sizes) > len(remaining):
                raise ValueError("the code is cut off")
            *sections, remaining = np.split(remaining, np.cumsum(sizes))
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._length

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, in constant time per value."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._length:
            raise IndexError(f"positions must lie below {self._length}")
        values = self._levels[0].chunks_at(indices)
        pending, decoded_bits = np.arange(len(indices)), 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(level.continues(indices))
            pending = pending[continuing]
            indices = level.marks_before(indices[continuing])
            decoded_bits += level.width
            values[pending] |= next_level.chunks_at(indices) << decoded_bits
        return values.astype("<u4")


def _chunk_word_count(count: int, width: int) -> int:
    return -(-count * width // 64) + 1


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``chunks`` in groups of 64, each filling ``width`` words with the same layout."""
    groups = np.pad(chunks, (0, 64 + -len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width, groups.shape[1]), _WORD)
    for index, row in enumerate(groups):
        word, shift = divmod(index * width, 64)
        words[word] |= row << shift
        if shift + width > 64:
            words[word + 1] |= row >> (64 - shift)
    return words.T.ravel()[: _chunk_word_count(len(chunks), width)]


def _build_bitmap_and_directory(flags: np.ndarray) -> list[np.ndarray]:
    padded = np.pad(flags, (0, -len(flags) % _BLOCK_BITS))
    bitmap = np.packbits(padded, bitorder="little").view(_WORD)
    running_counts = (
        np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).cumsum(axis=1, dtype=_WORD)
    )
    block_ranks = running_counts[:, -1].cumsum() - running_counts[:, -1]
    rank_fields = running_counts[:, :-1] << (
        _COUNT_BITS * np.arange(_BLOCK_WORDS - 1, dtype=_WORD)
    )
    return [bitmap, np.column_stack([block_ranks, rank_fields.sum(axis=1)]).ravel()]
