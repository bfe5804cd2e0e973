"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

A shard is an array of symbols: each string's byte values plus one, then ``END_SYMBOL``. Terminators
sort before all bytes, with ties broken by string order, so no match crosses a string boundary.
"""

from collections.abc import Sequence

import numpy as np

END_SYMBOL = 0


def as_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert the strings delimited by ``offsets`` in the byte array ``data`` to symbols."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_SYMBOL)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard.

    Suffixes are ranked by generalised prefix doubling. Each pass sorts integer keys that pack as
    many ranks from the previous pass as fit, with the suffix position in the low bits.
    """
    size, is_end = len(symbols), symbols == END_SYMBOL
    end_counts = np.cumsum(is_end)
    ranks = np.where(is_end, end_counts, symbols + end_counts[-1])
    position_bits, prefix_len = size.bit_length(), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError(f"a shard of {size} symbols is too large")
        keys = np.zeros(size, np.int64)
        for slot in range(ranks_per_key):
            shifted_ranks = ranks[slot * prefix_len :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << position_bits | np.arange(size))
        suffix_array = keys & ((1 << position_bits) - 1)
        is_new_rank = np.diff(keys >> position_bits, prepend=-1) != 0
        if is_new_rank.all():
            return symbols[suffix_array - 1], suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank)
        prefix_len *= ranks_per_key


def merge(
    transforms: Sequence[np.ndarray], limit: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that they are sorted by their first ``limit`` symbols.

    Returns each merged row's index in the concatenated ``transforms``, and the length of its
    longest common prefix (LCP) with the previous row, capped at ``limit``.

    No text is read and no suffixes are compared. If the rows are sorted by ``h`` symbols, a stable
    sort on the preceding symbol orders the suffixes that are one symbol longer by ``h + 1``
    (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). The pass that first
    separates two adjacent rows gives their LCP, and a row separated from both neighbours is
    skipped in later passes (Egidi and Manzini, "Lightweight BWT and LCP merging via the gap
    algorithm", 2017).

    All but the first few passes sort by ``stride`` symbols at once. An LCP that reaches ``limit``
    is still exact, while a shorter one may be underestimated by up to ``stride - 1``.
    """
    merged = _Interleave(transforms, limit)
    single_step_depth = min(limit, stride + limit % stride)
    merged.refine(range(1, single_step_depth))
    merged.refine(range(single_step_depth, limit, stride))
    return merged.rows, merged.common


class _Interleave:
    """Merged ``rows`` of all shards, initially sorted by one symbol, and their LCPs, ``common``."""

    def __init__(self, transforms: Sequence[np.ndarray], limit: int):
        self._preceding = np.concatenate(transforms)
        self._extended = _lf_mapping(transforms)
        sort_order = np.argsort(self._preceding, kind="stable")
        self.rows, first_symbols = (
            self._extended[sort_order],
            self._preceding[sort_order],
        )
        self.common = np.zeros(len(first_symbols), np.min_scalar_type(limit))
        self.common[1:][
            (first_symbols[1:] == first_symbols[:-1])
            & (first_symbols[1:] != END_SYMBOL)
        ] = limit

    def refine(self, depths: range) -> None:
        """Refine the row order and LCP array with one pass for each of ``depths``."""
        preceding, lf_map = self._looking_back(depths.step)
        is_target = np.zeros(len(self.rows), bool)
        is_target[lf_map[preceding != END_SYMBOL]] = True
        sources = np.arange(len(self.rows))
        targets = np.flatnonzero(is_target[self.rows])
        for depth in depths:
            if not len(targets):
                break
            rows = self.rows[sources]
            is_block_start = self.common[sources] < depth
            # Skip rows at the start of their string: they sort first and cannot be extended.
            sort_order = np.argsort(preceding[rows], kind="stable")[-len(targets) :]
            self.rows[targets] = lf_map[rows][sort_order]
            block_ids = np.cumsum(is_block_start, dtype=np.int32)[sort_order]
            boundaries = targets[1:].compress(block_ids[1:] != block_ids[:-1])
            self.common[boundaries] = np.minimum(self.common[boundaries], depth)
            is_active = ~(is_block_start & np.append(is_block_start[1:], True))
            sources = sources.compress(is_active)
            targets = targets.compress(is_active[sort_order])

    def _looking_back(self, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the ``steps`` symbols before each row, and the row where they start."""
        ranks = np.empty_like(self.rows)
        ranks[self.rows] = np.cumsum(self.common < steps)
        lf_map = np.arange(len(ranks))
        within_string = True
        for _ in range(steps):
            within_string &= self._preceding[lf_map] != END_SYMBOL
            lf_map = self._extended[lf_map]
        preceding = np.where(within_string, ranks[lf_map], END_SYMBOL)
        return preceding.astype(np.min_scalar_type(ranks.max())), lf_map


def _lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix starts one symbol earlier."""
    shard_offsets = np.cumsum([0, *map(len, transforms)])
    inverse_lf = [
        offset + np.argsort(shard, kind="stable")
        for offset, shard in zip(shard_offsets, transforms)
    ]
    lf_map = np.empty(shard_offsets[-1], np.int64)
    lf_map[np.concatenate(inverse_lf)] = np.arange(shard_offsets[-1])
    return lf_map
