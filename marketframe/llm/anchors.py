"""Content-defined chunking with minimizers, so equal substrings can go to the same partition.

A window is a fixed-length substring. Its anchor (minimizer) is the minimum hash of its n-grams of
``ngram_size`` bytes. Equal windows share an anchor at any position, as do most adjacent windows
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketframe.llm.workers import expand_counts

MAX_RUN_LENGTH = 256

_BYTES_PER_STEP = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, from ``start`` to ``end`` in text ``row``.

    ``sightings`` counts the anchor's occurrences in the run. If it is 1, the windows are distinct.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def split_into_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> AnchorRuns:
    """Assign each window of the texts delimited by ``offsets`` in ``data`` to exactly one run.

    A text's runs are independent of the other texts.
    """
    change_points, anchors, minimizer_positions, minimizer_hashes = _scan(
        data, window_size, ngram_size
    )
    starts = np.union1d(change_points, offsets[:-1])
    row = np.searchsorted(offsets[:-1], starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row + 1] - window_size + 1
    )
    run_idx, chunk_idx = expand_counts(
        np.maximum(0, -((starts - ends) // MAX_RUN_LENGTH))
    )
    row = row[run_idx]
    starts = starts[run_idx] + chunk_idx * MAX_RUN_LENGTH
    ends = np.minimum(ends[run_idx], starts + MAX_RUN_LENGTH)
    anchor = anchors[np.searchsorted(change_points, starts, side="right") - 1]

    lo, hi = np.searchsorted(
        minimizer_positions, [starts, ends + window_size - ngram_size]
    )
    run_idx, idx_in_run = expand_counts(hi - lo)
    anchor_counts = np.bincount(
        run_idx[minimizer_hashes[lo[run_idx] + idx_in_run] == anchor[run_idx]],
        None,
        len(row),
    )
    return AnchorRuns(
        row,
        starts - offsets[row],
        ends - offsets[row],
        anchor,
        anchor_counts.astype(np.int32),
    )


def _scan(data: np.ndarray, window_size: int, ngram_size: int) -> list[np.ndarray]:
    """Return the anchor change points, the new anchors, and the minimizer positions and hashes."""
    ngrams_per_window = window_size - ngram_size + 1
    chunk_results = [[np.empty(0, np.int64)] * 4]
    prev_anchor = None
    for base in range(0, len(data) - window_size + 1, _BYTES_PER_STEP):
        hashes = _hash_ngrams(
            data[base : base + _BYTES_PER_STEP + window_size - 1], ngram_size
        )
        min_hashes = _sliding_extreme(np.minimum, hashes, ngrams_per_window)
        change_points = np.flatnonzero(
            np.append(min_hashes[0] != prev_anchor, min_hashes[1:] != min_hashes[:-1])
        )
        padding = np.full(ngrams_per_window - 1, np.iinfo(np.int64).min)
        max_anchors = _sliding_extreme(
            np.maximum,
            np.concatenate([padding, min_hashes, padding]),
            ngrams_per_window,
        )
        minimizer_positions = np.flatnonzero(hashes == max_anchors)
        chunk_results.append(
            [
                base + change_points,
                min_hashes[change_points],
                base + minimizer_positions,
                hashes[minimizer_positions],
            ]
        )
        prev_anchor = min_hashes[-1]
    change_points, anchors, minimizer_positions, minimizer_hashes = map(
        np.concatenate, zip(*chunk_results)
    )
    minimizer_positions, unique_idx = np.unique(minimizer_positions, return_index=True)
    return [change_points, anchors, minimizer_positions, minimizer_hashes[unique_idx]]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, shift in enumerate(_doubling_shifts(ngram_size)):
        combined = hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
        combined += hashes[shift:]
        hashes = combined
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes.view(np.int64)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(width):
        values = reducer(values[:-shift], values[shift:])
    return values


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate to ``width`` elements by repeated doubling."""
    covered_width = 1
    while covered_width < width:
        yield min(covered_width, width - covered_width)
        covered_width *= 2
