"""Utilities for text spans, represented as half-open intervals ``[start, end)``."""

import numpy as np

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    A position is covered if more ``starts`` than ``ends`` lie at or before it, so a reversed span
    is subtracted from the span that contains it.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    starts, ends = starts[starts < ends], ends[starts < ends]
    if not len(starts):
        return starts, ends
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def split_around_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the text before, between and after the spans, which must be sorted and disjoint."""
    return [
        text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    ]


def as_structs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Convert start and end offsets to a value of type ``SPANS_TYPE``."""
    return list(zip(starts.tolist(), ends.tolist()))


def to_char_offsets(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return offsets - np.searchsorted(continuations, offsets)
