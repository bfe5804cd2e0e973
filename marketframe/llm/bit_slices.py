"""Bit-sliced Hamming distance computation for 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into 64 bit planes, where lane ``i`` of plane ``b``
is bit ``b`` of the block's ``i``-th fingerprint. One XOR then compares one bit of a probe with the
whole block. The 64 distance counters are also bit-sliced, with one word per counter bit.
"""

import numpy as np

from marketframe.llm.workers import expand_counts

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_near_pairs(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    probes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each ``probes[i]`` with ``fingerprints[starts[i]:ends[i]]``.

    Returns the probe and fingerprint indices of all pairs within Hamming distance ``radius``.
    """
    first_blocks = starts // _LANES
    probe_idx, block_offset = expand_counts(
        np.where(starts < ends, (ends - 1) // _LANES + 1 - first_blocks, 0)
    )
    block_idx = first_blocks[probe_idx] + block_offset
    base = block_idx * _LANES
    rejected_mask = _low_lane_mask(starts[probe_idx] - base) | ~_low_lane_mask(
        ends[probe_idx] - base
    )

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(block_idx), _ALL_LANES * (bias >> d & 1))
        for d in range(counter_bits)
    ]

    planes, probe_bits = _to_bit_planes(fingerprints), probes[probe_idx]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            mismatches = (
                planes[b][block_idx] ^ -((probe_bits >> b) & 1)
                for b in (plane, plane + 1)
            )
            rejected_mask |= _carry_save_add(counters, *mismatches)
        candidate_idx = np.flatnonzero(rejected_mask != _ALL_LANES)
        probe_idx, block_idx, probe_bits, rejected_mask, *counters = (
            column[candidate_idx]
            for column in (probe_idx, block_idx, probe_bits, rejected_mask, *counters)
        )
    match_idx, lane = np.nonzero(_unpack_bits(~rejected_mask))
    return probe_idx[match_idx], block_idx[match_idx] * _LANES + lane


def _carry_save_add(
    counters: list[np.ndarray], plane_a: np.ndarray, plane_b: np.ndarray
) -> np.ndarray:
    """Add two bit planes to ``counters`` in place and return the mask of lanes that overflow."""
    partial_sum = plane_a ^ plane_b
    carry = (plane_a & plane_b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for bit in range(1, len(counters)):
        counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
    return carry


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one word per block."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, 64)
    transposed = np.ascontiguousarray(blocks.transpose(2, 0, 1))
    return np.packbits(transposed, bitorder="little").view("<u8").reshape(64, -1)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _low_lane_mask(counts: np.ndarray) -> np.ndarray:
    partial_mask = (np.uint64(1) << counts.clip(0, _LANES - 1).astype(np.uint64)) - 1
    return np.where(counts >= _LANES, _ALL_LANES, partial_mask)
