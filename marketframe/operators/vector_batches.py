"""Matrix operations for the cosine similarity search, each on one bounded Arrow batch.

A vector is a row with an ``id`` and two lists of equal length, ``dims`` and ``values``. A ``cell``
holds the rows of two tiles to compare with each other, or of one ``tile`` to compare with itself.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS

_DIMS_PER_BLOCK = 512


def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each vector's ``sketch``: one projection sign bit per random hyperplane.

    Hyperplanes are seeded by dimension block, so all tasks and retries use the same ones.
    """
    for batch in batches:
        projections = np.zeros((len(batch), SKETCH_BITS))
        for block_id, dense in _iter_dense_blocks(batch):
            rng = np.random.default_rng(block_id % 2**32)
            projections += dense @ rng.standard_normal((_DIMS_PER_BLOCK, SKETCH_BITS))
        yield pa.record_batch(
            {"id": batch["id"], "sketch": list(pack_bits(projections > 0))}
        )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of ``SKETCH_BITS`` booleans into rows of 64-bit integers."""
    return np.packbits(bits, axis=1).view(np.int64)


def find_lsh_candidates(
    cells: pa.RecordBatch, masks: np.ndarray, distance: int
) -> list[pa.RecordBatch]:
    """Return the rows whose sketch is within Hamming ``distance`` of another in the same cell.

    A pair counts only in the first hash ``table`` in which its masked sketches collide.
    """
    words = cells["sketch"].flatten().to_numpy().reshape(-1, SKETCH_WORDS)
    signs = np.unpackbits(words.view(np.uint8), axis=1) * np.float32(2) - 1
    table_ids = cells["table"].to_numpy()
    components = cells["component"].dictionary_encode().indices.to_numpy()
    is_candidate = np.zeros(len(cells), bool)
    for left, right in _iter_tile_pairs(cells):
        a, b = np.nonzero(signs[left] @ signs[right].T >= SKETCH_BITS - 2 * distance)
        pairs = np.stack([a + left.start, b + right.start])
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        for earlier_mask in masks[: table_ids[left.start]]:
            if not pairs.size:
                break
            pairs = pairs[
                :, ((words[pairs[0]] ^ words[pairs[1]]) & earlier_mask).any(axis=1)
            ]
        is_candidate[pairs] = True
    return [cells.select(["cell", "tile", "id"]).filter(is_candidate)]


def find_cosine_matches(
    cells: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each cell whose exact cosine similarity is at least ``threshold``."""
    for left, right in _iter_tile_pairs(cells):
        cell = cells[left.start : right.stop]
        left_size = left.stop - left.start
        right_offset = right.start - left.start
        dot_products, sq_norms = 0, 0
        for _, dense in _iter_dense_blocks(cell):
            dot_products += dense[:left_size] @ dense[right_offset:].T
            sq_norms += np.square(dense).sum(axis=1)
        cosines = np.minimum(
            dot_products
            / np.sqrt(np.outer(sq_norms[:left_size], sq_norms[right_offset:])),
            1,
        )
        a, b = np.nonzero(np.triu(cosines >= threshold, 1 - right_offset))
        pair_ids = {"a": cell["id"].take(a), "b": cell["id"].take(b + right_offset)}
        yield pa.record_batch({**pair_ids, "similarity": cosines[a, b]})


def _iter_tile_pairs(cells: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield slices for each cell's first and last tile. Rows must be sorted by cell and tile."""
    tiles = cells["tile"].to_numpy()
    cell_ends = pc.run_end_encode(cells["cell"]).run_ends.to_pylist()
    for start, end in zip([0, *cell_ends], cell_ends):
        split = start + int(np.searchsorted(tiles[start:end], tiles[start], "right"))
        yield slice(start, split), slice(split if split < end else start, end)


def _iter_dense_blocks(vectors: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and dense matrix of each block of dimensions, skipping unused blocks."""
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["dims"])
    )
    values = vectors["values"].flatten().to_numpy()
    block_ids, col_indices = np.divmod(
        vectors["dims"].flatten().to_numpy(), _DIMS_PER_BLOCK
    )
    for block_id in np.unique(block_ids):
        in_block = block_ids == block_id
        dense = np.zeros((len(vectors), _DIMS_PER_BLOCK))
        dense[row_indices[in_block], col_indices[in_block]] = values[in_block]
        yield int(block_id), dense
