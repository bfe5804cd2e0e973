"""Group near-duplicate documents by SimHash.

Banding has no false negatives. The 64 bits are split into ``radius + key_bands`` bands, so two
fingerprints within the Hamming radius match on at least ``key_bands`` bands and share the bucket
keyed by those bands (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Comparisons
within a bucket are bit-sliced.
"""

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marketframe.llm.bit_slices import find_near_pairs
from marketframe.llm.documents import DOCUMENT_KEY, key_columns, utf8_bytes, wrap_rows
from marketframe.llm.workers import make_row_udf
from marketframe.operators.components import label_components
from marketframe.operators.keyed import (
    broadcast_if_small,
    join_summary,
    keep_min_per_key,
)
from marketframe.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_PROBES_PER_STEP = 1 << 10
_TILES_PER_BATCH = 2


def find_simhash_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    key_bands: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each document.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the minimum id in the connected component. Raising ``key_bands`` produces more, smaller buckets.
    A bucket with more than ``tile_size`` distinct fingerprints is split across tasks. Neither
    setting affects the result.

    A null, empty or blank text has fingerprint 0, which is linked like any other. A text with fewer
    than ``shingle`` words is a single shingle, and long texts are not truncated. Duplicate rows are
    preserved. Null ids are never used as labels, so a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle, radius, key_bands, tile_size)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = join_summary(members, component_ids, ["component"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    key_bands: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep the first row, with all its columns, of each group found by ``find_simhash_groups``.

    Exactly one row is kept per group, even if the group has duplicate rows or null ids.
    """
    members = _assign_components(docs, shingle, radius, key_bands, tile_size)
    first_keys = keep_min_per_key(
        members.select("component", *DOCUMENT_KEY), ["component"], DOCUMENT_KEY
    ).select(*DOCUMENT_KEY)
    # Cast to string so that columns of any type can break ties between rows with the same key.
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated = (
        wrap_rows(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(first_keys, DOCUMENT_KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    length = min(shingle, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        chunk = hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8)
        bit_counts += (
            np.unpackbits(chunk, bitorder="little").reshape(-1, 64).sum(0, np.int32)
        )
    majority = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority, "little", signed=True)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, key_bands: int, tile_size: int
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Each batch of buckets emits a spanning forest instead of all matching pairs, so a dense cluster
    produces no more edges than input rows. ``fingerprints`` is scanned multiple times.
    """
    if radius < 0 or not 0 < key_bands <= 64 - radius:
        raise ValueError(
            "radius and key_bands must leave at least one bit for each band"
        )
    masks = _key_masks(radius, key_bands)
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    skewed_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > tile_size), "buckets"
    )
    extra_rows = (
        skewed_buckets.agg(F.sum(F.pow("count", 2) / tile_size)).first()[0] or 0
    )
    num_batches = (
        int(fingerprints.count() * len(masks) + extra_rows)
        // (_TILES_PER_BATCH * tile_size)
        + 1
    )
    cells = _assign_tile_pairs(
        entries.join(broadcast_if_small(skewed_buckets), "bucket", "left"), tile_size
    )
    batched = cells.withColumn("batch", pmod("cell", lit(num_batches))).groupBy("batch")
    return batched.applyInArrow(
        lambda batch: _build_spanning_forest(batch, radius), "one bigint, other bigint"
    )


def _assign_components(
    docs: DataFrame, shingle: int, radius: int, key_bands: int, tile_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component``. Equal fingerprints share a node."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_col = make_row_udf(lambda text: fingerprint(text, shingle), "bigint")(
        utf8_bytes()
    )
    columns = [
        col("doc_id").cast("bigint"),
        *key_columns(),
        fingerprint_col.alias("fingerprint"),
    ]
    hashed_docs = materialize(docs.select(*columns), "fingerprints")
    fingerprints = materialize(
        hashed_docs.select("fingerprint").distinct(), "fingerprints"
    )
    edges = link_fingerprints(fingerprints, radius, key_bands, tile_size)
    labelled = label_components(
        hashed_docs.withColumnRenamed("fingerprint", "id"), edges
    )
    return labelled.withColumnRenamed("id", "fingerprint")


def _key_masks(radius: int, key_bands: int) -> list[int]:
    num_bands = radius + key_bands
    bounds = [64 * band // num_bands for band in range(num_bands + 1)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(band_masks, key_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tile_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split skewed buckets (non-null ``count``) into tiles and assign a ``cell`` per tile pair."""
    num_tiles = ceil(coalesce("count", lit(1)) / tile_size)
    own_tile = pmod(xxhash64("fingerprint"), num_tiles).alias("own")
    partner_tile = explode(sequence(lit(0), num_tiles - 1)).alias("partner")
    cell = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    return entries.select("fingerprint", "bucket", own_tile, partner_tile).select(
        "fingerprint", cell.alias("cell")
    )


def _build_spanning_forest(batch: pa.Table, radius: int) -> pa.Table:
    """Compare fingerprints pairwise within each cell and link each one to its union-find root."""
    order = np.argsort(batch["cell"].to_numpy())
    cells = batch["cell"].to_numpy()[order]
    fingerprints = batch["fingerprint"].to_numpy()[order]
    cell_ends = np.searchsorted(cells, cells, side="right")
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    all_probes = np.flatnonzero(cells[:-1] == cells[1:])
    for start in range(0, len(all_probes), _PROBES_PER_STEP):
        probes = all_probes[start : start + _PROBES_PER_STEP]
        probe_indices, match_indices = find_near_pairs(
            bits, probes + 1, cell_ends[probes], bits[probes], radius
        )
        roots = _union_trees(
            roots, node_indices[probes[probe_indices]], node_indices[match_indices]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"one": nodes[has_parent], "other": nodes[roots[has_parent]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each pair of ``left`` and ``right`` nodes and return every node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
