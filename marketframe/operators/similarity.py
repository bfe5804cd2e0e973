"""Cosine similarity search using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Random hyperplanes (Charikar, 2002) reduce each vector to a 64-byte sketch. Three filter stages
follow, each more precise and more expensive than the last:

1. Several hash tables each bucket the sketches by a subset of their bits. Only sketches that share
   a bucket become candidates, and an oversized bucket is split into tiles spread over many tasks.
2. Candidates are filtered by Hamming distance, which removes nearly all unrelated pairs.
3. The rest are verified by exact cosine similarity. Only this stage shuffles full vectors, and it
   emits only matches.

There are no false positives. False negatives occur only by chance in the first two stages, and both
are tuned to the false negative probability that the caller allows.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketframe.operators import vector_batches
from marketframe.operators.batches import map_groups
from marketframe.operators.components import label_components
from marketframe.operators.vector_batches import SKETCH_BITS, SKETCH_WORDS
from marketframe.sources.scratch import materialize

# Approximate number of vectors per side that one task compares at a time.
TILE_SIZE = 512

# Hash keys get longer with the number of vectors, so that each collides with about this many
# unrelated vectors per table, given the probability that two unrelated sketches agree in one bit.
_BUCKET_SIZE = 128
_UNRELATED_BIT_MATCH_PROB = 0.55
_MIN_KEY_BITS = 4


class CosineSearch:
    """Similarity search over non-zero sparse ``vectors``: a string ``id``, ``dims`` and ``values``.

    ``miss_chance`` bounds the false negative probability for a match exactly at ``threshold``.
    More similar pairs are far less likely to be missed.
    """

    def __init__(
        self,
        vectors: DataFrame,
        threshold: float,
        miss_chance: float,
        tile: int = TILE_SIZE,
    ):
        self._threshold, self._tile = threshold, tile
        self._vectors = materialize(vectors, "vectors")
        self._count = self._vectors.count()
        self._masks, self._distance = choose_lsh_params(
            self._count, threshold, miss_chance
        )
        sketches = self._vectors.mapInArrow(
            vector_batches.compute_sketches, "id string, sketch array<long>"
        )
        self._sketches = materialize(sketches, "sketches")

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as ids ``a`` < ``b`` with their exact ``similarity``."""
        members = self._in_buckets(self._sketches.withColumn("component", col("id")))
        return self._verified(self._lookalikes(members, self._crowded(members)))

    def groups(self) -> DataFrame:
        """Return each ``id`` with its ``component``: the minimum id reachable through matches.

        A large cluster of near-duplicates has quadratically many matches, but few are needed to
        connect it. Members of an oversized bucket are therefore first compared with a single
        leader. Vectors connected by that pass need not be compared with each other again.
        """
        members = self._in_buckets(self._sketches.withColumn("component", col("id")))
        oversized_buckets = self._crowded(members)
        leader_edges = None
        if not oversized_buckets.isEmpty():
            leader_edges = materialize(
                self._verified(self._to_leaders(members, oversized_buckets)), "links"
            )
            labelled = label_components(self._sketches, leader_edges.select("a", "b"))
            members = self._in_buckets(labelled)
            oversized_buckets = self._crowded(members)
        edges = self._verified(self._lookalikes(members, oversized_buckets))
        if leader_edges is not None:
            edges = edges.unionByName(leader_edges)
        return label_components(self._vectors.select("id"), edges.select("a", "b"))

    def _in_buckets(self, sketches: DataFrame) -> DataFrame:
        masks = from_json(lit(str(self._masks.tolist())), "array<array<long>>")
        key = (col("sketch")[i].bitwiseAND(col("mask")[i]) for i in range(SKETCH_WORDS))
        exploded = sketches.select("*", posexplode(masks).alias("table", "mask"))
        return exploded.withColumn("bucket", xxhash64("table", *key)).drop("mask")

    def _crowded(self, members: DataFrame) -> DataFrame:
        """Return buckets larger than a tile, with a ``leader`` and largest (``main``) component."""
        sizes = members.groupBy("bucket").agg(count("*").alias("size"))
        sizes = materialize(sizes.filter(col("size") > self._tile), "bucket-sizes")
        leader = struct(xxhash64("id").alias("lot"), "id")
        oversized_buckets = (
            members.join(sizes, "bucket")
            .groupBy("bucket", "size", "component")
            .agg(count("*").alias("n"), F.min(leader).alias("leader"))
            .groupBy("bucket", "size")
            .agg(
                F.max(struct("n", "component")).alias("main"),
                F.min("leader").alias("leader"),
            )
            .withColumn("leader", col("leader.id"))
        )
        return (
            oversized_buckets.limit(0)
            if sizes.isEmpty()
            else materialize(oversized_buckets, "crowded-buckets")
        )

    def _to_leaders(
        self, members: DataFrame, oversized_buckets: DataFrame
    ) -> DataFrame:
        """Build cells that each pair a leader with about one tile of members from its buckets."""
        num_tiles = math.ceil(self._count / self._tile)
        cell = xxhash64("leader", pmod(xxhash64("id"), lit(num_tiles))).alias("cell")
        endpoints = posexplode(array("leader", "id")).alias("tile", "id")
        return (
            members.join(oversized_buckets, "bucket").select(cell, endpoints).distinct()
        )

    def _lookalikes(
        self, members: DataFrame, oversized_buckets: DataFrame
    ) -> DataFrame:
        """Build cells of members that share a bucket with a similar sketch from another component.

        An oversized bucket's largest component gets its own negatively numbered tiles, which are
        not compared with each other. Any other bucket is a single tile.
        """
        is_main = col("component") == col("main.component")
        num_main_tiles = ceil(col("main.n") / self._tile)
        num_other_tiles = ceil((col("size") - col("main.n")) / self._tile)
        id_hash = xxhash64("id")
        tile = when(is_main, -1 - pmod(id_hash, num_main_tiles)).otherwise(
            pmod(id_hash, num_other_tiles)
        )
        partner_tiles = sequence(
            when(is_main, 0).otherwise(-num_main_tiles), num_other_tiles - 1
        )
        cell = xxhash64("bucket", least("tile", "partner"), greatest("tile", "partner"))
        cells = (
            members.join(oversized_buckets, "bucket", "left")
            .filter(~num_other_tiles.eqNullSafe(0))
            .withColumn("tile", coalesce(tile, lit(0)))
            .withColumn("partner", explode_outer(partner_tiles))
            .select(cell.alias("cell"), "tile", "id", "sketch", "table", "component")
        )
        find_candidates = partial(
            vector_batches.find_lsh_candidates,
            masks=self._masks,
            distance=self._distance,
        )
        return map_groups(
            cells, ["cell", "tile"], find_candidates, "cell long, tile long, id string"
        )

    def _verified(self, cells: DataFrame) -> DataFrame:
        """Return the true matches in ``cells``. A vector is shuffled once per cell that needs it."""
        cell_vectors = materialize(cells, "cells").join(self._vectors, "id")
        find_matches = partial(
            vector_batches.find_cosine_matches, threshold=self._threshold
        )
        return (
            map_groups(
                cell_vectors,
                ["cell", "tile"],
                find_matches,
                "a string, b string, similarity double",
            )
            .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .agg(F.max("similarity").alias("similarity"))
        )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_chance: float
) -> tuple[np.ndarray, int]:
    """Return one sketch bit mask per hash table and the maximum Hamming distance for candidates.

    For a match at the threshold, the Hamming distance between sketches is binomially distributed.
    The bucketing and distance filters each get half of ``miss_chance`` over that distribution.
    """
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(SKETCH_BITS + 1)
    binomial_coeffs = np.array(
        [math.comb(SKETCH_BITS, distance) for distance in distances], float
    )
    distance_pmf = (
        binomial_coeffs
        * flip_prob**distances
        * (1 - flip_prob) ** (SKETCH_BITS - distances)
    )
    max_distance = next(
        d for d in distances if distance_pmf[d + 1 :].sum() <= miss_chance / 2
    )

    required_bits = math.log(
        _BUCKET_SIZE / max(num_vectors, 1), _UNRELATED_BIT_MATCH_PROB
    )
    key_bits = max(_MIN_KEY_BITS, math.ceil(required_bits))
    table_miss_probs = 1 - (1 - distances / SKETCH_BITS) ** key_bits
    num_tables = 1
    while distance_pmf @ table_miss_probs**num_tables > miss_chance / 2:
        num_tables += 1

    masks = np.zeros((num_tables, SKETCH_BITS), bool)
    bit_indices = np.random.default_rng(0).integers(
        SKETCH_BITS, size=(num_tables, key_bits)
    )
    np.put_along_axis(masks, bit_indices, True, axis=1)
    return vector_batches.pack_bits(masks), int(max_distance)
