"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marketframe.operators.keyed import join_summary
from marketframe.sources.scratch import materialize


def label_components(nodes: DataFrame, edge_list: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``: the minimum ``id`` in each connected component.

    ``edge_list`` has two id columns. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until each component is
    a star centred on its minimum id. Each iteration halves the length of a chain, and no step
    collects adjacency lists, so neither long chains nor high-degree nodes become a bottleneck.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("to")
    )
    edges = materialize(edges.filter(col("id") != col("to")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    labelled = nodes.join(edges, "id", "left")
    return labelled.withColumn("component", coalesce("to", "id")).drop("to")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour per ``id``. Every edge points from ``id`` to a smaller ``to``."""
    return edges.groupBy("id").agg(F.min("to").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    next_hops = _min_neighbours(edges).withColumnRenamed("id", "to")
    joined = join_summary(edges, next_hops, ["to"], "left")
    return joined.select("id", coalesce("least", "to").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("to") == col("least"), col("id")).otherwise(col("to"))
    joined = join_summary(edges, _min_neighbours(edges), ["id"])
    return joined.select(source.alias("id"), col("least").alias("to")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("to", "id")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()
