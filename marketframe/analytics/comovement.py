"""Find pairs with nearly identical hourly returns, such as an asset and its wrapped tokens.

Series are compared by cosine similarity over all hours, with missing returns treated as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size, struct, when

from marketframe.analytics.returns import compute_hourly_returns
from marketframe.functions.times import epoch_hour
from marketframe.operators.keyed import join_summary
from marketframe.operators.similarity import CosineSearch

MIN_SIMILARITY = 0.9
MIN_RETURNS = 168

# False-negative probability at the similarity threshold. A rare miss is acceptable when listing
# matches, but a single missing edge could split a connected component.
_PAIR_MISS_PROBABILITY = 1e-4
_EDGE_MISS_PROBABILITY = 1e-12


def find_comoving_pairs(
    candles: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the detected pairs of co-moving symbols with their exact cosine similarity."""
    search = CosineSearch(
        build_return_vectors(candles), min_similarity, _PAIR_MISS_PROBABILITY
    )
    return search.pairs().withColumnsRenamed({"a": "symbol_a", "b": "symbol_b"})


def find_comovement_groups(
    candles: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Group co-moving symbols into connected components, each labelled by its smallest symbol.

    Candidates are generated by hashing because an all-pairs comparison would not scale. There are
    no false edges. A true edge is missed with probability at most 1e-12, less as similarity rises.
    """
    groups = CosineSearch(
        build_return_vectors(candles), min_similarity, _EDGE_MISS_PROBABILITY
    ).groups()
    members = groups.withColumnsRenamed({"id": "symbol", "component": "group_symbol"})
    sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return join_summary(members, sizes, ["group_symbol"]).select(
        *members.columns, "group_size"
    )


def build_return_vectors(candles: DataFrame) -> DataFrame:
    """Build a sparse hour-indexed vector per pair with at least a week of returns, not all zero."""
    hour = epoch_hour("price_timestamp")
    vector_entry = struct(hour.alias("dims"), col("log_return").alias("values"))
    return (
        compute_hourly_returns(candles)
        .groupBy(col("symbol").alias("id"))
        .agg(
            count("*").alias("n_returns"),
            collect_list(when(col("log_return") != 0, vector_entry)).alias("moves"),
        )
        .filter((col("n_returns") >= MIN_RETURNS) & (size("moves") > 0))
        .select("id", "moves.dims", "moves.values")
    )
