"""Tests for the generic operators, forcing code paths normally used only for very large groups."""

import random
import statistics

import numpy as np
import pyarrow as pa
import pytest

from marketframe.analytics import screening
from marketframe.models.signals import with_signals
from marketframe.models.staging import clean_candles, rename_candles
from marketframe.operators import vector_batches
from marketframe.operators.as_of import as_of_join, build_scd2_history
from marketframe.operators.components import label_components
from marketframe.operators.median import exact_median
from marketframe.operators.series import SeriesWindows
from marketframe.operators.similarity import CosineSearch, choose_lsh_params
from marketframe.sources.schemas import CANDLES
from tests.support import (
    assert_rows,
    make_candle,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_candle_series,
)


@pytest.fixture(scope="module")
def dense_series():
    """Return two series at 20-second intervals (one with a null symbol) and one short series."""
    rng = random.Random(2)
    rows = [
        make_candle(symbol, open_hour, rng.choice([None, *range(1, 20)]))
        for symbol in ("HOT", None)
        for open_hour in [*(n / 180 for n in range(700)), None]
    ]
    return clean_candles(
        make_df(CANDLES, rows + make_candle_series("SHORT", [3, 1, 2]))
    )


def test_chunked_signals_match_unchunked_signals(dense_series):
    chunked_df = with_signals(dense_series, SeriesWindows(dense_series, chunk_rows=100))
    assert "chunk" in get_physical_plan(chunked_df)
    assert_rows(
        chunked_df,
        with_signals(dense_series, SeriesWindows(dense_series)),
        rel=0,
        abs_tol=0,
    )


@pytest.mark.parametrize("analysis", [screening.trend_runs, screening.rsi_alerts])
def test_trend_runs_and_alerts_span_chunk_boundaries(dense_series, analysis):
    unchunked_windows = SeriesWindows(dense_series)
    chunked_windows = SeriesWindows(dense_series, chunk_rows=7)
    signals_df = screening.compute_priced_signals(dense_series, unchunked_windows)
    assert_rows(
        analysis(signals_df, chunked_windows), analysis(signals_df, unchunked_windows)
    )


def test_only_long_series_are_materialized(spark, dense_series):
    chunked_df = with_signals(dense_series, SeriesWindows(dense_series, chunk_rows=100))
    materialized_df = spark.read.parquet(
        *(path for path in chunked_df.inputFiles() if "series" in path)
    )
    assert set(collect_sorted_rows(materialized_df, "symbol")) == {("HOT",), (None,)}


def test_many_duplicates_of_few_timestamps_do_not_trigger_chunking():
    stored_df = make_df(CANDLES, make_candle_series("A", [1, 2]) * 100)
    windows = SeriesWindows(rename_candles(stored_df), chunk_rows=10)
    assert "chunk" not in get_physical_plan(
        with_signals(clean_candles(stored_df), windows)
    )


@pytest.mark.parametrize("bins", [8, 10_000])
def test_medians_are_exact_regardless_of_pass_count(bins):
    rng = random.Random(4)
    groups = {
        f"size{n}": [rng.lognormvariate(0, 2) for _ in range(n)]
        for n in (1, 2, 99, 500)
    }
    groups["tied"] = [100.0] * 300 + [1.0] * 200
    groups["split"] = [-1e300] * 50 + [1e-300] * 50
    groups["few_values"] = [float(rng.randrange(4)) for _ in range(200)]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        make_df("name string, x double", rows), ["name"], "x", bins
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_connected_components_span_long_chains_and_hubs():
    chain = random.Random(6).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, n) for n in range(200, 299)), (400, 400)]
    nodes = [*chain, *range(200, 300), 400, 500]
    components_df = label_components(
        make_df("id int", zip(nodes)), make_df("a int, b int", edges)
    )
    assert dict(collect_sorted_rows(components_df)) == {
        n: n // 100 * 100 for n in nodes
    }


@pytest.fixture(scope="module")
def vectors():
    """Return a dense cluster (a third of the vectors), a slowly rotating chain and singletons."""
    normal = np.random.default_rng(8).standard_normal
    cluster = normal(300) + 0.2 * normal((60, 300))
    angles = np.arange(8)[:, None] * 0.35
    chain = np.cos(angles) * normal(300) + np.sin(angles) * normal(300)
    return np.vstack([cluster, chain, normal((112, 300))])


def make_cosine_search(vectors, tile) -> CosineSearch:
    rows = [
        (f"{n:03}", list(range(-20, 280)), values) for n, values in enumerate(vectors)
    ]
    sparse_df = make_df("id string, dims array<bigint>, values array<double>", rows)
    return CosineSearch(sparse_df, threshold=0.9, miss_chance=1e-9, tile=tile)


def test_cosine_search_matches_brute_force_with_skewed_buckets(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = [
        (f"{a:03}", f"{b:03}", similarities[a, b])
        for a, b in np.argwhere(similarities >= 0.9)
    ]
    assert_rows(make_cosine_search(vectors, tile=16).pairs(), expected)


def test_lsh_false_negative_rate_at_threshold_is_within_limit():
    trials = 4_000
    threshold = 0.9
    max_miss_rate = 0.05
    planes, _ = np.linalg.qr(
        np.random.default_rng(12).standard_normal((trials, 400, 2))
    )
    left_vectors = planes[..., 0]
    right_vectors = planes @ [threshold, np.sqrt(1 - threshold**2)]

    def sketch_vectors(values):
        columns = {
            "id": range(trials),
            "dims": [np.arange(400)] * trials,
            "values": list(values),
        }
        (sketch_batch,) = vector_batches.compute_sketches([pa.record_batch(columns)])
        return np.array(sketch_batch["sketch"].to_pylist())

    masks, max_hamming_distance = choose_lsh_params(100_000, threshold, max_miss_rate)
    differing_bits = sketch_vectors(left_vectors) ^ sketch_vectors(right_vectors)
    shares_bucket = (~(differing_bits[:, None] & masks).any(axis=2)).any(axis=1)
    within_distance = (
        np.unpackbits(differing_bits.view(np.uint8), axis=1).sum(axis=1)
        <= max_hamming_distance
    )
    assert 0 < np.mean(~(shares_bucket & within_distance)) <= max_miss_rate


def test_large_cluster_and_chain_each_form_one_group(vectors):
    expected_group_ids = [0] * 60 + [60] * 8 + list(range(68, 180))
    groups_df = make_cosine_search(vectors, tile=16).groups()
    assert collect_sorted_rows(groups_df) == [
        (f"{n:03}", f"{group_id:03}") for n, group_id in enumerate(expected_group_ids)
    ]


def test_as_of_join_matches_latest_record_at_or_before_timestamp():
    events_df = make_df(
        "key string, t int", [("a", 0), ("a", 1), ("a", 4), ("a", 9), ("b", 9)]
    )
    history_df = make_df(
        "key string, since int, value string", [("a", 1, "x"), ("a", 5, None)]
    )
    assert collect_sorted_rows(
        as_of_join(events_df, history_df, ["key"], "t", "since")
    ) == [
        ("a", 0, None, None),
        ("a", 1, 1, "x"),
        ("a", 4, 1, "x"),
        ("a", 9, 5, None),
        ("b", 9, None, None),
    ]


def test_scd2_creates_new_version_when_value_reverts():
    snapshots = [("a", t, value) for t, value in enumerate([None, None, "x", None])]
    history_df = build_scd2_history(
        make_df("key string, t int, value string", snapshots), "key", "t", ["value"]
    )
    assert collect_sorted_rows(history_df.drop("key")) == [
        (0, 2, None, 2),
        (2, 3, "x", 1),
        (3, None, None, 1),
    ]
