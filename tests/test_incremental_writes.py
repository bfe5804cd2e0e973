"""Tests that revising one historical candle among many pairs rewrites only affected partitions."""

import re

import pytest

from marketframe.loading.candles import upsert_candles
from marketframe.models.marts import PRICE_MART
from marketframe.models.project import Models
from marketframe.models.signals import SIGNAL_MART
from marketframe.models.staging import clean_fx_rates
from marketframe.plans import maintain
from marketframe.sources.schemas import ASSETS, CANDLE_PAGES, CANDLES, RATES
from marketframe.sources.table import create_scratch_table
from marketframe.streaming.pages import LiveCandles
from marketframe.streaming.prices import LivePriceHistory, LiveSignals
from tests.support import (
    assert_rows,
    make_candle,
    make_df,
    write_parquet,
    make_candle_page,
    make_rate,
    collect_sorted_rows,
    make_candle_payload,
)

PAIRS = [f"P{n}" for n in range(40)]
HOURS = [*range(200), 1_000]
HISTORY = [make_candle(pair, n, 1.0) for pair in PAIRS for n in HOURS]
BATCHES_BY_TABLE = {
    CANDLES: [HISTORY, [make_candle("P7", 3, 2.0)]],
    CANDLE_PAGES: [
        [
            make_candle_page(n, pair, [make_candle_payload(offset) for offset in HOURS])
            for n, pair in enumerate(PAIRS)
        ],
        [make_candle_page(99, "P7", [make_candle_payload(3, "2")])],
    ],
}


def get_changed_partitions(table, paths_before) -> tuple[int, list[str]]:
    """Return the bucket count and sorted periods of added or removed partition directories."""
    assert (
        len({re.search(r"bucket=\d+", path)[0] for path in paths_before})
        == table.spec.buckets
    )
    changed_paths = set(paths_before) ^ set(table.current_folders())
    buckets, periods = zip(
        *re.findall(r"bucket=(\d+)/period=(.*)", "\n".join(changed_paths))
    )
    return len(set(buckets)), sorted(set(periods))


def test_upsert_and_signal_update_rewrite_only_affected_partitions(spark):
    lookups = make_df(RATES, []), make_df(ASSETS, [])
    candles = create_scratch_table(spark, CANDLES)
    mart = create_scratch_table(spark, SIGNAL_MART)
    mart.replace(
        Models(candles.replace(make_df(CANDLES, HISTORY)), *lookups).fct_crypto_signals
    )
    paths_before = {table: table.current_folders() for table in (candles, mart)}

    revised = upsert_candles(
        candles, make_df(CANDLE_PAGES, BATCHES_BY_TABLE[CANDLE_PAGES][1])
    )
    maintain.update_signals(mart, candles, revised, *lookups)
    assert get_changed_partitions(candles, paths_before[candles]) == (1, ["2024-12-30"])
    assert get_changed_partitions(mart, paths_before[mart]) == (
        1,
        ["2024-12-30", "2025-01-06"],
    )
    assert_rows(mart.read(), Models(candles.read(), *lookups).fct_crypto_signals)


@pytest.mark.parametrize(
    "kind, weeks",
    [
        (LiveCandles, ["2024-12-30"]),
        (LivePriceHistory, ["2024-12-30"]),
        (LiveSignals, ["2024-12-30", "2025-01-06"]),
    ],
)
def test_streams_rewrite_only_affected_partitions(spark, tmp_path, kind, weeks):
    for spec in (RATES, ASSETS):
        write_parquet(tmp_path, spec, [])
    stream = kind(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    for n, batch in enumerate(BATCHES_BY_TABLE[kind.source]):
        paths_before = stream.table.current_folders()
        write_parquet(landing_dir, kind.source, batch, str(n))
        stream.start(str(landing_dir)).awaitTermination()
    assert get_changed_partitions(stream.table, paths_before) == (1, weeks)
    assert stream.table.read().count() == len(HISTORY)


def test_late_arriving_rate_rewrites_only_its_price_mart_partition(spark):
    mart = create_scratch_table(spark, PRICE_MART)
    rates = [make_rate(0, 10.0)]
    models = Models(
        make_df(CANDLES, HISTORY), make_df(RATES, rates), make_df(ASSETS, [])
    )
    mart.replace(models.fct_price_history)
    paths_before = mart.current_folders()
    restated = maintain.restate_prices(
        mart, clean_fx_rates(make_df(RATES, [*rates, make_rate(2, 11.0)]))
    )
    assert get_changed_partitions(mart, paths_before) == (1, ["2025-01-03"])
    assert collect_sorted_rows(restated, "close_ngn") == [(11.0,)] * 24 * len(PAIRS)
