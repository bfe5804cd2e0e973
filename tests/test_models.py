"""Tests for the staging models and marts against hand-calculated results."""

import random

import pytest

from marketframe.models.marts import ASSET_MART, RATE_MART
from marketframe.models.project import Models
from marketframe.sources.csv_export import export_csv, read_export
from marketframe.sources.schemas import ASSETS, CANDLES, RATES
from tests.support import (
    assert_rows,
    make_asset,
    make_candle,
    day,
    make_df,
    hour,
    collect_in_time_order,
    make_rate,
    collect_sorted_rows,
    make_candle_series,
)


def make_models(candles=(), rates=(), assets=()) -> Models:
    return Models(
        make_df(CANDLES, candles), make_df(RATES, rates), make_df(ASSETS, assets)
    )


def test_deduplication_keeps_entire_latest_row_and_groups_null_keys():
    stored_rows = [
        make_candle("A", 0, 9.0, close_time=hour(0.5)),
        make_candle("A", 0, 2.0, volume=None),
        make_candle("A", 0, 1.0),
        make_candle("A", 0, 8.0, close_time=None),
        make_candle("a ", 0, 3.0),
        make_candle(None, None, 4.0),
        make_candle(None, None, 5.0),
    ]
    assert collect_sorted_rows(
        make_models(stored_rows).stg_crypto_prices,
        "symbol",
        "price_usd",
        "volume_crypto",
    ) == [
        ("A", 2.0, None),
        ("a ", 3.0, 1.0),
        (None, 5.0, 1.0),
    ]


def test_signals_for_short_series_with_gap_and_missing_rate():
    ohlc_by_hour = {
        22: (100, 101, 99, 100),
        23: (100, 103, 99, 102),
        24: (100, 102, 100, 101),
    }
    ohlc_by_hour |= {25: (0, 104, 0, 104), 29: (104, 104, 104, 104)}
    stored_rows = [
        make_candle("AUSDT", n, close, open=open_price, high=high, low=low)
        for n, (open_price, high, low, close) in ohlc_by_hour.items()
    ]
    signals_df = make_models(
        stored_rows, [make_rate(0, 1500.0)], [make_asset("A")]
    ).fct_crypto_signals
    assert_rows(
        signals_df.drop("symbol", "price_usd", "usd_ngn_rate", "volume_crypto"),
        [
            ("A", hour(22), 150_000.0, 100.0, 0.02, 100.0, "Bearish"),
            ("A", hour(23), 153_000.0, 101.0, 0.04, 100.0, "Bullish"),
            ("A", hour(24), None, 101.0, 0.02, 200 / 3, "Bearish"),
            ("A", hour(25), None, 101.75, None, 250 / 3, "Bullish"),
            ("A", hour(29), None, 102.2, 0.0, 250 / 3, "Bullish"),
        ],
    )


def test_moving_average_window_spans_168_rows():
    signals_df = make_models(make_candle_series("A", range(1, 201))).fct_crypto_signals
    averages = collect_in_time_order(signals_df, "moving_avg_7d_usd")
    assert (averages[0], averages[167], averages[168], averages[199]) == (
        1,
        84.5,
        85.5,
        116.5,
    )


def test_loss_drops_out_of_rsi_window_after_14_rows():
    signals_df = make_models(
        make_candle_series("A", [10] + [9] * 16)
    ).fct_crypto_signals
    assert collect_in_time_order(signals_df, "rsi_14h") == [100] + [0] * 14 + [100] * 2


def test_pegged_price_is_never_bullish_even_after_extreme_outlier():
    signals_df = make_models(
        make_candle_series("A", [1e15] + [0.9999] * 400)
    ).fct_crypto_signals
    assert set(collect_in_time_order(signals_df, "trend_signal")) == {"Bearish"}
    assert collect_in_time_order(signals_df, "moving_avg_7d_usd")[168] == pytest.approx(
        0.9999, rel=1e-14
    )


def test_null_prices_count_toward_window_frame_and_null_timestamps_sort_last():
    stored_rows = [
        make_candle(None, n, c)
        for n, c in [(0, None), (1, 4.0), (2, None), (None, 2.0)]
    ]
    signals_df = make_models(stored_rows).fct_crypto_signals
    assert collect_in_time_order(signals_df, "moving_avg_7d_usd") == [None, 4, 4, 3]
    assert collect_in_time_order(signals_df, "rsi_14h") == [100] * 4


def test_signals_preserve_keys_stay_in_range_and_are_independent_of_partitioning():
    rng = random.Random(1)
    closes = [None, 0.0, -2.0, 1e-9, 0.1, 0.3, 7e9]
    stored_rows = [
        make_candle(
            rng.choice(["AUSDT", "B", None]), rng.randrange(300), rng.choice(closes)
        )
        for _ in range(2_000)
    ]
    lookups = make_df(RATES, [make_rate(0, 1.0), make_rate(0, 2.0)]), make_df(
        ASSETS, [make_asset("A")]
    )
    single_partition_df, multi_partition_df = (
        Models(make_df(CANDLES, rows).repartition(n), *lookups).fct_crypto_signals
        for rows, n in [(stored_rows, 1), (stored_rows[::-1], 7)]
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    assert single_partition_df.filter("rsi_14h BETWEEN 0 AND 100").count() == len(
        {row[:2] for row in stored_rows}
    )


def test_rate_change_is_computed_across_date_gaps_but_not_null_rates():
    rates = [
        (0, 1500.0),
        (1, 1502.5),
        (1, None),
        (3, 1499.0),
        (4, None),
        (5, 0.0),
        (None, 7.0),
    ]
    history_df = make_models(rates=[make_rate(*row) for row in rates]).fct_fx_rates
    assert collect_sorted_rows(history_df, "fx_date", "rate_change") == [
        (day(0), None),
        (day(1), 2.5),
        (day(3), -3.5),
        (day(4), None),
        (day(5), None),
        (None, 7.0),
    ]


def test_is_top_5_uses_stored_rank():
    ranks = {"A": 5, "B": 5, "C": 6, "D": None}
    dimension_df = make_models(
        assets=[make_asset(*symbol_rank) for symbol_rank in ranks.items()]
    ).dim_coins
    assert [
        is_top_5
        for _, is_top_5 in collect_sorted_rows(dimension_df, "symbol", "is_top_5")
    ] == [True] * 2 + [False] * 2


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    # Synthetic names, each covering an edge case for CSV writers or readers.
    names = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "end\\",
        " padded ",
        "\t",
        "#hash",
        "null",
    ]
    names += [
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "end\r",
        "\x00",
        "﻿mark",
        "ø₿🙂",
        "x" * 300_000,
    ]
    rows = [(name, name, n, None, n < 5) for n, name in enumerate(names)]
    export_csv(make_df(ASSET_MART, rows), str(tmp_path))
    assert_rows(read_export(spark, str(tmp_path), ASSET_MART.ddl), rows)


def test_csv_export_overwrites_previous_export_and_preserves_precision(spark, tmp_path):
    rows = [
        (day(0), 0.1 + 0.2, 5e-324),
        (day(1), 0.0, -1.7976931348623157e308),
        (None, None, None),
    ]
    export_csv(make_df(RATE_MART, [(day(9), 1.0, 1.0)]), str(tmp_path))
    export_csv(make_df(RATE_MART, rows), str(tmp_path))
    assert collect_sorted_rows(read_export(spark, str(tmp_path), RATE_MART.ddl)) == rows


def test_csv_export_writes_header_empty_nulls_and_lowercase_booleans(tmp_path):
    export_csv(
        make_df(ASSET_MART, [("AUSDT", "", None, "a.png", True)]).coalesce(1),
        str(tmp_path),
    )
    (csv_path,) = tmp_path.glob("*/*.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(ASSET_MART.columns),
        "AUSDT,,,a.png,true",
    ]
