"""Tests for analytics edge cases and the accuracy of approximate results."""

import bisect
from collections import defaultdict

import pytest

from marketframe.analytics import (
    backtest,
    currency,
    gaps,
    queries,
    risk,
    rollups,
    technical,
)
from marketframe.models.staging import clean_assets, clean_fx_rates
from marketframe.plain_sql import load_statement
from marketframe.session import override_conf
from marketframe.sources.schemas import ASSETS, RATES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_asset,
    make_candle,
    make_df,
    hour,
    collect_in_time_order,
    make_rate,
    collect_sorted_rows,
    run_sql,
    make_candle_payload,
    make_candle_series,
    valid,
)


def test_invalid_candle_counts_as_gap_and_is_forward_filled():
    candles = valid(make_candle_series("A", [1, None, 0, 4]))
    assert collect_sorted_rows(gaps.candle_gaps(candles)) == [
        ("A", hour(1), hour(2), 2, 1.0, 4.0)
    ]
    filled = gaps.fill_candle_gaps(candles)
    assert collect_in_time_order(filled, "high_price") == [1, 1, 1, 4]
    assert collect_in_time_order(filled, "volume_crypto") == [1, 0, 0, 1]


def test_refetch_requests_cover_all_missing_hours_within_page_size():
    present_hours = {0, 2, 4, 30, 31, 33}
    candle_gaps = gaps.candle_gaps(
        valid([make_candle("A", n, 1.0) for n in present_hours])
    )
    requests = collect_sorted_rows(
        gaps.build_refetch_requests(candle_gaps, page_size=10).drop("symbol")
    )
    requested = {
        start + 3_600_000 * n for start, length, _ in requests for n in range(length)
    }
    missing = {make_candle_payload(n)[0] for n in range(33) if n not in present_hours}
    assert missing <= requested and max(length for _, length, _ in requests) == 10
    assert sum(hours for *_, hours in requests) == len(missing)


def test_last_positive_rate_is_forward_filled_but_not_backfilled():
    candles = valid([make_candle("A", 24 * n, 2.0) for n in (0, 1, 2, 400)])
    fx_rates = clean_fx_rates(
        make_df(
            RATES,
            [
                make_rate(1, 10.0),
                make_rate(2, 0.0),
                make_rate(3, 20.0),
                make_rate(None, 5.0),
            ],
        )
    )
    converted = currency.convert_with_last_rate(candles, fx_rates)
    assert collect_in_time_order(converted, "price_ngn") == [None, 20, 20, 40]
    assert collect_in_time_order(converted, "rate_age_days") == [None, 0, 1, 397]


def test_max_drawdown_uses_earliest_peak_and_trough():
    rows = make_candle_series("TWICE", [4, 3, 4, 2, 2, 4, 2, 5]) + make_candle_series(
        "OPEN", [2, 4, 1]
    )
    assert collect_sorted_rows(
        risk.compute_max_drawdown(valid(rows + make_candle_series("RISING", [1, 1, 2])))
    ) == [
        ("OPEN", 0.75, hour(1), hour(2), None),
        ("RISING", 0.0, None, None, None),
        ("TWICE", 0.5, hour(0), hour(3), hour(5)),
    ]


def test_market_beta_handles_leveraged_pegged_and_short_series():
    closes = [1 + n * n % 7 for n in range(25)]
    rows = make_candle_series("AUSDT", closes) + make_candle_series(
        "LEVERED", [c * c for c in closes]
    )
    rows += make_candle_series("PEGGED", [1] * 25) + make_candle_series(
        "SHORT", closes[:24]
    )
    assets = clean_assets(
        make_df(ASSETS, [make_asset("A", 3), make_asset("B", 3), make_asset("0", None)])
    )
    assert_rows(
        risk.compute_market_beta(valid(rows), assets),
        [("AUSDT", 24, 1.0, 1.0), ("LEVERED", 24, 2.0, 1.0), ("PEGGED", 24, 0.0, None)],
    )


def test_top_movers_break_ties_by_symbol_and_exclude_unchanged_pairs():
    closes = {"B": 4, "A": 4, "C": 3, "FLAT": 2, "DOWN": 1}
    candles = valid(
        [
            row
            for symbol, close in closes.items()
            for row in make_candle_series(symbol, [2, close])
        ]
    )
    movers = rollups.rank_daily_top_movers(
        candles, clean_assets(make_df(ASSETS, [])), n=2
    )
    assert collect_sorted_rows(movers, "side", "place", "symbol") == [
        ("gainer", 1, "A"),
        ("gainer", 2, "B"),
        ("loser", 1, "DOWN"),
    ]


def test_time_windows_exclude_rows_at_least_one_week_old():
    candles = valid(
        [make_candle("A", n, c) for n, c in {0: 9, 167: 3, 168: 1, 90_000: 5}.items()]
    )
    signals = technical.compute_time_window_signals(candles)
    assert collect_in_time_order(signals, "moving_avg_7d_usd") == [9, 6, 2, 5]
    assert collect_in_time_order(signals, "rsi_14h") == [100, 100, 0, 100]


def test_macd_preserves_ema_state_across_arrow_batches(spark):
    rows = [
        row
        for n in range(1, 40)
        for row in make_candle_series(f"P{n}", [1 + k % 5 for k in range(n)])
    ]
    single_batch_rows = collect_sorted_rows(technical.macd_signals(valid(rows)))
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert (
            collect_sorted_rows(technical.macd_signals(valid(rows)))
            == single_batch_rows
        )


def test_smoothed_rsi_is_seeded_with_simple_averages():
    smoothed = technical.compute_smoothed_rsi(
        valid(make_candle_series("A", [1, 4, 3, None, 3])), period=2
    )
    assert collect_in_time_order(smoothed, "avg_gain") == [None, None, 1.5, 0.75]
    assert collect_in_time_order(smoothed, "rsi") == [None, None, 75, 75]


def test_volume_spike_requires_24_prior_rows_and_uses_their_lower_median():
    volumes = [1] * 12 + [9] * 12 + [5, 20]
    candles = valid(
        [make_candle("A", n, 1.0, volume=volume) for n, volume in enumerate(volumes)]
    )
    assert collect_sorted_rows(technical.detect_volume_spikes(candles)) == [
        ("A", hour(24), 5.0, 1.0, 5.0)
    ]


def test_backtest_has_no_lookahead_bias():
    result = backtest.backtest_trend_strategy(
        valid(make_candle_series("A", [10, 20, 30, 15, 5])), fee=0.1
    )
    assert_rows(result, [("A", 5, 2, 2, 15 / 20 * 0.9 * 0.9 - 1, -0.5)])


def test_volatility_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    volatility_expr = "(high_price - low_price) / open_price"
    _, rows = run_sql(
        f"SELECT symbol, {volatility_expr} FROM ({load_statement('valid_candles')})",
        data_dir,
    )
    values_by_symbol = defaultdict(list)
    for symbol, value in sorted(rows, key=lambda row: row[1]):
        values_by_symbol[symbol].append(value)
        values_by_symbol[None].append(value)

    quantile_rows = collect_sorted_rows(queries.volatility_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in quantile_rows} == {
        s: len(v) for s, v in values_by_symbol.items()
    }
    for symbol, n, *estimates in quantile_rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            values = values_by_symbol[symbol]
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            closest_rank = min(max(quantile * n, min_rank), max_rank)
            assert min_rank <= max_rank and closest_rank == pytest.approx(
                quantile * n, abs=0.002 * n + 1
            )


def test_comoving_pair_search_has_full_recall_on_sample_data(spark, data_dir):
    assert_matches_sql(
        queries.comoving_pairs(spark, data_dir), "all_comoving_pairs", data_dir
    )
