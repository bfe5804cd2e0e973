"""Query tests on small synthetic market datasets with hand-calculated expected results.

Each case includes a tie, a null or a gap.
"""

from datetime import date, timedelta
from functools import partial

import pytest

from marketframe.catalog import QUERIES
from marketframe.sources.schemas import INPUTS
from tests.support import (
    make_archive_response,
    assert_rows,
    make_asset,
    make_candle,
    day,
    make_exchange_response,
    hour,
    write_parquet,
    make_listing_page,
    make_candle_page,
    make_rate,
    make_candle_payload,
    make_candle_series,
    text,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

# Four loader runs, at hours 0, 2, 3 and 4. The exchange is unavailable during the third.
TICKERS_BY_RUN_HOUR = {0: "AB", 2: "CA", 3: "", 4: "BC"}
EXCHANGE_RESPONSES = [
    make_exchange_response(n, hour(n), tickers, 200 if tickers else 503)
    for n, tickers in TICKERS_BY_RUN_HOUR.items()
]
LISTINGS = [
    make_listing_page(n, hour(n), tickers or "A")
    for n, tickers in TICKERS_BY_RUN_HOUR.items()
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows; omitted tables are empty."""

    def run_query(name, **rows_by_table):
        for spec in INPUTS:
            write_parquet(tmp_path, spec, rows_by_table.get(spec.name, []))
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def make_trade(trade_id, hour_offset, price=1.0, quantity=1.0, delay=0) -> tuple:
    return (
        trade_id,
        "A",
        hour(hour_offset),
        price,
        quantity,
        hour(hour_offset) + timedelta(seconds=delay),
    )


def test_latest_signals(run):
    superseded_candle = make_candle("AUSDT", 72, 9.0, close_time=hour(72))
    candles = [
        make_candle("AUSDT", n, close)
        for n, close in {0: 2.0, 24: 3.0, 72: None}.items()
    ]
    candles += [
        superseded_candle,
        make_candle("BUSDT", 0, 4.0),
        make_candle("BUSDT", 25, 2.0),
        make_candle("X", 0, 1.0),
    ]
    candles += [make_candle("DUSDT", 48 * n, n + 1.0) for n in range(200)]
    candles += [make_candle("DUSDT", 48 * n, None) for n in range(200, 400)]
    coins = [
        make_asset("A"),
        make_asset("B", None),
        make_asset("C", 6),
        make_asset("D", 5),
    ]
    rates = [make_rate(1, 10.0)]
    result = run(
        "latest_signals", raw_klines=candles, raw_fx_rates=rates, target_coins=coins
    )
    expected = [
        ("AUSDT", "A", 1, True, hour(24), 3.0, 30.0, 2.5, 100.0, "Bullish", 0.5),
        ("BUSDT", "B", None, False, hour(25), 2.0, 20.0, 3.0, 0.0, "Bearish", None),
        ("CUSDT", "C", 6, False, *[None] * 7),
        (
            "DUSDT",
            "D",
            5,
            True,
            hour(48 * 199),
            200.0,
            None,
            116.5,
            100.0,
            "Bullish",
            None,
        ),
    ]
    assert_rows(result, expected)


def test_signal_forward_returns(run):
    closes = {
        "A": {0: 10, 24: 12, 48: 9, 96: 1},
        "B": {0: 5, 24: 5},
        "C": {0: 4, 24: 1, 48: 0},
    }
    candles = [
        make_candle(s, n, float(close))
        for s, series in closes.items()
        for n, close in series.items()
    ]
    expected = [
        ("Bearish", "overbought", 3, 3, -0.55 / 3, 0.0, 1 / 3),
        ("Bullish", "overbought", 1, 1, -0.25, -0.25, 0.0),
    ]
    assert_rows(run("signal_forward_returns", raw_klines=candles), expected)


def test_market_breadth(run):
    candles = [
        *make_candle_series("A", [1, 2]),
        make_candle("B", 0, 4.0),
        make_candle("B", 1, 3.0, volume=None),
    ]
    candles += [make_candle("C", 1, None), make_candle("C", 1.5, 7.0)]
    expected = [(hour(0), 2, 0, 0.0, 100.0, 5.0), (hour(1), 2, 1, 0.5, 50.0, 2.0)]
    assert_rows(run("market_breadth", raw_klines=candles), expected)


def test_top_ten_tenures(run):
    expected = [
        ("AUSDT", hour(0), hour(4), 2, 1),
        ("BUSDT", hour(0), hour(2), 1, 2),
        ("BUSDT", hour(4), None, 1, 1),
        ("CUSDT", hour(2), None, 2, 1),
    ]
    assert_rows(
        run(
            "top_ten_tenures",
            exchange_replies=EXCHANGE_RESPONSES,
            listing_pages=LISTINGS,
        ),
        expected,
    )


def test_top_ten_index(run):
    candles = make_candle_series("AUSDT", [10, 12, 6, None, 6]) + make_candle_series(
        "BUSDT", [10, 10, 99, 4, 8]
    )
    feeds = {"exchange_replies": EXCHANGE_RESPONSES, "listing_pages": LISTINGS}
    expected = [
        (hour(1), 2, 0.1, 110.0),
        (hour(2), 1, -0.5, 55.0),
        (hour(4), 1, 1.0, 110.0),
    ]
    assert_rows(run("top_ten_index", raw_klines=candles, **feeds), expected)


def test_turnover_rollup(run):
    candles = [make_candle("A", 0, 2.0), make_candle("A", 24, 3.0)]
    candles += [make_candle("B", 744, 5.0), make_candle("B", 0, None)]
    expected = [
        ("A", JANUARY, 2, 5.0, 20.0, 1),
        ("A", None, 2, 5.0, 20.0, 1),
        ("B", FEBRUARY, 1, 5.0, None, 1),
        ("B", None, 1, 5.0, None, 1),
        (None, JANUARY, 2, 5.0, 20.0, 1),
        (None, FEBRUARY, 1, 5.0, None, 1),
        (None, None, 3, 10.0, 20.0, 2),
    ]
    assert_rows(
        run("turnover_rollup", raw_klines=candles, raw_fx_rates=[make_rate(0, 10.0)]),
        expected,
    )


def test_local_return_split(run):
    candles = [
        make_candle("A", 24 * n, close) for n, close in enumerate([9.0, 2.0, 3.0, 7.0])
    ]
    rates = [
        make_rate(0, 0.0),
        make_rate(1, 100.0),
        make_rate(2, 110.0),
        make_rate(3, None),
    ]
    candles.append(make_candle("B", 24, 1.0))
    result = run("local_return_split", raw_klines=candles, raw_fx_rates=rates)
    assert_rows(result, [("A", JANUARY, hour(24), hour(48), 0.5, 0.1, 0.65)])


def test_daily_candles(run):
    candles = [
        *make_candle_series("A", [2, None, 5, 1, 3]),
        make_candle("A", 23, None),
        make_candle("A", 24, 4.0),
    ]
    expected = [
        ("A", day(0), 2.0, 5.0, 1.0, 3.0, 4.0, 4, 30.0),
        ("A", day(1), 4.0, 4.0, 4.0, 4.0, 1.0, 1, None),
    ]
    assert_rows(
        run("daily_candles", raw_klines=candles, raw_fx_rates=[make_rate(0, 10.0)]),
        expected,
    )


def test_multi_currency_closes(run):
    newer_response = (
        2,
        day(0),
        200,
        hour(2),
        text({"usd": {"ngn": 10, "qbl": 0.5, "xxa": None, "xxb": 0}}),
    )
    candles = [*make_candle_series("A", [1, 2]), make_candle("A", 24, 3.0)]
    responses = [make_archive_response(1, 0, 7), newer_response]
    result = run(
        "multi_currency_closes", raw_klines=candles, fx_archive_replies=responses
    )
    expected = [
        ("A", day(0), "ngn", 2.0, 10.0, 20.0),
        ("A", day(0), "qbl", 2.0, 0.5, 1.0),
    ]
    assert_rows(result, expected)


def test_top_asset_correlation(run):
    candles = make_candle_series("AUSDT", [1, 2] * 14) + make_candle_series(
        "BUSDT", [4, 2, None, 2] + [4, 2] * 12
    )
    candles += make_candle_series("FLATUSDT", [1] * 25) + make_candle_series(
        "UNRANKEDUSDT", [1, 2] * 14
    )
    coins = [
        make_asset("A"),
        make_asset("B"),
        make_asset("FLAT"),
        make_asset("UNRANKED", None),
    ]
    result = run("top_asset_correlation", raw_klines=candles, target_coins=coins)
    assert_rows(result, [("AUSDT", "BUSDT", 25, -1.0), ("AUSDT", "FLATUSDT", 24, None)])


def test_stale_rates(run):
    result = run(
        "stale_rates",
        raw_klines=[
            *make_candle_series("A", [2, 3]),
            make_candle("A", 24, 4.0),
            make_candle("A", 48, 5.0),
        ],
        raw_fx_rates=[
            make_rate(0, 9.0),
            make_rate(1, None),
            make_rate(2, 10.0),
            make_rate(3, 11.0),
        ],
        fx_archive_replies=[make_archive_response(n, n, 10) for n in range(5)],
    )
    expected = [
        (day(0), 9.0, 10.0, 2, 5.0, 5.0),
        (day(1), None, 10.0, 1, 4.0, 40.0),
        (day(3), 11.0, 10.0, 0, 0.0, 0.0),
    ]
    assert_rows(result, expected)


def test_trade_delays(run):
    trades = [
        make_trade(n, 0.5, None, delay=delay)
        for n, delay in enumerate([60, 61, 3_601, 86_401])
    ]
    result = run("trade_delays", trade_ticks=[*trades, trades[0], make_trade(9, 2)])
    assert_rows(
        result,
        [(hour(0), 4, 0.25, 0.5, 0.75, 86_401.0), (hour(2), 1, 1.0, 1.0, 1.0, 0.0)],
    )


def test_trades_outside_candles(run):
    trades = [
        make_trade(n, 0.5, price)
        for n, price in enumerate([0.5, 1.0, 3.0, 3.5, None, 0.0])
    ]
    candles = [make_candle("A", 0, 2.0, low=1.0, high=3.0)]
    trades.append(make_trade(9, 1))
    result = run("trades_outside_candles", raw_klines=candles, trade_ticks=trades * 2)
    expected = [
        (0, "A", hour(0.5), 0.5, 1.0, 3.0, "below"),
        (3, "A", hour(0.5), 3.5, 1.0, 3.0, "above"),
    ]
    assert_rows(result, expected)


def test_stream_sliding_vwap(run):
    trades = [
        make_trade(1, 23.5, 2.0),
        make_trade(2, 24, 6.0, quantity=3.0),
        make_trade(3, 24.1, None),
    ]
    windows = dict.fromkeys([22.75, 23], (1, 1.0, 2.0))
    windows |= dict.fromkeys([23.25, 23.5], (2, 4.0, 5.0))
    windows |= dict.fromkeys([23.75, 24], (1, 3.0, 6.0))
    expected = [
        ("A", hour(start), hour(start + 1), *totals)
        for start, totals in windows.items()
    ]
    assert_rows(run("stream_sliding_vwap", trade_ticks=trades * 2), expected)


def test_macd_signals(run):
    """A rise of 351 moves the fast and slow EMAs by 2/13 and 2/27 of it, and the signal by 28/5."""
    expected = [
        ("A", hour(0), 1.0, 1.0, 0.0, 0.0),
        ("A", hour(2), 55.0, 27.0, 28.0, 5.6),
    ]
    assert_rows(
        run("macd_signals", raw_klines=make_candle_series("A", [1, None, 352])),
        expected,
    )


def test_trend_runs(run):
    expected = [
        ("A", hour(0), hour(1), "Bearish", 2, 1.0),
        ("A", hour(2), hour(4), "Bullish", 2, -0.75),
        ("A", hour(5), hour(5), "Bearish", 1, None),
    ]
    assert_rows(
        run("trend_runs", raw_klines=make_candle_series("A", [2, 2, 4, None, 5, 1])),
        expected,
    )


def test_rsi_alerts(run):
    """Gains of 7 and losses of 3 give an RSI of exactly 70, which is still neutral."""
    candles = make_candle_series("A", [50] * 13 + [57, 54, None, 56, 17])
    expected = [
        ("A", hour(16), "overbought", "neutral", 56.0, 75.0),
        ("A", hour(17), "oversold", "overbought", 17.0, 100 * 9 / 51),
    ]
    assert_rows(run("rsi_alerts", raw_klines=candles), expected)


def test_daily_order_flow(run):
    def make_flow_payload(
        hour_offset, quote_volume, num_trades, taker_buy_quote_volume
    ):
        return [
            *make_candle_payload(hour_offset)[:7],
            quote_volume,
            num_trades,
            "0",
            taker_buy_quote_volume,
            "0",
        ]

    make_page = partial(make_candle_page, symbol="A", fetched=0)
    pages = [
        make_page(
            1,
            body=[
                make_flow_payload(0, "1", 1, "1"),
                make_flow_payload(1, "9", 9, "9"),
                make_flow_payload(2, 30, "1", 5.0),
            ],
        ),
        make_page(
            2,
            body=[
                make_flow_payload(0, "70", 3, "20"),
                make_flow_payload(1, "9", 1.5, "9"),
                make_flow_payload(3, "-1", 1, "1"),
            ],
        ),
        make_page(
            3,
            body=[
                make_flow_payload(24, "0", 0, "0"),
                make_flow_payload(48, None, 1, "1"),
            ],
        ),
    ]
    expected = [
        ("A", day(0), 2, 4, 100.0, 25.0, 0.25, 25.0),
        ("A", day(1), 1, 0, 0.0, 0.0, None, None),
    ]
    assert_rows(run("daily_order_flow", kline_pages=pages * 2), expected)
