"""Boundary-condition tests for the individual load steps."""

import random
from datetime import timedelta

import pytest

from marketframe.feeds.exchange import get_tradable_pairs
from marketframe.feeds.listing import select_top_tradable
from marketframe.loading import assets, candles, rates
from marketframe.loading.page_log import (
    PAGE_LOG,
    build_log_entries,
    select_pages_to_parse,
)
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    ASSETS,
    CANDLE_PAGES,
    CANDLES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
    RATES,
    SPOT_REPLIES,
)
from marketframe.sources.table import create_scratch_table
from tests.support import (
    make_archive_response,
    assert_rows,
    make_asset,
    make_candle,
    day,
    make_exchange_response,
    make_df,
    hour,
    make_listing_page,
    make_candle_page,
    make_rate,
    collect_sorted_rows,
    make_candle_payload,
    make_spot_response,
)


def create_table(spark, spec, rows):
    table = create_scratch_table(spark, spec)
    table.replace(make_df(spec, rows))
    return table


def make_symbols_df(*symbols):
    return make_df("symbol string", [(symbol,) for symbol in symbols])


def get_top_assets(tickers_by_hour):
    runs = [(n, hour(n), tickers) for n, tickers in tickers_by_hour.items()]
    pairs_df = get_tradable_pairs(
        make_df(EXCHANGE_REPLIES, [make_exchange_response(*run) for run in runs])
    )
    return select_top_tradable(
        make_df(LISTING_PAGES, [make_listing_page(*run) for run in runs]), pairs_df
    )


@pytest.mark.parametrize(
    ("rows", "clock", "is_fresh"),
    [
        ([make_asset("A")], hour(23) - timedelta(microseconds=1), True),
        ([make_asset("A")], hour(23), False),
        ([], hour(0), False),
    ],
)
def test_assets_are_fresh_for_less_than_23_hours(rows, clock, is_fresh):
    assert (
        assets.check_freshness(make_df(ASSETS, rows), clock).first().is_fresh
        is is_fresh
    )


def test_refresh_retains_dropped_assets_and_is_skipped_while_fresh(spark):
    table = create_table(spark, ASSETS, [make_asset("A", 1), make_asset("B", 2)])
    assets.refresh_assets(table, get_top_assets({30: ["B", "C"]}), hour(30))
    assets.refresh_assets(table, get_top_assets({40: ["D"]}), hour(40))
    assert collect_sorted_rows(table.read(), "symbol", "rank", "updated_at") == [
        ("A", 1, hour(0)),
        ("B", 1, hour(30)),
        ("C", 2, hour(30)),
    ]


def test_skipped_or_empty_run_does_not_reset_freshness_window():
    runs = {0: ["A"], 22: ["B"], 23: ["A", "C"], 46: [], 47: ["D"]}
    rebuilt_df = assets.replay_asset_refreshes(get_top_assets(runs))
    assert collect_sorted_rows(rebuilt_df, "symbol", "updated_at", "n_refreshes") == [
        ("A", hour(23), 2),
        ("C", hour(23), 1),
        ("D", hour(47), 1),
    ]


@pytest.mark.parametrize(("today", "missing"), [(5, [2, 4]), (0, []), (-3, [])])
def test_finds_missing_dates_through_yesterday(today, missing):
    stored_df = make_df(
        RATES,
        [
            make_rate(0, 1.0),
            make_rate(1, None),
            make_rate(3, 0.0),
            make_rate(None, 1.0),
        ],
    )
    expected = [(day(n), day(n).isoformat()) for n in missing]
    assert (
        collect_sorted_rows(rates.find_missing_dates(stored_df, day(today))) == expected
    )


def test_fx_sync_selects_feed_by_date_and_preserves_existing_rates(spark):
    table = create_table(spark, RATES, [make_rate(0, None)])
    spot_responses = [
        make_spot_response(1, 2, "2"),
        make_spot_response(2, 3, "x"),
        make_spot_response(3, 3, "0"),
    ]
    spot_responses.append(make_spot_response(4, 3, "3"))
    archive_responses = [
        make_archive_response(n, d, 10.0 + n) for n, d in enumerate([-1, 0, 1, 1, 3])
    ]
    available_df = rates.get_available_rates(
        make_df(SPOT_REPLIES, spot_responses),
        make_df(ARCHIVE_REPLIES, archive_responses),
        today=day(3),
    )
    rates.sync_fx_rates(table, available_df)
    assert rates.sync_fx_rates(table, available_df).isEmpty()
    assert_rows(
        table.read(), [make_rate(0, None), make_rate(1, 12.0), make_rate(3, 0.0)]
    )


def test_rate_upsert_replaces_all_rows_for_matching_date(spark):
    table = create_table(
        spark,
        RATES,
        [
            make_rate(0, 1.0),
            make_rate(0, 2.0),
            make_rate(None, 3.0),
            make_rate(None, 3.0),
        ],
    )
    archive_df = make_df(
        ARCHIVE_REPLIES,
        [make_archive_response(1, 0, 7), make_archive_response(2, 0, 6)],
    )
    rates.upsert_fx_rates(table, archive_df)
    rates.upsert_fx_rates(table, archive_df)
    assert_rows(
        table.read(), [make_rate(0, 6.0), make_rate(None, 3.0), make_rate(None, 3.0)]
    )


def test_cursor_is_one_millisecond_after_latest_candle():
    history_df = make_df(
        CANDLES,
        [
            make_candle("A", 0, None),
            make_candle("B", None, 1.0),
            make_candle("C", 5, 1.0),
        ],
    )
    assert collect_sorted_rows(
        candles.load_cursors(make_symbols_df("A", "B"), history_df)
    ) == [
        ("A", hour(0), 1_735_689_600_001),
        ("B", None, 1_735_689_600_000),
    ]


@pytest.mark.parametrize(("limit", "last_hours"), [(2, (3, 1)), (None, (4, 4))])
def test_sync_appends_new_candles_without_updating_existing_rows(
    spark, limit, last_hours
):
    partial_candle = make_candle("A", 1, 9.0)
    table = create_table(spark, CANDLES, [partial_candle])
    payload = [make_candle_payload(n) for n in range(-1, 5)]
    pages_df = make_df(
        CANDLE_PAGES, [make_candle_page(n, s, payload) for n, s in enumerate("ABC")]
    )
    candles.sync_candles(table, make_symbols_df("A", "B"), pages_df, limit)
    new_rows = [make_candle("A", n, 1.0) for n in range(2, last_hours[0] + 1)]
    new_rows += [make_candle("B", n, 1.0) for n in range(last_hours[1] + 1)]
    assert_rows(table.read(), [partial_candle, *new_rows])


def test_logged_page_is_reparsed_only_if_it_has_candles_past_cursor(spark):
    payloads = [
        [make_candle_payload(0), make_candle_payload(1)],
        [make_candle_payload(2), make_candle_payload(0)],
        [],
        "[[cut",
    ]
    page_rows = [
        make_candle_page(n, "A", payload) for n, payload in enumerate(payloads)
    ] + [make_candle_page(9, "X", payloads[0])]
    pages_df = make_df(CANDLE_PAGES, page_rows * 2)
    log_table = create_scratch_table(spark, PAGE_LOG)
    cursors_df = candles.load_cursors(
        make_symbols_df("A"), make_df(CANDLES, [make_candle("A", 1, 1.0)])
    )
    logged_df = log_table.append(
        build_log_entries(select_pages_to_parse(pages_df, cursors_df, log_table.read()))
    )
    assert collect_sorted_rows(logged_df, "reply_id", "defect", "last_open_time") == [
        (0, None, hour(1)),
        (1, None, hour(2)),
        (2, None, None),
        (3, "json", None),
    ]
    assert set(
        collect_sorted_rows(
            select_pages_to_parse(pages_df, cursors_df, log_table.read()), "reply_id"
        )
    ) == {(1,)}


def test_backfill_run_count_is_determined_by_longest_backlog(spark):
    pages = [
        make_candle_page(1, "A", [make_candle_payload(n) for n in range(4)]),
        make_candle_page(2, "B", [make_candle_payload(7)]),
    ]
    table = create_scratch_table(spark, CANDLES)
    runs_df = candles.backfill_candles(
        table, make_symbols_df("A", "B"), make_df(CANDLE_PAGES, pages), limit=2
    )
    assert collect_sorted_rows(runs_df) == [
        ("A", 1, 2, hour(0), hour(1)),
        ("A", 2, 2, hour(2), hour(3)),
        ("B", 1, 1, hour(7), hour(7)),
    ]
    assert table.version() == 2


def test_replay_matches_sequential_page_loads():
    rng, pages, expected = random.Random(5), [], []
    cursors = dict.fromkeys("ABC", 0)
    for reply_id in range(150):
        symbol = rng.choice("ABC")
        hours = [reply_id + rng.randint(-30, 10) for _ in range(rng.randint(0, 8))]
        pages.append(
            make_candle_page(
                reply_id,
                symbol,
                [make_candle_payload(n, pos) for pos, n in enumerate(hours)],
            )
        )
        loaded_closes = {
            n: float(pos) for pos, n in enumerate(hours) if n >= cursors[symbol]
        }
        expected += [
            (symbol, hour(n), reply_id, close) for n, close in loaded_closes.items()
        ]
        cursors[symbol] = max(loaded_closes, default=cursors[symbol] - 1) + 1
    initial_cursors_df = candles.load_cursors(
        make_symbols_df(*cursors), make_df(CANDLES, [])
    )
    replayed_df = candles.replay_candle_loads(
        make_df(CANDLE_PAGES, pages * 2), initial_cursors_df
    )
    assert_rows(
        replayed_df.select("symbol", "open_time", "reply_id", "close"), expected
    )
