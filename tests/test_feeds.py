"""Tests for parsing raw API responses. All payloads, valid or malformed, are synthetic."""

import json
import random

from marketframe.feeds import candles, exchange, listing, rates, trades
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    CANDLE_PAGES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
    SPOT_REPLIES,
    TRADES,
)
from tests.support import (
    make_archive_response,
    day,
    make_exchange_response,
    make_df,
    hour,
    make_listing_page,
    make_candle_page,
    collect_sorted_rows,
    make_candle_payload,
    make_spot_response,
    text,
)


def to_compact_json(body) -> str:
    return json.dumps(body, separators=(",", ":"))


def make_body_with_modified_candle(index, value) -> str:
    modified_candle = make_candle_payload(1)
    modified_candle[index] = value
    return to_compact_json([make_candle_payload(0), modified_candle])


def get_page_defects(bodies) -> list:
    pages = make_df(
        CANDLE_PAGES, [make_candle_page(n, "A", body) for n, body in enumerate(bodies)]
    )
    return [
        reason
        for _, reason in collect_sorted_rows(
            pages.select("reply_id", candles.page_rejection_reason())
        )
    ]


def test_page_rejection_reason_is_first_failed_check():
    valid_body = to_compact_json([make_candle_payload(0)])
    cases = {
        valid_body: None,
        "[]": None,
        json.dumps([make_candle_payload(0)], indent=2): None,
        make_body_with_modified_candle(0, "1735693200000"): None,
        make_body_with_modified_candle(1, 2.5e-7): None,
        make_body_with_modified_candle(4, None): None,
        make_body_with_modified_candle(6, None): None,
        make_body_with_modified_candle(9, {"any": ["thing"]}): None,
        None: "json",
        "": "json",
        "null": "json",
        "<html>Bad gateway</html>": "json",
        '{"code":-1121}': "json",
        "[1,2]": "json",
        "[null]": "json",
        valid_body[:-1]: "json",
        valid_body + "]": "json",
        valid_body + valid_body: "json",
        valid_body.replace('"', "'"): "json",
        to_compact_json([make_candle_payload(0)[:11]]): "shape",
        to_compact_json([make_candle_payload(0, "x") + ["0"]]): "shape",
        make_body_with_modified_candle(0, None): "number",
        make_body_with_modified_candle(0, 1.5): "number",
        make_body_with_modified_candle(0, 10**18): "number",
        make_body_with_modified_candle(6, "soon"): "number",
        **{
            make_body_with_modified_candle(4, invalid): "number"
            for invalid in ("", "NaN", "1f", "1,5", " 1", True)
        },
    }
    assert dict(zip(cases, get_page_defects(cases))) == cases


def test_validation_fast_path_matches_full_validation():
    valid_body = to_compact_json(
        [make_candle_payload(0), make_candle_payload(1, "20.05")]
    )
    rng = random.Random(3)
    bodies = []
    for _ in range(3_000):
        offset = rng.randrange(len(valid_body))
        replacement = rng.choice(["", *'0123456789.,"[]-e '])
        bodies.append(
            valid_body[:offset] + replacement + valid_body[offset + rng.randrange(3) :]
        )
    reasons = get_page_defects(bodies)
    assert reasons == get_page_defects(f"\n{body}" for body in bodies)
    assert set(reasons) == {None, "json", "shape", "number"}


def test_invalid_value_rejects_only_its_own_page():
    valid_page = make_candle_page(
        2, "B", [make_candle_payload(0, "2.5"), make_candle_payload(0, None)]
    )
    pages = [
        make_candle_page(1, "A", make_body_with_modified_candle(4, "x")),
        valid_page,
        valid_page,
    ]
    pages.append(make_candle_page(3, "C", [make_candle_payload(0)], status=None))
    parsed = candles.parse_distinct_candles(make_df(CANDLE_PAGES, pages))
    assert collect_sorted_rows(parsed, "symbol", "pos", "open_time", "close") == [
        ("B", 0, hour(0), 2.5),
        ("B", 1, hour(0), None),
    ]


def test_latest_candle_is_selected_by_fetch_time_then_reply_id_then_position():
    pages = [
        make_candle_page(
            9,
            "A",
            [make_candle_payload(0, "1"), make_candle_payload(1, "1")],
            fetched=1,
        ),
        make_candle_page(
            2,
            "A",
            [make_candle_payload(0, "4"), make_candle_payload(0, "3")],
            fetched=2,
        ),
        make_candle_page(1, "A", [make_candle_payload(0, "5")], fetched=2),
    ]
    latest = candles.get_latest_candles(make_df(CANDLE_PAGES, pages))
    assert collect_sorted_rows(latest, "open_time", "close") == [
        (hour(0), 3.0),
        (hour(1), 1.0),
    ]


def test_rejected_page_retains_payload_and_is_recovered_only_by_strictly_later_page():
    pages = [
        make_candle_page(1, "A", "[[", fetched=1),
        make_candle_page(2, "A", [], fetched=2),
        make_candle_page(3, "A", "busy", fetched=2, status=429),
        make_candle_page(4, "a", [], fetched=9),
    ]
    rejected = candles.find_rejected_pages(make_df(CANDLE_PAGES, pages * 2))
    assert collect_sorted_rows(
        rejected, "reply_id", "reason", "recovered", "payload"
    ) == [
        (1, "json", True, "[["),
        (3, "http", False, "busy"),
    ]


def test_tradable_pair_matching_is_case_sensitive():
    entries = [
        {
            "symbol": "AUSDT",
            "status": "TRADING",
            "quoteAsset": "USDT",
            "filters": [{"a": 1}],
        },
        {"symbol": "AUSDT", "status": "HALT", "quoteAsset": "USDT"},
        {"symbol": "BUSDT", "status": "trading", "quoteAsset": "USDT"},
        {"symbol": "CUSDT", "status": "TRADING", "quoteasset": "USDT"},
        {"symbol": None, "status": "TRADING", "quoteAsset": "USDT"},
        None,
    ]
    truncated_body = make_exchange_response(2, hour(0), ["D", "E"])[-1][:-20]
    responses = make_df(
        EXCHANGE_REPLIES,
        [
            (1, hour(0), 200, hour(0), text({"symbols": entries})),
            (2, hour(0), 200, hour(0), truncated_body),
            make_exchange_response(3, hour(0), ["F"], status=500),
        ],
    )
    assert collect_sorted_rows(exchange.parse_exchange_info(responses), "pos") == [
        (n,) for n in range(6)
    ]
    assert collect_sorted_rows(exchange.get_tradable_pairs(responses)) == [
        (hour(0), "AUSDT")
    ]


def test_listing_entries_preserve_position_and_special_characters():
    entries = [
        {"id": "no-ticker"},
        {"id": "x", "symbol": "øiß%s", "name": ' a "b"\n\\ '},
    ]
    pages = [
        (1, hour(0), 1, 200, hour(0), text(entries)),
        (
            2,
            hour(0),
            1,
            200,
            hour(0),
            text({"symbol": "error", "status": {"code": 429}}),
        ),
    ]
    parsed = listing.parse_market_listing(make_df(LISTING_PAGES, pages))
    assert collect_sorted_rows(parsed, "pos", "pair_symbol", "name", "rank") == [
        (1, "ØISS%SUSDT", ' a "b"\n\\ ', None)
    ]


def test_listing_type_mismatch_does_not_affect_other_values():
    entries = [
        7,
        {"symbol": "a", "market_cap_rank": "top"},
        {"symbol": "b", "market_cap_rank": 2},
    ]
    pages = make_df(LISTING_PAGES, [(1, hour(0), 1, 200, hour(0), text(entries))])
    parsed = listing.parse_market_listing(pages)
    assert collect_sorted_rows(parsed, "pos", "symbol", "rank") == [
        (1, "A", None),
        (2, "B", 2),
    ]


def test_top_ten_uses_first_25_entries_and_duplicate_ticker_takes_two_ranks():
    tickers = [f"T{n:02}" for n in range(30)]
    pages = [
        make_listing_page(1, hour(0), ["T00", *tickers]),
        make_listing_page(2, hour(0), ["T29"], status=500),
        make_listing_page(3, hour(1), tickers),
    ]
    responses = [
        make_exchange_response(1, hour(0), tickers),
        make_exchange_response(2, hour(1), tickers[24:]),
    ]
    pairs = exchange.get_tradable_pairs(make_df(EXCHANGE_REPLIES, responses))
    top_assets = listing.select_top_tradable(make_df(LISTING_PAGES, pages), pairs)
    assert collect_sorted_rows(top_assets, "run_at", "symbol", "place") == [
        (hour(0), "T00", 1),
        *((hour(0), f"T{n:02}", n + 2) for n in range(1, 9)),
        (hour(1), "T24", 1),
    ]


def test_zero_rate_is_valid_for_spot_but_not_archive():
    spot = [
        make_spot_response(1, 0, "0"),
        make_spot_response(2, 0, "1500.25", status=503),
    ]
    spot += [
        make_spot_response(n, 0, quote)
        for n, quote in enumerate([None, "n/a", "NaN"], 3)
    ]
    archive = [
        make_archive_response(1, 0, 1499),
        make_archive_response(2, 0, 1500.5, status=404),
    ]
    archive += [
        make_archive_response(n, 0, quote)
        for n, quote in enumerate([0, None, "1500"], 3)
    ]
    valid_rates = rates.get_valid_rates(
        make_df(SPOT_REPLIES, spot * 2), make_df(ARCHIVE_REPLIES, archive)
    )
    assert collect_sorted_rows(valid_rates, "feed", "reply_id", "rate") == [
        ("archive", 1, 1499.0),
        ("spot", 1, 0.0),
        ("spot", 2, 1500.25),
    ]


def test_archive_currencies_use_latest_parseable_response_per_day():
    bodies = [
        {"usd": {"ngn": 1, "eur": 2}},
        {"usd": {"ngn": 0, "eur": None, "Gbp": 3}},
        "{",
    ]
    responses = [(n, day(0), 200, hour(n), text(body)) for n, body in enumerate(bodies)]
    currencies = rates.parse_archive_currencies(make_df(ARCHIVE_REPLIES, responses))
    assert collect_sorted_rows(currencies) == [(day(0), "Gbp", 3.0)]


def test_trades_are_deduplicated_and_timestamp_ties_are_ordered_by_id():
    trade_data = [
        (2, 0, 5.0, 1.0),
        (1, 0, 7.0, 2.0),
        (3, 0.5, 0.0, 9.0),
        (4, 0.5, 9.0, None),
    ]
    trade_data.append((5, 1, 6.0, 1.0))
    rows = [
        (trade_id, "A", hour(offset), price, quantity, hour(9))
        for trade_id, offset, price, quantity in trade_data
    ]
    deduplicated = trades.deduplicate_valid_trades(make_df(TRADES, rows * 2))
    hourly_candles = trades.aggregate_hourly_candles(deduplicated).drop(
        "symbol", "close_time"
    )
    assert collect_sorted_rows(hourly_candles) == [
        (hour(0), 7.0, 7.0, 5.0, 5.0, 3.0, 19.0, 2),
        (hour(1), 6.0, 6.0, 6.0, 6.0, 1.0, 6.0, 1),
    ]


def test_all_feeds_reject_trailing_data_after_valid_json():
    suffixes = [" \n", ',"code":-1', ',"complete":true}<html>', "]", "}", ",[]", " 1"]

    def append_suffixes(spec, response):
        return make_df(
            spec,
            [
                (n, *response[1:-1], response[-1] + suffix)
                for n, suffix in enumerate(suffixes)
            ],
        )

    pages = append_suffixes(
        CANDLE_PAGES, make_candle_page(0, "A", [make_candle_payload(0)])
    )
    parsed = [
        candles.parse_distinct_candles(pages),
        exchange.parse_exchange_info(
            append_suffixes(EXCHANGE_REPLIES, make_exchange_response(0, hour(0), "A"))
        ),
        listing.parse_market_listing(
            append_suffixes(LISTING_PAGES, make_listing_page(0, hour(0), "A"))
        ),
        rates.parse_fx_spot(
            append_suffixes(SPOT_REPLIES, make_spot_response(0, 0, "5"))
        ),
        rates.parse_fx_archive(
            append_suffixes(ARCHIVE_REPLIES, make_archive_response(0, 0, 5))
        ),
    ]
    assert [collect_sorted_rows(df, "reply_id") for df in parsed] == [[(0,)]] * 5
    rejected = collect_sorted_rows(
        candles.find_rejected_pages(pages), "reply_id", "reason"
    )
    assert rejected == [(n, "json") for n in range(1, len(suffixes))]
