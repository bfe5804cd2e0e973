"""Tests that the scheduled job minimizes shuffles on large tables, using synthetic market data."""

from marketframe.loading.page_log import PAGE_LOG, select_pages_to_parse
from marketframe.loading.store import Store
from marketframe.models.marts import PRICE_MART
from marketframe.models.signals import market_signals
from marketframe.models.staging import STAGED_ASSETS, STAGED_RATES, rename_candles
from marketframe.operators import sieve
from marketframe.operators.series import SeriesWindows
from marketframe.plans.ingest import ingest
from marketframe.quality.rules import MODEL_RULES, quality_report
from marketframe.sources import schemas
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import CANDLE_PAGES, CANDLES
from marketframe.sources.table import create_scratch_table
from tests import support
from tests.support import (
    assert_rows,
    make_candle,
    make_df,
    hour,
    write_parquet,
    make_candle_page,
    get_physical_plan,
    make_candle_payload,
)


def test_new_pages_are_parsed_without_shuffling_payloads(
    spark, tmp_path, large_tables, table_writes
):
    run_time = hour(30)
    responses = {
        CANDLE_PAGES: [
            make_candle_page(n, "AUSDT", [make_candle_payload(n)]) for n in (1, 2)
        ],
        schemas.EXCHANGE_REPLIES: [support.make_exchange_response(1, run_time, ["A"])],
        schemas.LISTING_PAGES: [support.make_listing_page(1, run_time, ["A"])],
        schemas.SPOT_REPLIES: [],
        schemas.ARCHIVE_REPLIES: [],
    }
    for spec, rows in responses.items():
        write_parquet(tmp_path, spec, rows)
    store = Store(spark, str(tmp_path))

    ingest(store, store.root, run_time)
    assert_rows(store.candles.read(), [make_candle("AUSDT", n, 1.0) for n in (1, 2)])
    page_writes = [
        write for write in table_writes if {"open_time", "defect"} & set(write.columns)
    ]
    assert [count_shuffled_rows(write, "payload") for write in page_writes] == [0, 0]


def test_page_selection_is_exact_when_all_hashes_collide(
    spark, tmp_path, large_tables, monkeypatch
):
    monkeypatch.setattr(sieve, "SLOTS", 1)
    fetch_hours = {1: 5, 2: 5, 3: 5, 4: 6}
    pages = [
        make_candle_page(n, "A", [], fetch_hour)
        for n, fetch_hour in fetch_hours.items()
    ] * 2
    excluded_pages = [
        make_candle_page(5, "B", []),
        make_candle_page(6, "B", []),
        make_candle_page(7, None, []),
        (8, "A", 200, None, "[]"),
    ]
    write_parquet(tmp_path, CANDLE_PAGES, pages + excluded_pages)
    log_df = make_df(
        PAGE_LOG,
        [(1, "A", hour(5), None, hour(4)), (2, "A", hour(5), None, hour(2))] * 2,
    )
    cursors_df = make_df(
        "symbol string, start_ts bigint", [("A", make_candle_payload(3)[0])] * 2
    )

    selected_df = select_pages_to_parse(
        scan_source(spark, str(tmp_path), CANDLE_PAGES), cursors_df, log_df
    )
    assert_rows(
        selected_df.select("reply_id", "is_new"), [(1, False), (3, True), (4, True)] * 2
    )


def test_volatility_is_computed_before_window_shuffle():
    candles_df = rename_candles(
        make_df(CANDLES, [make_candle("A", n, 2.0, high=3.0) for n in range(3)])
    )
    lookups = make_df(STAGED_RATES, []), make_df(STAGED_ASSETS, [])
    signals_df = market_signals(
        candles_df, *lookups, SeriesWindows(candles_df, buckets=CANDLES.buckets)
    )
    assert_rows(signals_df.select("hourly_volatility_pct"), [(0.5,)] * 3)
    assert [
        count_shuffled_rows(signals_df, name) for name in ("price_usd", "open_price")
    ] == [3, 0]


def test_stored_model_uniqueness_check_shuffles_only_candidate_duplicates(
    spark, large_tables
):
    keys = [("A", hour(n)) for n in [*range(200), 3, 70.5, 300, 300, 300]]
    keys += [("a", hour(0)), *[("A", None), (None, hour(0))] * 2]
    rows = [(symbol, None, timestamp, *[None] * 10) for symbol, timestamp in keys]
    models = {
        PRICE_MART.name: create_scratch_table(spark, PRICE_MART).replace(
            make_df(PRICE_MART, rows)
        )
    }

    report_df = quality_report(
        models, {name: MODEL_RULES[name] for name in models}, stored=True
    )
    assert_rows(report_df.select("rule", "failures"), [("not_null", 2), ("unique", 2)])
    assert count_shuffled_rows(report_df, "price_timestamp") == 6


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        upstream_count = sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            return (
                upstream_count + node.metrics().apply("shuffleRecordsWritten").value()
            )
        return upstream_count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
