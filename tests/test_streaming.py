"""Live tables converge to the same result regardless of row arrival order."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketframe.cli import main
from marketframe.loading.store import Store
from marketframe.plain_sql import load_statement
from marketframe.sources.schemas import CANDLE_PAGES, CANDLES, RATES, TRADES
from marketframe.streaming.live_table import PricedTable
from marketframe.streaming.pages import LiveAssets, LiveCandles, LiveFeedHealth
from marketframe.streaming.prices import LivePriceHistory, LiveSignals
from marketframe.streaming.trades import LiveHourlyCandles, LivePriceBoard, LiveVwap
from tests.support import (
    assert_rows,
    make_candle,
    make_df,
    hour,
    collect_in_time_order,
    write_parquet,
    make_candle_page,
    make_rate,
    collect_sorted_rows,
    run_sql,
    make_candle_payload,
)

LIVE_TABLES = {
    "stream_candles": LiveCandles,
    "stream_assets": LiveAssets,
    "stream_feed_health": LiveFeedHealth,
    "stream_price_history": LivePriceHistory,
    "stream_signals": LiveSignals,
    "stream_hourly_candles": LiveHourlyCandles,
    "stream_sliding_vwap": LiveVwap,
    "stream_latest_prices": LivePriceBoard,
}

# 02:00 on 9 March 2025 falls in the DST gap of the test session's time zone.
SKIPPED_HOUR = 67 * 24 + 2


def make_trade(trade_id, hour_offset, price=1.0) -> tuple:
    return (trade_id, "A", hour(hour_offset), price, 1.0, hour(hour_offset))


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_handles_out_of_order_and_duplicate_rows(spark, data_dir, tmp_path, name):
    table_cls = LIVE_TABLES[name]
    landing_dir = tmp_path / "landing"
    lookup_dirs = [data_dir] if issubclass(table_cls, PricedTable) else []
    rows = pq.read_table(f"{data_dir}/{table_cls.source.name}.parquet")
    indices = np.random.default_rng(1).permutation(len(rows))
    landing_dir.mkdir()
    for n, batch_indices in enumerate(
        [indices[: -len(rows) // 100], indices[-len(rows) // 50 :]]
    ):
        pq.write_table(rows.take(batch_indices), landing_dir / f"{n}.parquet")
        live = table_cls(spark, str(tmp_path), *lookup_dirs)
        live.start(str(landing_dir)).awaitTermination()

    dtypes, expected = run_sql(load_statement(name), data_dir)
    assert_rows(live.table.read().select(*dict(dtypes)), expected)


@pytest.mark.parametrize("writes_done", [0, 1, 2])
def test_failed_batch_is_replayed_without_loss_or_duplicates(
    spark, tmp_path, writes_done
):
    def raise_connection_error(*_):
        raise ConnectionError

    class FailingHourlyCandles(LiveHourlyCandles):
        def absorb(self, batch_df):
            if self.table.version() == 0:
                return super().absorb(batch_df)
            for table in (self.seen, self.table)[writes_done:]:
                table._publish = raise_connection_error
            raise_connection_error(super().absorb(batch_df))

    landing_dir = tmp_path / "landing"
    write_parquet(landing_dir, TRADES, [make_trade(1, 0), make_trade(2, 0.5)], "first")
    write_parquet(
        landing_dir, TRADES, [make_trade(2, 0.5), make_trade(3, 0.7)], "second"
    )
    failing_live = FailingHourlyCandles(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException):
        failing_live.start(str(landing_dir), max_files=1).awaitTermination()
    assert sum(table.version() for table in failing_live.tables) == 2 + writes_done

    live = LiveHourlyCandles(spark, str(tmp_path))
    resumed_query = live.start(str(landing_dir))
    resumed_query.awaitTermination()
    assert [progress.numInputRows for progress in resumed_query.recentProgress] == [2]
    assert collect_sorted_rows(live.table.read(), "open_time", "n_trades") == [
        (hour(0), 3)
    ]


def test_late_trades_are_deduplicated_and_counted_without_streaming_state(
    spark, tmp_path
):
    live = LiveHourlyCandles(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    now = SKIPPED_HOUR
    batches = [[make_trade(1, 0)], *([make_trade(n, now)] for n in range(2, 6))]
    batches.append([make_trade(1, 0), make_trade(9, 0)])
    for n, batch in enumerate(batches):
        recent_folders = [
            f for table in live.tables for f in table.current_folders() if "-03-" in f
        ]
        write_parquet(landing_dir, TRADES, batch, str(n))
        query = live.start(str(landing_dir))
        query.awaitTermination()
    assert collect_sorted_rows(live.table.read(), "open_time", "n_trades") == [
        (hour(0), 2),
        (hour(now), 4),
    ]
    assert live.seen.read().count() == 6 and not query.lastProgress.stateOperators
    assert set(recent_folders) < {
        folder for table in live.tables for folder in table.current_folders()
    }


def test_running_stream_uses_rate_stored_after_start(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    store.ensure_tables()
    write_parquet(landing_dir, CANDLES, [make_candle("A", 0, 2.0)], "first")
    live = LivePriceHistory(spark, store.root)
    query = live.start(str(landing_dir), every="1 second")
    try:
        query.processAllAvailable()
        store.rates.append(make_df(RATES, [make_rate(1, 10.0)]))
        write_parquet(tmp_path / "arriving", CANDLES, [make_candle("A", 24, 3.0)])
        (tmp_path / "arriving").rename(landing_dir / "second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_in_time_order(live.table.read(), "close_ngn") == [None, 30.0]


def test_late_page_adds_candles_without_overwriting_newer_ones(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    newer_page = make_candle_page(2, "A", [make_candle_payload(1, "2")])
    late_page = make_candle_page(
        1, "A", [make_candle_payload(0, "1"), make_candle_payload(1, "1")]
    )
    for n, page in enumerate(
        [newer_page, make_candle_page(3, "A", "[[cut"), late_page]
    ):
        write_parquet(landing_dir, CANDLE_PAGES, [page], str(n))
        backdated_mtime = time.time() - n * 30 * 86_400
        os.utime(landing_dir / f"{n}.parquet", (backdated_mtime,) * 2)
        main(
            [
                "stream",
                "live_candles",
                "--data",
                str(tmp_path),
                "--files",
                str(landing_dir),
            ]
        )
    candles_df = LiveCandles(spark, str(tmp_path)).table.read()
    assert collect_sorted_rows(candles_df, "open_time", "close") == [
        (hour(0), 1.0),
        (hour(1), 2.0),
    ]
