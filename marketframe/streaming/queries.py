"""Predefined queries that replay a source table from ``data_dir`` into a live table.

The rows are streamed in several batches, and the stream is restarted between them. Each query
returns the contents of the live table after the last batch.
"""

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.inputs import scan_source
from marketframe.sources.scratch import create_scratch_folder
from marketframe.streaming.live_table import LiveTable
from marketframe.streaming.pages import LiveAssets, LiveCandles, LiveFeedHealth
from marketframe.streaming.prices import LivePriceHistory, LiveSignals
from marketframe.streaming.replay import replay
from marketframe.streaming.trades import LiveHourlyCandles, LivePriceBoard, LiveVwap


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every candle in the raw pages."""
    return _replay_and_read(
        LiveCandles(spark, _create_scratch_root(spark)), data_dir, "fetched_at"
    )


def stream_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, ticker and rank of every listed asset."""
    live_table = LiveAssets(spark, _create_scratch_root(spark))
    return _replay_and_read(live_table, data_dir, "fetched_at").drop("reply_id", "pos")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the candle feed's responses, errors, malformed pages and candles."""
    return _replay_and_read(
        LiveFeedHealth(spark, _create_scratch_root(spark)), data_dir, "fetched_at"
    )


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price mart in USD and NGN."""
    live_table = LivePriceHistory(spark, _create_scratch_root(spark), data_dir)
    return _replay_and_read(live_table, data_dir, "close_time").drop("close_time")


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average, volatility, RSI and trend for every pair and hour."""
    return _replay_and_read(
        LiveSignals(spark, _create_scratch_root(spark)), data_dir, "close_time"
    ).drop("open_price", "high_price", "low_price", "volume_crypto", "close_time")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly candles aggregated from trades."""
    return _replay_and_read(
        LiveHourlyCandles(spark, _create_scratch_root(spark)), data_dir, "received_at"
    )


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's VWAP over a one-hour window that slides every 15 minutes."""
    return _replay_and_read(
        LiveVwap(spark, _create_scratch_root(spark)), data_dir, "received_at"
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's last traded price in USD and NGN."""
    live_table = LivePriceBoard(spark, _create_scratch_root(spark), data_dir)
    return _replay_and_read(live_table, data_dir, "received_at")


def _create_scratch_root(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "live")


def _replay_and_read(
    live_table: LiveTable, data_dir: str, arrival_column: str
) -> DataFrame:
    replay(
        live_table,
        scan_source(live_table.spark, data_dir, live_table.source),
        arrival_column,
    )
    return live_table.table.read()
