"""Aggregate trades into hourly candles and sliding volume-weighted average prices (VWAP)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_add,
    window,
)

CANDLE_SPAN_MILLIS = 3_599_999
VWAP_WINDOW = "1 hour"
VWAP_SLIDE = "15 minutes"


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and quantity."""
    return trades.filter((col("price") > 0) & (col("quantity") > 0))


def deduplicate_valid_trades(raw_trades: DataFrame) -> DataFrame:
    """Deduplicate valid trades. Redelivered trades are identical, so ``distinct`` is sufficient."""
    columns = ["trade_id", "symbol", "trade_time", "price", "quantity"]
    return filter_valid_trades(raw_trades).select(*columns).distinct()


def aggregate_hourly_candles(trades: DataFrame) -> DataFrame:
    """Aggregate valid, distinct trades into hourly candles per pair; trade ID breaks time ties."""
    order_key = struct("trade_time", "trade_id")
    close_time = timestamp_add("MILLISECOND", lit(CANDLE_SPAN_MILLIS), "window.start")
    measures = {
        "open": min_by("price", order_key),
        "high": F.max("price"),
        "low": F.min("price"),
        "close": max_by("price", order_key),
        "volume": F.sum("quantity"),
        "close_time": close_time,
        "quote_volume": F.sum(_traded_value()),
        "n_trades": count("*"),
    }
    return (
        trades.withColumn("window", window("trade_time", "1 hour"))
        .groupBy("symbol", "window")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("symbol", col("window.start").alias("open_time"), *measures)
    )


def compute_sliding_vwap(trades: DataFrame) -> DataFrame:
    """Compute each pair's one-hour VWAP from valid, distinct trades, sliding every 15 minutes."""
    return (
        trades.groupBy("symbol", window("trade_time", VWAP_WINDOW, VWAP_SLIDE))
        .agg(
            count("*").alias("n_trades"),
            F.sum("quantity").alias("volume"),
            F.sum(_traded_value()).alias("value"),
        )
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "n_trades",
            "volume",
            (col("value") / col("volume")).alias("vwap"),
        )
    )


def _traded_value() -> Column:
    return col("price") * col("quantity")
