"""Reconciliation of the stored tables against their feeds and individual trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_date, when

from marketframe.feeds.trades import filter_valid_trades
from marketframe.functions.times import day_of, epoch_hour
from marketframe.models.staging import CANDLE_KEY, clean_candles, rename_candles
from marketframe.operators.keyed import join_before_aggregate
from marketframe.quality.validation import PRICE_COLUMNS
from marketframe.sources.schemas import CANDLES
from marketframe.sources.scratch import materialize


def stale_candles(stored_candles: DataFrame, feed_candles: DataFrame) -> DataFrame:
    """Find candles at or before the load cursor that are missing or different in the store.

    ``feed_candles`` holds the feed's latest version of each candle. Incremental loads never revisit
    these candles, so mismatches persist until the pages are upserted. Only stored candles that the
    feed has resent are staged for comparison.
    """
    ohlcv = struct(*PRICE_COLUMNS, "volume_crypto")
    cursors = stored_candles.groupBy("symbol").agg(F.max("open_time").alias("newest"))
    candles_up_to_cursor = feed_candles.join(cursors, "symbol").filter(
        col("open_time") <= col("newest")
    )
    feed_side = rename_candles(candles_up_to_cursor).select(
        *CANDLE_KEY, ohlcv.alias("feed")
    )
    feed_side = materialize(feed_side, "behind-cursor")
    feed_keys = feed_side.select(*CANDLE_KEY).toDF(*CANDLES.key)
    matched_candles = join_before_aggregate(
        stored_candles, feed_keys, CANDLES.key, "left_semi"
    )
    stored_side = clean_candles(matched_candles).select(
        *CANDLE_KEY, ohlcv.alias("stored")
    )
    return (
        feed_side.join(stored_side, list(CANDLE_KEY), "left")
        .filter(~col("feed").eqNullSafe(col("stored")))
        .select(
            "symbol",
            col("price_timestamp").alias("open_time"),
            when(col("stored").isNull(), "missing").otherwise("changed").alias("issue"),
            col("stored.price_usd").alias("stored_close"),
            col("feed.price_usd").alias("feed_close"),
            col("stored.volume_crypto").alias("stored_volume"),
            col("feed.volume_crypto").alias("feed_volume"),
        )
    )


def stale_rates(
    fx: DataFrame, archive_rates: DataFrame, candles: DataFrame
) -> DataFrame:
    """Find dates whose stored rate differs from the archive, with the NGN turnover correction.

    The loader never refreshes a stored date, so a spot quote, zero or null persists until the
    archive is upserted. Mismatched dates (at most one row per calendar day) are collected first,
    so candles for all other dates are filtered out at the scan.
    """
    stored_rate = col("stored_rate")
    archive_rate = col("archive_rate")
    mismatched_rates = (
        fx.select("fx_date", col("usd_ngn_rate").alias("stored_rate"))
        .join(
            archive_rates.select("date", "rate").toDF("fx_date", "archive_rate"),
            "fx_date",
        )
        .filter(~stored_rate.eqNullSafe(archive_rate))
    )
    epoch_days = [
        day for (day,) in mismatched_rates.select(unix_date("fx_date")).collect()
    ]
    daily_turnover = (
        candles.filter(_day_number("price_timestamp").isin(epoch_days))
        .groupBy(day_of("price_timestamp").alias("fx_date"))
        .agg(
            count("*").alias("n_candles"),
            F.sum(col("price_usd") * col("volume_crypto")).alias("turnover_usd"),
        )
    )
    correction = col("turnover_usd") * (archive_rate - coalesce(stored_rate, lit(0.0)))
    return (
        mismatched_rates.join(daily_turnover, "fx_date", "left")
        .fillna({"n_candles": 0, "turnover_usd": 0.0})
        .withColumn("correction_ngn", correction)
    )


def trades_outside_candles(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Find trades priced below the low or above the high of their hour's valid candle.

    Trades have a much shorter retention period than candles, so candles outside the trades' date
    range are filtered out at the scan.
    """
    trade_day = _day_number("trade_time")
    first_day, last_day = trades.agg(F.min(trade_day), F.max(trade_day)).first()
    candles_in_period = candles.filter(
        _day_number("price_timestamp").between(first_day, last_day)
    )
    price_ranges = candles_in_period.select(
        "symbol", epoch_hour("price_timestamp").alias("hour"), "low_price", "high_price"
    )
    price = col("price")
    side = when(price < col("low_price"), "below").when(
        price > col("high_price"), "above"
    )
    return (
        filter_valid_trades(trades)
        .withColumn("hour", epoch_hour("trade_time"))
        .join(price_ranges, ["symbol", "hour"])
        .select("trade_id", "symbol", "trade_time", price, "low_price", "high_price")
        .withColumn("side", side)
        .filter(col("side").isNotNull())
        .distinct()
    )


def _day_number(time_column: str) -> Column:
    return unix_date(day_of(time_column))
