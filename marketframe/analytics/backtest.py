"""Backtest of a trend-following strategy based on the trend signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    lag,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    when,
)

from marketframe.analytics.returns import pair_history_window
from marketframe.functions.indicators import moving_average, trend_signal

# Fee per buy or sell, as a fraction of the position value.
TRADING_FEE = 0.001


def backtest_trend_strategy(candles: DataFrame, fee: float = TRADING_FEE) -> DataFrame:
    """Compare each pair's return from holding only while bullish with its buy-and-hold return.

    Trades execute at the close that generates the signal, so a position only earns returns after
    that close. Returns are compounded by summing log returns, which allows partial aggregation.
    """
    window = pair_history_window()
    price = col("price_usd")
    bullish = col("bullish")
    held = col("held")
    positions = candles.withColumns(
        {
            "bullish": trend_signal(price, moving_average(price, window)) == "Bullish",
            "move": coalesce(log(price / lag(price).over(window)), lit(0.0)),
        }
    ).withColumn("held", lag(bullish, 1, False).over(window))
    n_trades = count_if(bullish != held)
    log_return = F.sum(when(held, col("move")).otherwise(0.0)) + n_trades * log1p(
        lit(-fee)
    )
    return positions.groupBy("symbol").agg(
        count("*").alias("n_hours"),
        count_if(held).alias("hours_held"),
        n_trades.alias("n_trades"),
        expm1(log_return).alias("strategy_return"),
        (max_by(price, "price_timestamp") / min_by(price, "price_timestamp") - 1).alias(
            "hold_return"
        ),
    )
