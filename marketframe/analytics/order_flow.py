"""Order flow metrics derived from the raw candle fields that the loader does not store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, try_divide

from marketframe.feeds.candles import get_latest_order_flow
from marketframe.functions.times import day_of


def daily_order_flow(pages: DataFrame) -> DataFrame:
    """Aggregate trade count, turnover, taker buy share and mean trade size per pair and day.

    An hour is included only if all three metrics in its latest version are non-null and >= 0.
    """
    metrics = ["n_trades", "turnover_usd", "taker_buy_usd"]
    return (
        get_latest_order_flow(pages)
        .dropna(subset=metrics)
        .filter(least(*metrics) >= 0)
        .groupBy("symbol", day_of("open_time").alias("price_date"))
        .agg(
            count("*").alias("n_candles"),
            *(F.sum(name).alias(name) for name in metrics)
        )
        .withColumn("buy_share", try_divide("taker_buy_usd", "turnover_usd"))
        .withColumn("mean_trade_usd", try_divide("turnover_usd", "n_trades"))
    )
