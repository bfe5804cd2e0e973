"""The signals mart: moving average, range volatility, RSI and trend per pair and hour.

Window frames are row-based: they span more hours across gaps and are partial at a series' start.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col

from marketframe.functions import indicators
from marketframe.models.staging import CANDLE_KEY, attach_assets, convert_close
from marketframe.operators.series import SeriesWindows
from marketframe.settings import MOVING_AVERAGE_ROWS, RSI_ROWS
from marketframe.sources.schemas import CANDLES, TableSpec

SIGNAL_COLUMNS_DDL = "moving_avg_7d_usd double, hourly_volatility_pct double, rsi_14h double, trend_signal string"
SIGNAL_MART = TableSpec(
    "fct_crypto_signals",
    "symbol string, coin_name string, price_timestamp timestamp_ntz, price_usd double, "
    f"price_ngn double, usd_ngn_rate double, volume_crypto double, {SIGNAL_COLUMNS_DDL}",
    key=CANDLE_KEY,
    time_column="price_timestamp",
    period=CANDLES.period,
    buckets=CANDLES.buckets,
)

# Number of preceding rows in the series needed to compute a row's signals.
LOOKBACK_ROWS = max(MOVING_AVERAGE_ROWS - 1, RSI_ROWS)


def with_signals(candles: DataFrame, windows: SeriesWindows) -> DataFrame:
    """Add the four signal columns to staged candles.

    Volatility is computed first so the window shuffle does not need the open, high and low columns.
    """
    with_volatility = candles.withColumn(
        "hourly_volatility_pct", indicators.range_volatility()
    )
    return windows.apply(with_volatility, _add_signals, before=LOOKBACK_ROWS)


def market_signals(
    candles: DataFrame, fx: DataFrame, coins: DataFrame, windows: SeriesWindows
) -> DataFrame:
    """Compute signals for each staged candle and add its asset name and NGN close price.

    Names and rates are joined after the window functions to keep them out of the shuffle and sort.
    """
    with_assets = attach_assets(with_signals(candles, windows), coins)
    return convert_close(with_assets, fx).select(*SIGNAL_MART.columns)


def _add_signals(candles: DataFrame, series: WindowSpec) -> DataFrame:
    price = col("price_usd")
    window_columns = {
        "moving_avg_7d_usd": indicators.moving_average(price, series),
        "rsi_14h": indicators.trailing_rsi(price, series),
    }
    trend = indicators.trend_signal(price, col("moving_avg_7d_usd"))
    return candles.withColumns(window_columns).withColumn("trend_signal", trend)
