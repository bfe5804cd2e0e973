"""Indicators beyond those of the signals mart."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from marketframe.analytics.gaps import fill_candle_gaps
from marketframe.analytics.returns import pair_history_window
from marketframe.functions import indicators
from marketframe.models.staging import CANDLE_KEY
from marketframe.operators.histories import with_history_columns
from marketframe.settings import MOVING_AVERAGE_ROWS, RSI_ROWS

# The spans of MACD's fast and slow averages and of its signal line.
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# A MACD value below this share of the price is reported as 0.
_MACD_TOLERANCE = 1e-8

SPIKE_FACTOR = 4
SPIKE_FRAME_ROWS = 168
SPIKE_MIN_ROWS = 24


def compute_time_window_signals(candles: DataFrame) -> DataFrame:
    """The moving average and RSI over a true 7 days and 14 hours, which gaps do not stretch.

    Missing hours get placeholder rows without a price, which makes row frames equal clock time.
    A full frame of placeholders already separates the two sides of any longer gap.
    """
    series = pair_history_window()
    price = when(~col("is_filled"), col("price_usd"))
    framed = fill_candle_gaps(candles, longest=MOVING_AVERAGE_ROWS).withColumns(
        {
            "n_hours": indicators.trailing_count(price, series, MOVING_AVERAGE_ROWS),
            "total": indicators.trailing_sum(price, series, MOVING_AVERAGE_ROWS),
            "rsi_14h": indicators.trailing_rsi(price, series),
        }
    )
    return framed.where(~col("is_filled")).select(
        *CANDLE_KEY,
        "price_usd",
        "n_hours",
        (col("total") / col("n_hours")).alias("moving_avg_7d_usd"),
        "rsi_14h",
    )


def compute_smoothed_rsi(candles: DataFrame, period: int = RSI_ROWS) -> DataFrame:
    """Wilder's RSI: plain means of the first ``period`` changes, then smoothed recursively."""

    def averages(price: pd.Series, pairs: np.ndarray) -> list[pd.Series]:
        change = price.groupby(pairs).diff()
        changes_so_far = price.groupby(pairs).cumcount()

        def smooth(moves: pd.Series) -> pd.Series:
            seed = (moves.groupby(pairs).cumsum() / period).where(
                changes_so_far == period
            )
            entering = moves.where(changes_so_far > period, seed)
            return _exponential_moving_average(entering, pairs, alpha=1 / period)

        return [smooth(change.clip(lower=0)), smooth(change.clip(upper=0).abs())]

    smoothed = with_history_columns(
        candles, "price_usd", averages, ["avg_gain", "avg_loss"]
    )
    index = when(
        isnotnull("avg_gain"), indicators.rsi(col("avg_gain"), col("avg_loss"))
    )
    return smoothed.withColumn("rsi", index).drop("price_usd")


def macd_signals(candles: DataFrame) -> DataFrame:
    """The fast and slow exponential averages of the close, their difference and its signal line."""

    def lines(price: pd.Series, pairs: np.ndarray) -> list[pd.Series]:
        fast = _exponential_moving_average(price, pairs, span=MACD_FAST)
        slow = _exponential_moving_average(price, pairs, span=MACD_SLOW)
        return [
            fast,
            slow,
            fast - slow,
            _exponential_moving_average(fast - slow, pairs, span=MACD_SIGNAL),
        ]

    names = [f"ema_{MACD_FAST}", f"ema_{MACD_SLOW}", "macd", "macd_signal"]
    denoised = {
        name: when(F.abs(name) < _MACD_TOLERANCE * col("price_usd"), 0.0).otherwise(
            col(name)
        )
        for name in ("macd", "macd_signal")
    }
    smoothed = with_history_columns(candles, "price_usd", lines, names)
    return smoothed.withColumns(denoised).drop("price_usd")


def detect_volume_spikes(candles: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """The hours whose volume exceeds ``factor`` times the lower median of the preceding rows.

    A window would sort each row's frame anew; pandas keeps one frame in order as it slides.
    """

    def medians(volumes: pd.Series, pairs: np.ndarray) -> list[pd.Series]:
        earlier = volumes.groupby(pairs).rolling(
            SPIKE_FRAME_ROWS, SPIKE_MIN_ROWS, closed="left"
        )
        return [earlier.quantile(0.5, interpolation="lower")]

    volume = col("volume_crypto")
    median = col("median_volume")
    return (
        with_history_columns(candles, "volume_crypto", medians, ["median_volume"])
        .where((volume > factor * median) & (median > 0))
        .withColumn("ratio", volume / median)
    )


def _exponential_moving_average(
    values: pd.Series, pairs: np.ndarray, **decay: float
) -> pd.Series:
    """Starts at each pair's first known value. A window cannot refer to its previous result."""
    return pd.Series(values.groupby(pairs).ewm(adjust=False, **decay).mean().to_numpy())
