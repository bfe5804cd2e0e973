"""Predefined forecasting and anomaly detection queries over the valid candles in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketframe.learning import anomalies, forecasts
from marketframe.quality.validation import scan_valid_candles
from marketframe.settings import DEFAULT_SPLIT


def direction_classifier(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict the probability that each pair's next hourly close is higher, from ``split`` on."""
    return forecasts.predict_direction(scan_valid_candles(spark, data_dir), split)


def volatility_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast each pair's next-hour range volatility, from ``split`` on."""
    return forecasts.forecast_volatility(scan_valid_candles(spark, data_dir), split)


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each candle deviates from its pair's price and volume baseline."""
    return anomalies.score_candle_anomalies(scan_valid_candles(spark, data_dir))
