"""Next-hour forecasts using a time-based train/test split.

An example is a candle with another candle in the next hour. To prevent look-ahead bias, features
use trailing window frames only, and each training label also falls before the split.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lit,
    log,
    try_divide,
)

from marketframe.analytics.returns import lead_one_hour, pair_history_window
from marketframe.functions import indicators
from marketframe.functions.times import add_hours, timestamp_literal
from marketframe.models.staging import CANDLE_KEY
from marketframe.sources.scratch import materialize

# Added to volatility to avoid division by zero and log(0), since flat candles have zero volatility.
VOLATILITY_FLOOR = 1e-4

# Just enough ridge penalty to fit when features are constant or examples are few.
_RIDGE_PENALTY = 1e-3

# Minimum distance of a predicted probability from 0 or 1.
_PROBABILITY_EPSILON = 1e-4


def predict_direction(candles: DataFrame, split: datetime) -> DataFrame:
    """Return the label and probability of a higher next close for each example from ``split`` on.

    Fits a logistic regression on recent returns normalised by the pair's recent range, the mart's
    RSI and trend, and the share of zero-return hours, since an unchanged close is not a rise.
    """
    pair_window = pair_history_window()
    price = col("price_usd")
    high = col("high_price")
    low = col("low_price")
    trailing_window = pair_window.rowsBetween(-5, 0)
    avg_range = avg("volatility").over(trailing_window) + VOLATILITY_FLOOR
    features = {
        "last_move": col("move") / avg_range,
        "move_before": lag("move", 1, 0.0).over(pair_window) / avg_range,
        "place_in_range": coalesce(try_divide(price - low, high - low), lit(0.5)),
        "is_flat": (high == low).cast("double"),
        "still_share": avg((col("move") == 0).cast("double")).over(trailing_window),
        "rsi": indicators.trailing_rsi(price, pair_window),
    }
    metrics_df = candles.withColumns(
        {
            "volatility": indicators.range_volatility(),
            "move": price / col("open_price") - 1,
        }
    )
    went_up = (lead_one_hour(price, pair_window) > price).alias("went_up")
    train_df, test_df = _build_train_test_sets(metrics_df, features, [went_up], split)

    estimator = LogisticRegression(regParam=_RIDGE_PENALTY)
    log_odds = _fit_linear_predictor(
        estimator, train_df, list(features), col("went_up"), untrained=lit(0.0)
    )
    p_up = _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) / (1 + exp(-log_odds))
    return test_df.select(*CANDLE_KEY, "went_up", p_up.alias("p_up"))


def forecast_volatility(candles: DataFrame, split: datetime) -> DataFrame:
    """Return actual and forecast next-hour range volatility for each example from ``split`` on.

    Regresses on the volatility of the last hour, six hours, day and week, following Corsi, "A Simple
    Approximate Long-Memory Model of Realized Volatility" (2009). Fitting in log space suits both
    low- and high-volatility pairs, and predicts the median, which minimises absolute error.
    """
    pair_window = pair_history_window()
    log_volatility = col("level")
    features = {
        "last_hour": log_volatility,
        "last_hours": avg(log_volatility).over(pair_window.rowsBetween(-5, 0)),
        "last_day": indicators.moving_average(log_volatility, pair_window, 24),
        "last_week": indicators.moving_average(log_volatility, pair_window, 168),
    }
    metrics_df = candles.withColumn("volatility", indicators.range_volatility())
    metrics_df = metrics_df.withColumn(
        "level", log(col("volatility") + VOLATILITY_FLOOR)
    )
    outcome_cols = [
        col("volatility"),
        lead_one_hour("volatility", pair_window).alias("next_volatility"),
    ]
    train_df, test_df = _build_train_test_sets(
        metrics_df, features, outcome_cols, split
    )

    estimator = LinearRegression(regParam=_RIDGE_PENALTY)
    label = log(col("next_volatility") + VOLATILITY_FLOOR)
    log_forecast = _fit_linear_predictor(
        estimator, train_df, list(features), label, untrained=col("last_day")
    )
    forecast = greatest(exp(log_forecast) - VOLATILITY_FLOOR, lit(0.0))
    return test_df.select(
        *CANDLE_KEY, "volatility", "next_volatility", forecast.alias("forecast")
    )


def _build_train_test_sets(
    candles: DataFrame,
    features: Mapping[str, Column],
    outcome_cols: list[Column],
    split: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, materialized together so window functions run only once."""
    feature_cols = (feature.alias(name) for name, feature in features.items())
    examples = materialize(
        candles.select(*CANDLE_KEY, *outcome_cols, *feature_cols).dropna(), "examples"
    )
    candle_ts = col("price_timestamp")
    split_ts = timestamp_literal(split)
    return examples.filter(candle_ts < add_hours(split_ts, -1)), examples.filter(
        candle_ts >= split_ts
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[str],
    label: Column,
    untrained: Column,
) -> Column:
    """Return the fitted linear predictor as a Column, or ``untrained`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return untrained
    feature_vector = array_to_vector(array(*features)).alias("features")
    model = estimator.fit(
        train_df.select(feature_vector, label.cast("double").alias("label"))
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
