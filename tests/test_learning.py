"""Tests that the ML models beat simple baselines on holdout data and detect injected anomalies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, when

from marketframe.functions.indicators import range_volatility
from marketframe.functions.times import add_hours, timestamp_literal
from marketframe.learning import anomalies, forecasts
from marketframe.quality.validation import PRICE_COLUMNS, scan_valid_candles
from marketframe.settings import DEFAULT_SPLIT
from marketframe.sources.scratch import materialize
from tests.support import (
    assert_rows,
    make_candle,
    hour,
    collect_in_time_order,
    collect_sorted_rows,
    make_candle_series,
    valid,
)

FORECASTS = {
    "p_up": forecasts.predict_direction,
    "forecast": forecasts.forecast_volatility,
}


@pytest.fixture(scope="module")
def candles(spark, data_dir):
    return materialize(scan_valid_candles(spark, data_dir), "candles")


def make_candles_from_returns(symbol, log_returns, wicks, volumes) -> list[tuple]:
    """Build synthetic candles from the given log returns."""
    closes = 100 * np.exp(np.cumsum(log_returns))
    opens = np.append(100, closes[:-1])
    highs = np.maximum(opens, closes) * (1 + wicks)
    lows = np.minimum(opens, closes) * (1 - wicks)
    return [
        make_candle(
            symbol,
            n,
            closes[n],
            open=opens[n],
            high=highs[n],
            low=lows[n],
            volume=volumes[n],
        )
        for n in range(len(closes))
    ]


def test_direction_model_beats_chance_on_holdout_set(candles):
    scored_pdf = (
        forecasts.predict_direction(candles, DEFAULT_SPLIT).toArrow().to_pandas()
    )
    went_up = scored_pdf.went_up
    p_up = scored_pdf.p_up
    roc_auc = (p_up.rank()[went_up].mean() - (went_up.sum() + 1) / 2) / (~went_up).sum()

    def log_loss(predicted):
        return -np.log(np.where(went_up, predicted, 1 - predicted)).mean()

    assert scored_pdf.price_timestamp.min() == DEFAULT_SPLIT and len(scored_pdf) > 5_000
    assert roc_auc > 0.55 and log_loss(p_up) < log_loss(went_up.mean())


def test_volatility_model_beats_both_naive_baselines(candles):
    scored_pdf = (
        forecasts.forecast_volatility(candles, DEFAULT_SPLIT).toArrow().to_pandas()
    )
    train_df = candles.where(col("price_timestamp") < timestamp_literal(DEFAULT_SPLIT))
    (train_mean,) = train_df.agg(avg(range_volatility())).first()

    def mae(predicted):
        return (scored_pdf.next_volatility - predicted).abs().mean()

    assert (scored_pdf.forecast >= 0).all()
    assert mae(scored_pdf.forecast) < 0.9 * min(
        mae(scored_pdf.volatility), mae(train_mean)
    )


@pytest.mark.parametrize("column", FORECASTS)
def test_scores_have_no_lookahead_or_holdout_leakage(candles, column):
    timestamp = col("price_timestamp")
    split_time = timestamp_literal(DEFAULT_SPLIT)
    is_compared = (col("symbol") < "M") & (timestamp <= add_hours(split_time, 24))
    factor = when((timestamp >= split_time) & ~is_compared, 2.0).otherwise(1.0)
    perturbed_df = candles.withColumns(
        {c: col(c) * factor for c in ("high_price", "price_usd")}
    )
    before_df, after_df = (
        FORECASTS[column](df, DEFAULT_SPLIT)
        .where(is_compared)
        .select("symbol", timestamp, column)
        for df in (candles, perturbed_df)
    )
    assert not before_df.isEmpty()
    assert_rows(after_df, before_df)


@pytest.mark.parametrize("split", [0, 3], ids=["no history", "flat history"])
@pytest.mark.parametrize("column", FORECASTS)
def test_scores_stay_in_range_with_empty_or_constant_training_data(column, split):
    scored_df = FORECASTS[column](valid(make_candle_series("A", [1] * 6)), hour(split))
    scores = collect_in_time_order(scored_df, column)
    assert len(scores) == 5 - split and all(0 <= score < 1 for score in scores)
    assert column != "p_up" or min(scores) > 0


def test_flags_only_the_anomalous_candle_in_pegged_series():
    # Injected anomalies: a candle with all prices at 10x, a 10x close, and a low that is 3% off.
    faults = {"WHOLE": (10.0, {}), "CLOSE": (10.0, {"open": 1.0, "low": 1.0})}
    faults["WICK"] = (1.0, {"low": 0.97})
    rows = [
        make_candle(symbol, 200, close, **overrides)
        for symbol, (close, overrides) in faults.items()
    ]
    rows += [
        row
        for symbol in faults
        for row in make_candle_series(symbol, [1] * 200 + [None] + [1] * 200)
    ]
    flagged_df = anomalies.score_candle_anomalies(valid(rows)).where("is_anomaly")
    assert collect_sorted_rows(flagged_df, "symbol", "price_timestamp", "reason") == [
        ("CLOSE", hour(200), "range"),
        ("WHOLE", hour(200), "jump"),
        ("WICK", hour(200), "range"),
    ]


def test_flags_injected_anomalies_but_not_adjacent_candles():
    rng = np.random.default_rng(10)
    wicks = rng.lognormal(-6, 0.5, 500)
    volumes = rng.lognormal(5, 0.7, 500)
    rows = make_candles_from_returns("A", rng.normal(0, 0.005, 500), wicks, volumes)
    rows += make_candles_from_returns(
        "WILD", rng.normal(0, 0.1, 500), 20 * wicks, 1e6 * volumes
    )
    candles_df = valid(
        rows + make_candle_series("PEGGED", [1] * 50) + make_candle_series("NEW", [7])
    )

    # Injected anomalies: a misplaced decimal point in a close, a whole candle and a volume.
    faults = [(100, ["high_price", "price_usd"], 10), (200, PRICE_COLUMNS, 10)]
    for n, columns, factor in [*faults, (300, ["volume_crypto"], 1_000)]:
        is_target = (col("symbol") == "A") & (
            col("price_timestamp") == timestamp_literal(hour(n))
        )
        multiplier = when(is_target, factor).otherwise(1)
        candles_df = candles_df.withColumns(
            {name: col(name) * multiplier for name in columns}
        )

    scored_df = anomalies.score_candle_anomalies(candles_df)
    assert scored_df.where("anomaly_score >= 0").count() == 1_051
    assert collect_sorted_rows(
        scored_df.where("is_anomaly"), "symbol", "price_timestamp", "reason"
    ) == [
        ("A", hour(100), "range"),
        ("A", hour(200), "jump"),
        ("A", hour(300), "volume"),
    ]
