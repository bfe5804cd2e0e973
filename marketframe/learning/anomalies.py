"""Score candles against each pair's baseline to detect bad prints that pass validation.

A pair's hourly range and volume are roughly log-normal. Their centre and scale are estimated from
quartiles, which are robust to the bad prints themselves. Estimation and scoring share one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketframe.analytics.returns import pair_history_window
from marketframe.functions.times import epoch_hour
from marketframe.models.staging import CANDLE_KEY

# Minimum score, in standard deviations, at which a candle is flagged.
ANOMALY_THRESHOLD = 5.0

_QUARTILE_ACCURACY = 500
_NORMAL_INTERQUARTILE_RANGE = 1.349

# Lower bound on the scale, so a pair that always moves one tick is not flagged for moving two.
_MIN_SPREAD = 0.4

# Small-sample correction: the variance is doubled for a history of this many hours.
_SMALL_SAMPLE_HOURS = 6

# A pair that moves in at most this share of its hours is pegged. Its few moves may all be bad
# prints, so its flat hours are included in the baseline, with the range floored at _FLOOR_RANGE.
_PEGGED_SHARE = 0.1
_FLOOR_RANGE = 1e-3


def score_candle_anomalies(
    candles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute three one-sided robust z-scores for each candle, along with their maximum.

    ``range_score`` detects a single bad price, ``jump_score`` a shift of the whole candle, and
    ``volume_score`` a bad quantity. ``reason`` names the highest score for a flagged candle.
    Hours with no price move or no volume have an undefined logarithm: they score 0, and are
    excluded from the baseline unless the pair is pegged.
    """
    log_range = log(col("high_price") / col("low_price"))
    moving_share = avg((log_range > 0).cast("int")).over(Window.partitionBy("symbol"))
    range_floor = when(moving_share <= _PEGGED_SHARE, _FLOOR_RANGE)
    metrics_df = candles.withColumns(
        {"range": log(greatest(log_range, range_floor)), "volume": log("volume_crypto")}
    )
    baseline_df = metrics_df.withColumns(
        {
            "jump": log(_price_jump()),
            "usual_range": _baseline_stats("range"),
            "usual_volume": _baseline_stats("volume"),
        }
    )
    baseline_cols = {
        "range": "usual_range",
        "jump": "usual_range",
        "volume": "usual_volume",
    }
    scores = {
        f"{name}_score": _robust_z_score(name, baseline_col)
        for name, baseline_col in baseline_cols.items()
    }
    max_score = greatest(*scores)
    reason = coalesce(
        *(when(col(f"{name}_score") == max_score, name) for name in baseline_cols)
    )
    return baseline_df.withColumns(scores).select(
        *CANDLE_KEY,
        "price_usd",
        "volume_crypto",
        *scores,
        max_score.alias("anomaly_score"),
        (max_score >= threshold).alias("is_anomaly"),
        when(max_score >= threshold, reason).alias("reason"),
    )


def _price_jump() -> Column:
    """Return the smaller jump into or out of a candle, so a bad print's neighbours are not flagged.

    Prices drift with the square root of time, so a jump across a gap is scaled down accordingly.
    """
    pair_window = pair_history_window()
    hour = epoch_hour("price_timestamp")

    def scaled_jump(price_col: str, neighbour_col: str, offset: int) -> Column:
        log_return = log(col(price_col) / lead(neighbour_col, offset).over(pair_window))
        return F.abs(log_return) / sqrt(
            F.abs(hour - lead(hour, offset).over(pair_window))
        )

    return least(
        scaled_jump("open_price", "price_usd", -1),
        scaled_jump("price_usd", "open_price", 1),
    )


def _baseline_stats(metric_col: str) -> Column:
    pair_window = Window.partitionBy("symbol")
    quartiles = percentile_approx(
        metric_col, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY
    ).over(pair_window)
    return struct(
        quartiles.alias("quartiles"), count(metric_col).over(pair_window).alias("hours")
    )


def _robust_z_score(metric_col: str, baseline_col: str) -> Column:
    q1, median, q3 = (col(baseline_col)["quartiles"][i] for i in range(3))
    scale = greatest((q3 - q1) / _NORMAL_INTERQUARTILE_RANGE, lit(_MIN_SPREAD))
    small_sample_factor = sqrt(
        1 + try_divide(lit(_SMALL_SAMPLE_HOURS), col(baseline_col)["hours"])
    )
    return greatest(
        (col(metric_col) - median) / (scale * small_sample_factor), lit(0.0)
    )
