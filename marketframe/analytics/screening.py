"""Signal analytics: the screener, alerts, trend runs, forward returns and market breadth.

``signals`` arguments are the output of ``compute_priced_signals``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketframe.functions.indicators import rsi_zone
from marketframe.functions.times import add_hours, day_of, is_on_the_hour, time_of_day
from marketframe.models.marts import build_asset_dimension
from marketframe.models.signals import LOOKBACK_ROWS, with_signals
from marketframe.models.staging import CANDLE_KEY, convert_close
from marketframe.operators.keyed import join_before_aggregate, keep_max_per_key
from marketframe.operators.median import exact_median
from marketframe.operators.series import SeriesWindows
from marketframe.settings import RSI_ROWS
from marketframe.sources.scratch import materialize


def compute_priced_signals(
    staged_candles: DataFrame, windows: SeriesWindows
) -> DataFrame:
    """Compute signals for rows with a symbol, a timestamp and a positive price.

    Rows without a positive price are filtered out afterwards, so they still count in window frames.
    """
    keyed_candles = staged_candles.dropna(subset=list(CANDLE_KEY))
    return with_signals(keyed_candles, windows).filter(col("price_usd") > 0)


def filter_recent_versions(versions: DataFrame, coins: DataFrame) -> DataFrame:
    """Filter to the candle versions that the tracked pairs' latest priced signals may depend on.

    The latest priced row is only known after deduplication, but it is no earlier than the last hour
    in which every version has a positive price. Each pair therefore needs that day, all later days,
    and enough earlier days to fill the lookback frame. Two hour bitmasks per day give this cutoff.
    """
    price_date = day_of("price_timestamp")
    hour_bit = expr("shiftleft(1, hour(price_timestamp))")
    unpriced_bit = when(col("price_usd") > 0, 0).otherwise(hour_bit)
    daily_masks = (
        versions.dropna(subset=list(CANDLE_KEY))
        .groupBy("symbol", price_date.alias("day"))
        .agg(bit_or(hour_bit).alias("hours"), bit_or(unpriced_bit).alias("doubtful"))
        .join(coins, "symbol", "left_semi")
    )
    latest_first = Window.partitionBy("symbol").orderBy(desc("day"))
    later_days = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_lookback_day = bool_or(col("hours") != col("doubtful")).over(later_days)
    cutoffs = (
        daily_masks.withColumn("history", when(is_lookback_day, bit_count("hours")))
        .withColumn("found", zeroifnull(F.sum("history").over(later_days)))
        .filter(col("found") < LOOKBACK_ROWS)
        .groupBy("symbol")
        .agg(F.min("day").alias("first_day"))
    )
    with_cutoff = join_before_aggregate(
        versions, materialize(cutoffs, "first-days"), ["symbol"]
    )
    return with_cutoff.filter(price_date >= col("first_day")).drop("first_day")


def latest_signals(signals: DataFrame, fx: DataFrame, coins: DataFrame) -> DataFrame:
    """Return every tracked asset with its latest price, signals and 24-hour change."""
    signal_columns = ["moving_avg_7d_usd", "rsi_14h", "trend_signal"]
    change = col("price_usd") / _price_at_day_offset(-1) - 1
    changes = signals.select(
        *CANDLE_KEY, "price_usd", *signal_columns, change.alias("change_24h")
    )
    latest = convert_close(
        keep_max_per_key(changes, ["symbol"], ["price_timestamp"]), fx
    )
    assets = build_asset_dimension(coins).drop("image_url")
    return assets.join(latest, "symbol", "left").select(
        *assets.columns,
        "price_timestamp",
        "price_usd",
        "price_ngn",
        *signal_columns,
        "change_24h",
    )


def trend_runs(signals: DataFrame, windows: SeriesWindows) -> DataFrame:
    """Find each pair's bullish and bearish runs, with the return up to the next run's start."""
    trend = col("trend_signal")

    def mark_boundaries(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "position": col("row_no"),
                "is_first": ~trend.eqNullSafe(lag(trend).over(window)),
                "is_last": ~trend.eqNullSafe(lead(trend).over(window)),
                "next_price": lead("price_usd").over(window),
            }
        )

    def add_run_end(boundaries: DataFrame, window: WindowSpec) -> DataFrame:
        current_row = struct("price_timestamp", "position", "next_price")
        run_end = when(col("is_last"), current_row).otherwise(
            lead(current_row).over(window)
        )
        return boundaries.withColumn("last", run_end)

    marked = windows.apply(signals, mark_boundaries, before=1, after=1)
    runs = windows.apply(
        marked.filter(col("is_first") | col("is_last")), add_run_end, after=1
    )
    return runs.filter("is_first").select(
        "symbol",
        col("price_timestamp").alias("start_time"),
        col("last.price_timestamp").alias("end_time"),
        trend,
        (col("last.position") - col("position") + 1).alias("n_rows"),
        (col("last.next_price") / col("price_usd") - 1).alias("run_return"),
    )


def rsi_alerts(signals: DataFrame, windows: SeriesWindows) -> DataFrame:
    """Return the rows where a pair becomes overbought or oversold, after the RSI warm-up period."""
    zone = col("zone")

    def add_previous_zone(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_zone = when(col("row_no") > RSI_ROWS, lag(zone).over(window))
        return df.withColumn("previous_zone", previous_zone)

    with_zone = signals.withColumn("zone", rsi_zone(col("rsi_14h")))
    return (
        windows.apply(with_zone, add_previous_zone, before=1)
        .filter((zone != "neutral") & (zone != col("previous_zone")))
        .select(*CANDLE_KEY, zone, "previous_zone", "price_usd", "rsi_14h")
    )


def signal_forward_returns(signals: DataFrame) -> DataFrame:
    """Summarize 24-hour forward returns by trend signal and RSI zone."""
    group_keys = ["trend_signal", "zone"]
    returns = signals.select(
        "symbol",
        "trend_signal",
        rsi_zone(col("rsi_14h")).alias("zone"),
        (_price_at_day_offset(1) / col("price_usd") - 1).alias("outcome"),
    )
    returns = materialize(returns.filter(isnotnull("outcome")), "forward-returns")
    summary = returns.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        count_distinct("symbol").alias("n_symbols"),
        avg("outcome").alias("mean_return"),
        (count_if(col("outcome") > 0) / count("*")).alias("share_up"),
    )
    medians = exact_median(returns, group_keys, "outcome").withColumnRenamed(
        "median", "median_return"
    )
    return summary.join(medians, group_keys).select(
        *group_keys, "n_rows", "n_symbols", "mean_return", "median_return", "share_up"
    )


def market_breadth(signals: DataFrame) -> DataFrame:
    """Compute the bullish pair count and share, median RSI and turnover per clock hour."""
    group_keys = ["price_timestamp"]
    hourly_signals = signals.filter(is_on_the_hour("price_timestamp")).select(
        *group_keys,
        "rsi_14h",
        (col("trend_signal") == "Bullish").alias("is_bullish"),
        (col("price_usd") * greatest("volume_crypto", lit(0.0))).alias("turnover"),
    )
    hourly_signals = materialize(hourly_signals, "hourly-readings")
    summary = hourly_signals.groupBy(*group_keys).agg(
        count("*").alias("n_symbols"),
        count_if("is_bullish").alias("n_bullish"),
        F.sum("turnover").alias("turnover_usd"),
    )
    return summary.join(
        exact_median(hourly_signals, group_keys, "rsi_14h"), group_keys
    ).select(
        *group_keys,
        "n_symbols",
        "n_bullish",
        (col("n_bullish") / col("n_symbols")).alias("bullish_share"),
        col("median").alias("median_rsi"),
        "turnover_usd",
    )


def _price_at_day_offset(days: int) -> Column:
    """Return the pair's price exactly one day earlier (-1) or later (1), or null if missing.

    Partitioning by symbol and time of day gives one row per day, so consecutive days are adjacent.
    """
    window = Window.partitionBy("symbol", time_of_day("price_timestamp")).orderBy(
        "price_timestamp"
    )
    is_exact = lead("price_timestamp", days).over(window) == add_hours(
        "price_timestamp", 24 * days
    )
    return when(is_exact, lead("price_usd", days).over(window))
