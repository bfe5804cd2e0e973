"""Predefined analytics queries over the tables and API responses in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.analytics import (
    backtest,
    comovement,
    currency,
    gaps,
    listings,
    order_flow,
    risk,
    rollups,
    screening,
    technical,
)
from marketframe.feeds.exchange import get_pair_statuses
from marketframe.feeds.listing import parse_listed_assets
from marketframe.feeds.queries import top_tradable
from marketframe.feeds.rates import parse_archive_currencies
from marketframe.models.queries import clean_assets, clean_fx_rates
from marketframe.models.staging import dedup_candles, rename_candles
from marketframe.operators.series import SeriesWindows
from marketframe.quality.validation import scan_valid_candles
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    CANDLE_PAGES,
    CANDLES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
)
from marketframe.sources.table import create_scratch_table


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each pair's hourly history."""
    return gaps.candle_gaps(scan_valid_candles(spark, data_dir))


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the missing hours in every series with flat candles."""
    return gaps.fill_candle_gaps(scan_valid_candles(spark, data_dir))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed requests needed to backfill every gap in the tracked pairs' history."""
    coins = clean_assets(spark, data_dir)
    return gaps.build_refetch_requests(candle_gaps(spark, data_dir)).join(
        coins, "symbol", "left_semi"
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candles with the close in USD and NGN."""
    candles = scan_valid_candles(spark, data_dir)
    return rollups.daily_candles(candles, clean_fx_rates(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    candles = scan_valid_candles(spark, data_dir)
    return rollups.rank_daily_top_movers(candles, clean_assets(spark, data_dir))


def daily_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily buying pressure and mean trade size."""
    return order_flow.daily_order_flow(scan_source(spark, data_dir, CANDLE_PAGES))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by pair and month, with subtotals and a grand total."""
    candles = scan_valid_candles(spark, data_dir)
    return rollups.turnover_rollup(candles, clean_fx_rates(spark, data_dir))


def convert_with_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every close to NGN at the last known rate."""
    candles = scan_valid_candles(spark, data_dir)
    return currency.convert_with_last_rate(candles, clean_fx_rates(spark, data_dir))


def multi_currency_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pair's daily close to every currency in the rate archive."""
    currencies = parse_archive_currencies(scan_source(spark, data_dir, ARCHIVE_REPLIES))
    return currency.multi_currency_closes(
        scan_valid_candles(spark, data_dir), currencies
    )


def local_return_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly NGN returns into asset and FX returns."""
    candles = scan_valid_candles(spark, data_dir)
    return currency.local_return_split(candles, clean_fx_rates(spark, data_dir))


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versions of every listed asset to a history table, and return it."""
    history = listings.build_asset_history(
        parse_listed_assets(scan_source(spark, data_dir, LISTING_PAGES))
    )
    return create_scratch_table(spark, listings.ASSET_HISTORY).replace(history)


def pair_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each USDT pair's tradable status."""
    statuses = get_pair_statuses(scan_source(spark, data_dir, EXCHANGE_REPLIES))
    return listings.build_pair_status_history(statuses)


def point_in_time_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every candle to the market-cap rank known as of its timestamp."""
    listed_assets = parse_listed_assets(scan_source(spark, data_dir, LISTING_PAGES))
    return listings.join_point_in_time_ranks(
        scan_valid_candles(spark, data_dir), listed_assets
    )


def top_ten_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each pair entered and left the top ten tradable assets."""
    return listings.top_ten_tenures(top_tradable(spark, data_dir))


def top_ten_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight hourly index of the top ten tradable assets as of each hour."""
    top_assets = top_tradable(spark, data_dir)
    return listings.top_ten_index(scan_valid_candles(spark, data_dir), top_assets)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and its recovery time."""
    return risk.compute_max_drawdown(scan_valid_candles(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's beta against the largest asset."""
    return risk.compute_market_beta(
        scan_valid_candles(spark, data_dir), clean_assets(spark, data_dir)
    )


def top_asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the 25 top-ranked tracked assets."""
    candles = scan_valid_candles(spark, data_dir)
    return risk.top_asset_correlation(candles, clean_assets(spark, data_dir))


def volatility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly volatility, per pair and market-wide."""
    return risk.compute_volatility_quantiles(scan_valid_candles(spark, data_dir))


def clock_window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and RSI over time-based windows."""
    return technical.compute_time_window_signals(scan_valid_candles(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursively smoothed RSI used by charting tools."""
    return technical.compute_smoothed_rsi(scan_valid_candles(spark, data_dir))


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD for every pair and hour."""
    return technical.macd_signals(scan_valid_candles(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose volume is far above the median of the preceding week."""
    return technical.detect_volume_spikes(scan_valid_candles(spark, data_dir))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screener: each tracked asset's latest price, signals and 24-hour change."""
    fx = clean_fx_rates(spark, data_dir)
    coins = clean_assets(spark, data_dir)
    versions = rename_candles(scan_source(spark, data_dir, CANDLES))
    recent = screening.filter_recent_versions(versions, coins)
    signals = screening.compute_priced_signals(
        dedup_candles(recent), SeriesWindows(versions)
    )
    return screening.latest_signals(signals, fx, coins)


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's runs of consecutive bullish or bearish signals."""
    return screening.trend_runs(*_signals(spark, data_dir))


def rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a pair becomes overbought or oversold."""
    return screening.rsi_alerts(*_signals(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 24-hour forward returns by trend signal and RSI zone."""
    signals, _ = _signals(spark, data_dir)
    return screening.signal_forward_returns(signals)


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each pair only while it is bullish, net of fees."""
    return backtest.backtest_trend_strategy(scan_valid_candles(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly market breadth: bullish share, median RSI and turnover."""
    signals, _ = _signals(spark, data_dir)
    return screening.market_breadth(signals)


def comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with nearly identical hourly returns."""
    return comovement.find_comoving_pairs(scan_valid_candles(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairs into connected components by return similarity.

    An edge between two pairs is missed with probability at most 1e-12.
    """
    return comovement.find_comovement_groups(scan_valid_candles(spark, data_dir))


def _signals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SeriesWindows]:
    versions = rename_candles(scan_source(spark, data_dir, CANDLES))
    windows = SeriesWindows(versions)
    return screening.compute_priced_signals(dedup_candles(versions), windows), windows
