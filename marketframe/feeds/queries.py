"""Built-in queries over the raw responses and trades in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.feeds import candles, exchange, listing, rates, trades
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    CANDLE_PAGES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
    SPOT_REPLIES,
    TRADES,
)
from marketframe.sources.table import create_scratch_table


def parse_exchange_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trading pair entries from all valid exchange info responses."""
    return exchange.parse_exchange_info(scan_source(spark, data_dir, EXCHANGE_REPLIES))


def tradable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs tradable against USDT in each loader run."""
    return exchange.get_tradable_pairs(scan_source(spark, data_dir, EXCHANGE_REPLIES))


def parse_market_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the assets from all valid market listing pages, with their response positions."""
    return listing.parse_market_listing(scan_source(spark, data_dir, LISTING_PAGES))


def top_tradable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tradable assets by market cap for each loader run."""
    pages = scan_source(spark, data_dir, LISTING_PAGES)
    return listing.select_top_tradable(pages, tradable_pairs(spark, data_dir))


def usable_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid USD to NGN rates from the spot and archive feeds."""
    return rates.get_valid_rates(
        scan_source(spark, data_dir, SPOT_REPLIES),
        scan_source(spark, data_dir, ARCHIVE_REPLIES),
    )


def typed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid pages into typed candles."""
    return candles.parse_distinct_candles(scan_source(spark, data_dir, CANDLE_PAGES))


def rejected_candle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected pages to a quarantine table and return them without their payloads."""
    rejected = candles.find_rejected_pages(scan_source(spark, data_dir, CANDLE_PAGES))
    return (
        create_scratch_table(spark, candles.REJECTED_PAGES)
        .replace(rejected)
        .drop("payload")
    )


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into hourly candles."""
    return trades.aggregate_hourly_candles(
        trades.deduplicate_valid_trades(scan_source(spark, data_dir, TRADES))
    )
