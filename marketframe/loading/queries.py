"""Predefined queries that run individual load steps on the tables and responses in ``data_dir``.

Steps that modify a table write to a scratch copy, then read it back and return it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from marketframe.feeds import listing
from marketframe.feeds import queries as feeds
from marketframe.feeds.exchange import in_latest_run, get_tradable_pairs
from marketframe.loading import assets, candles, rates
from marketframe.loading.store import create_writable_copy
from marketframe.settings import DEFAULT_CLOCK
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    ASSETS,
    CANDLE_PAGES,
    CANDLES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
    RATES,
    SPOT_REPLIES,
)
from marketframe.sources.scratch import materialize
from marketframe.sources.table import create_scratch_table


def load_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return one row indicating whether the assets are fresh and whether today's rate is stored."""
    rate_status = rates.has_rate(scan_source(spark, data_dir, RATES), clock.date())
    asset_status = assets.check_freshness(scan_source(spark, data_dir, ASSETS), clock)
    combined = asset_status.withColumn(
        "today", rate_status.select(struct(*rate_status.columns)).scalar()
    )
    return combined.select(*asset_status.columns, "today.*")


def refresh_assets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert the latest run's top ten tradable assets if the table is stale, and return the table."""
    table = create_writable_copy(spark, data_dir, ASSETS)
    assets.refresh_assets(
        table, listing.select_top_tradable(*_read_latest_run(spark, data_dir)), clock
    )
    return table.read()


def upsert_assets(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert all of the latest run's tradable assets, not just the top ten, and return the table."""
    table = create_writable_copy(spark, data_dir, ASSETS)
    pages, pairs = _read_latest_run(spark, data_dir)
    listed_assets = listing.keep_top_asset_per_pair(listing.parse_listed_assets(pages))
    assets.upsert_assets(
        table, listing.filter_tradable_assets(listed_assets, pairs), clock
    )
    return table.read()


def replay_asset_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the asset table from all past runs, with a refresh count per pair."""
    top_assets = materialize(feeds.top_tradable(spark, data_dir), "top-assets")
    rebuilt = assets.replay_asset_refreshes(top_assets)
    return create_scratch_table(spark, assets.REPLAYED_ASSETS).replace(rebuilt)


def missing_dates(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the past dates to request from the rate archive, with their affected candle counts."""
    missing = rates.find_missing_dates(
        scan_source(spark, data_dir, RATES), clock.date()
    )
    return rates.count_affected_candles(missing, scan_source(spark, data_dir, CANDLES))


def sync_fx_rates(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Append today's spot rate and missing historical rates, and return the rate table."""
    table = create_writable_copy(spark, data_dir, RATES)
    spot, archive = (
        scan_source(spark, data_dir, spec) for spec in (SPOT_REPLIES, ARCHIVE_REPLIES)
    )
    rates.sync_fx_rates(table, rates.get_available_rates(spot, archive, clock.date()))
    return table.read()


def upsert_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive rates and return the rate table."""
    table = create_writable_copy(spark, data_dir, RATES)
    rates.upsert_fx_rates(table, scan_source(spark, data_dir, ARCHIVE_REPLIES))
    return table.read()


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of the next candle request for each tracked pair."""
    return candles.load_cursors(
        _read_tracked_symbols(spark, data_dir), scan_source(spark, data_dir, CANDLES)
    )


def sync_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append up to 1,000 candles per tracked pair in one run and return the candle table."""
    table = create_writable_copy(spark, data_dir, CANDLES)
    pages = scan_source(spark, data_dir, CANDLE_PAGES)
    candles.sync_candles(table, _read_tracked_symbols(spark, data_dir), pages)
    return table.read()


def backfill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the candle load until all pairs have caught up, and report what each run added."""
    table = create_writable_copy(spark, data_dir, CANDLES)
    pages = scan_source(spark, data_dir, CANDLE_PAGES)
    return candles.backfill_candles(
        table, _read_tracked_symbols(spark, data_dir), pages
    )


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched candles and return the candle table."""
    table = create_writable_copy(spark, data_dir, CANDLES)
    candles.upsert_candles(table, scan_source(spark, data_dir, CANDLE_PAGES))
    return table.read()


def replay_candle_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a page-by-page load and return each candle with the ID of its source response."""
    pages = scan_source(spark, data_dir, CANDLE_PAGES)
    return candles.replay_candle_loads(
        pages, materialize(load_cursors(spark, data_dir), "cursors")
    )


def _read_latest_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the latest run's listing pages and tradable pairs."""
    exchange, pages = (
        scan_source(spark, data_dir, spec) for spec in (EXCHANGE_REPLIES, LISTING_PAGES)
    )
    is_latest = in_latest_run(exchange)
    return pages.filter(is_latest), get_tradable_pairs(exchange.filter(is_latest))


def _read_tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.get_tracked_symbols(scan_source(spark, data_dir, ASSETS))
