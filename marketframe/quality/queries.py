"""Predefined data quality queries over the tables and API responses in ``data_dir``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.feeds.candles import get_latest_candles
from marketframe.feeds.rates import get_latest_archive_rates
from marketframe.models.project import Models
from marketframe.models.staging import clean_assets, clean_candles, clean_fx_rates
from marketframe.quality import coverage, monitoring, reconcile, rules, validation
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    ASSETS,
    CANDLE_PAGES,
    CANDLES,
    RATES,
    TRADES,
)
from marketframe.sources.scratch import materialize
from marketframe.sources.table import create_scratch_table

# Source columns that should be unique, although no constraint enforces it.
_IDENTIFIER_COLUMNS = (
    (RATES, "date"),
    (ASSETS, "pair_symbol"),
    (ASSETS, "coin_id"),
    (CANDLE_PAGES, "reply_id"),
    (TRADES, "trade_id"),
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every declared rule on the staging models and marts."""
    models = Models.from_sources(spark, data_dir).staged_once()
    return rules.quality_report({name: models[name] for name in rules.MODEL_RULES})


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged candles that violate a not-null rule."""
    required_columns = rules.MODEL_RULES["stg_crypto_prices"].not_null
    staged_candles = clean_candles(scan_source(spark, data_dir, CANDLES))
    return rules.check_not_null(
        staged_candles.select(*required_columns, "close_time"), required_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in the source identifier columns, before any cleaning."""
    duplicate_dfs = (
        rules.check_unique(scan_source(spark, data_dir, spec), [column]).select(
            lit(spec.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("value"),
            "n_rows",
        )
        for spec, column in _IDENTIFIER_COLUMNS
    )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (pair, hour) keys in the candle table."""
    return rules.check_unique_key(scan_source(spark, data_dir, CANDLES), CANDLES.key)


def valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid staged candles to a quarantine table and return the valid ones."""
    staged_candles = materialize(
        clean_candles(scan_source(spark, data_dir, CANDLES)), "staged"
    )
    create_scratch_table(spark, validation.QUARANTINED_CANDLES).replace(
        validation.filter_invalid_candles(staged_candles)
    )
    return validation.valid_candles(staged_candles)


def stale_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete, restated and missing candles at or before the load cursor."""
    feed_candles = get_latest_candles(scan_source(spark, data_dir, CANDLE_PAGES))
    return reconcile.stale_candles(scan_source(spark, data_dir, CANDLES), feed_candles)


def stale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rates that differ from the archive, with their impact on NGN turnover."""
    fx = clean_fx_rates(scan_source(spark, data_dir, RATES))
    archive_rates = get_latest_archive_rates(
        scan_source(spark, data_dir, ARCHIVE_REPLIES)
    )
    return reconcile.stale_rates(
        fx, archive_rates, validation.scan_valid_candles(spark, data_dir)
    )


def untracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored symbols with no tracked asset, flagging misspellings of tracked pairs."""
    coins = clean_assets(scan_source(spark, data_dir, ASSETS))
    return monitoring.find_untracked_symbols(
        scan_source(spark, data_dir, CANDLES), coins
    )


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least six hours in which a pair's price was constant."""
    return monitoring.find_frozen_prices(validation.scan_valid_candles(spark, data_dir))


def trade_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade arrival latency per hour."""
    return monitoring.trade_delays(scan_source(spark, data_dir, TRADES))


def trades_outside_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced outside their hourly candle's low-to-high range."""
    candles = validation.scan_valid_candles(spark, data_dir)
    return reconcile.trades_outside_candles(
        scan_source(spark, data_dir, TRADES), candles
    )


def daily_coverage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pairs and candles per day, and distinct pairs per trailing week."""
    return coverage.daily_coverage_estimates(scan_source(spark, data_dir, CANDLES))
