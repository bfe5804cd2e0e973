"""Predefined queries that build the models from the stored tables in ``data_dir``.

Marts and exports are written to scratch storage, then read back and returned.
"""

from pyspark.sql import DataFrame, SparkSession

from marketframe.models.marts import ASSET_MART, PRICE_MART, RATE_MART
from marketframe.models.project import Models
from marketframe.models.signals import SIGNAL_MART
from marketframe.sources.csv_export import export_csv, read_export
from marketframe.sources.schemas import TableSpec
from marketframe.sources.scratch import create_scratch_folder
from marketframe.sources.table import create_scratch_table


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored candle version for each pair and hour."""
    return Models.from_sources(spark, data_dir).stg_crypto_prices


def clean_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates, deduplicated by date."""
    return Models.from_sources(spark, data_dir).stg_fx_rates


def clean_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked assets, keyed by trading pair."""
    return Models.from_sources(spark, data_dir).stg_coins


def converted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles enriched with asset name and rank, daily FX rate and NGN close price."""
    return Models.from_sources(spark, data_dir).int_hourly_prices_converted


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension mart."""
    return _build_mart(spark, data_dir, ASSET_MART)


def fx_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange-rate mart."""
    return _build_mart(spark, data_dir, RATE_MART)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly price mart in USD and NGN."""
    return _build_mart(spark, data_dir, PRICE_MART)


def market_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signals mart."""
    return _build_mart(spark, data_dir, SIGNAL_MART)


def export_asset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the asset mart as CSV."""
    return _export_mart(spark, data_dir, ASSET_MART)


def export_fx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the exchange-rate mart as CSV."""
    return _export_mart(spark, data_dir, RATE_MART)


def export_price_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly price mart as CSV."""
    return _export_mart(spark, data_dir, PRICE_MART)


def _build_mart(spark: SparkSession, data_dir: str, mart: TableSpec) -> DataFrame:
    return create_scratch_table(spark, mart).replace(
        Models.from_sources(spark, data_dir)[mart.name]
    )


def _export_mart(spark: SparkSession, data_dir: str, mart: TableSpec) -> DataFrame:
    export_dir = create_scratch_folder(spark, f"{mart.name}-csv")
    export_csv(Models.from_sources(spark, data_dir)[mart.name], export_dir)
    return read_export(spark, export_dir, mart.ddl)
