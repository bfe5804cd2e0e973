"""The asset, exchange-rate and price marts, built from the staging models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from marketframe.functions.indicators import price_change
from marketframe.models.staging import (
    CANDLE_KEY,
    attach_assets,
    attach_fx,
    convert_to_ngn,
)
from marketframe.settings import TOP_RANK
from marketframe.sources.schemas import TableSpec

ASSET_MART = TableSpec(
    "dim_coins",
    "symbol string, coin_name string, market_cap_rank int, image_url string, is_top_5 boolean",
    key=("symbol",),
)
RATE_MART = TableSpec(
    "fct_fx_rates",
    "fx_date date, usd_ngn_rate double, rate_change double",
    key=("fx_date",),
)
# Partitioned by day because a late-arriving rate reprices one day across all pairs.
PRICE_MART = TableSpec(
    "fct_price_history",
    "symbol string, coin_name string, price_timestamp timestamp_ntz, "
    "open_usd double, high_usd double, low_usd double, close_usd double, "
    "open_ngn double, high_ngn double, low_ngn double, close_ngn double, "
    "volume_crypto double, usd_ngn_rate double",
    key=CANDLE_KEY,
    time_column="price_timestamp",
    period="day",
    buckets=1,
)

# Maps the staged OHLC columns to their names in the price mart.
USD_PRICE_NAMES = {
    "open_price": "open_usd",
    "high_price": "high_usd",
    "low_price": "low_usd",
    "price_usd": "close_usd",
}


def top_rank_flag(rank: Column, n: int = TOP_RANK) -> Column:
    """Return whether a market-cap rank is in the top ``n``, or false if the rank is null."""
    return coalesce(rank <= n, lit(False))


def build_asset_dimension(coins: DataFrame) -> DataFrame:
    """Build the asset dimension. Ranks can be stale or tied, so ``is_top_5`` may flag any number of rows."""
    flagged = coins.withColumn("is_top_5", top_rank_flag(col("market_cap_rank")))
    return flagged.select(*ASSET_MART.columns)


def build_fx_history(fx: DataFrame) -> DataFrame:
    """Return each date's rate and its change from the previous stored date, regardless of gaps.

    An unpartitioned window is safe here because there is only one row per calendar day.
    """
    date_window = Window.orderBy(asc_nulls_last("fx_date"))
    rate_change = price_change(col("usd_ngn_rate"), date_window)
    return fx.withColumn("rate_change", rate_change).select(*RATE_MART.columns)


def convert_ohlc(prices: DataFrame, fx: DataFrame) -> DataFrame:
    """Join the FX rate and convert USD OHLC prices to NGN, overwriting existing rate and NGN columns."""
    ngn_columns = {
        name.replace("_usd", "_ngn"): convert_to_ngn(name)
        for name in USD_PRICE_NAMES.values()
    }
    return attach_fx(prices, fx).withColumns(ngn_columns)


def build_price_history(
    candles: DataFrame, fx: DataFrame, coins: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build hourly OHLC prices in USD and NGN, passing through ``extra_columns`` from the candles."""
    with_assets = attach_assets(candles.withColumnsRenamed(USD_PRICE_NAMES), coins)
    return convert_ohlc(with_assets, fx).select(*PRICE_MART.columns, *extra_columns)
