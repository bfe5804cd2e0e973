"""Staging models: the stored tables with analyst-facing column names and one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from marketframe.functions.times import day_of, period_of
from marketframe.operators.keyed import keep_max_per_key
from marketframe.operators.sieve import split_possible_duplicates
from marketframe.sources.schemas import CANDLES, TableSpec

CANDLE_KEY = ("symbol", "price_timestamp")
STAGED_CANDLE_DDL = (
    "symbol string, price_timestamp timestamp_ntz, open_price double, high_price double, "
    "low_price double, price_usd double, volume_crypto double, close_time timestamp_ntz"
)
STAGED_CANDLES = TableSpec(
    "stg_crypto_prices",
    STAGED_CANDLE_DDL,
    key=CANDLE_KEY,
    time_column="price_timestamp",
    period=CANDLES.period,
    buckets=CANDLES.buckets,
)
STAGED_RATES = TableSpec(
    "stg_fx_rates",
    "fx_date date, usd_ngn_rate double, target_currency string",
    key=("fx_date",),
)
STAGED_ASSETS = TableSpec(
    "stg_coins",
    "coin_id string, coin_name string, symbol string, market_cap_rank int, image_url string",
    key=("symbol",),
)

# Keep the most complete version (latest close time); the OHLCV values break ties.
CANDLE_VERSION_ORDER = (
    "close_time",
    "open_price",
    "high_price",
    "low_price",
    "price_usd",
    "volume_crypto",
)

_STAGED_CANDLE_NAMES = {
    "open_time": "price_timestamp",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "price_usd",
    "volume": "volume_crypto",
}


def rename_candles(raw_candles: DataFrame) -> DataFrame:
    """Rename stored candle columns to their staging names."""
    return raw_candles.withColumnsRenamed(_STAGED_CANDLE_NAMES)


def dedup_candles(candles: DataFrame) -> DataFrame:
    """Keep the latest version per pair and hour. Null symbols and timestamps are ordinary key values."""
    return keep_max_per_key(candles, CANDLE_KEY, CANDLE_VERSION_ORDER)


def clean_candles(raw_candles: DataFrame) -> DataFrame:
    """Rename and deduplicate candles without filtering out any keys or modifying values."""
    return dedup_candles(rename_candles(raw_candles))


def clean_candles_low_shuffle(raw_candles: DataFrame) -> DataFrame:
    """Like ``clean_candles``, but shuffle only possible duplicates. Input must be cheap to rescan.

    Unique rows stay in their input partitions, and deduplicated rows are rebalanced by period.
    """
    unique, possible_duplicates = split_possible_duplicates(
        rename_candles(raw_candles), CANDLE_KEY, "price_timestamp"
    )
    period = period_of("price_timestamp", STAGED_CANDLES.period)
    deduplicated = (
        dedup_candles(possible_duplicates)
        .withColumn("period", period)
        .hint("rebalance", "period")
    )
    return unique.unionByName(deduplicated.drop("period"))


def rename_fx_rates(raw_rates: DataFrame) -> DataFrame:
    """Select the stored rate columns under their staging names."""
    return raw_rates.select(
        col("date").alias("fx_date"),
        col("rate").alias("usd_ngn_rate"),
        "target_currency",
    )


def dedup_fx_rates(rates: DataFrame) -> DataFrame:
    """Keep the highest rate per date, so a null is never chosen over a non-null rate."""
    return keep_max_per_key(rates, ["fx_date"], ["usd_ngn_rate", "target_currency"])


def clean_fx_rates(raw_rates: DataFrame) -> DataFrame:
    """Rename and deduplicate rates. Missing dates are not filled."""
    return dedup_fx_rates(rename_fx_rates(raw_rates))


def clean_assets(raw_assets: DataFrame) -> DataFrame:
    """Stage the assets. Downstream, ``symbol`` is the trading pair rather than the asset ticker."""
    return raw_assets.select(
        "coin_id",
        col("name").alias("coin_name"),
        col("pair_symbol").alias("symbol"),
        col("rank").alias("market_cap_rank"),
        "image_url",
    )


def attach_fx(
    df: DataFrame, fx: DataFrame, time_column: str = "price_timestamp"
) -> DataFrame:
    """Set ``usd_ngn_rate`` to the rate for each row's calendar day, without forward-filling.

    The staged rates have one row per day regardless of trading volume, so they are safe to broadcast.
    """
    rates = broadcast(fx.select("fx_date", "usd_ngn_rate"))
    same_day = day_of(time_column) == col("fx_date")
    return df.drop("usd_ngn_rate").join(rates, same_day, "left").drop("fx_date")


def attach_assets(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``coin_name`` and ``market_cap_rank`` with a left join, keeping rows for untracked pairs.

    The asset table grows with the data, so Spark decides whether to broadcast it based on its size.
    """
    return df.join(
        coins.select("symbol", "coin_name", "market_cap_rank"), "symbol", "left"
    )


def convert_to_ngn(usd_column: str) -> Column:
    """Convert a USD column to NGN using the rate added by ``attach_fx``."""
    return col(usd_column) * col("usd_ngn_rate")


def convert_close(candles: DataFrame, fx: DataFrame) -> DataFrame:
    """Add the daily FX rate and the NGN close price as ``price_ngn``."""
    return attach_fx(candles, fx).withColumn("price_ngn", convert_to_ngn("price_usd"))


def converted_prices(candles: DataFrame, fx: DataFrame, coins: DataFrame) -> DataFrame:
    """Enrich staged candles with asset name and rank, daily FX rate and NGN close price."""
    return convert_close(attach_assets(candles, coins), fx).select(
        "symbol",
        "coin_name",
        "market_cap_rank",
        *_STAGED_CANDLE_NAMES.values(),
        "usd_ngn_rate",
        "price_ngn",
    )
