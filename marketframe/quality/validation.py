"""Completeness and plausibility checks for candles.

Valid candles are aligned to the hour, with one per pair and hour. Each pair therefore has at most
8,760 valid candles per year, regardless of its stored row count. The analytics rely on this bound
when partitioning windows by pair.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from marketframe.functions.times import is_on_the_hour
from marketframe.models.staging import CANDLE_KEY, STAGED_CANDLE_DDL, clean_candles
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import CANDLES, TableSpec

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "price_usd")
VALID_COLUMNS = (*CANDLE_KEY, *PRICE_COLUMNS, "volume_crypto")

QUARANTINED_CANDLES = TableSpec(
    "quarantined_candles", f"{STAGED_CANDLE_DDL}, reason string", CANDLE_KEY
)


def valid_candles(staged_candles: DataFrame) -> DataFrame:
    """Return staged candles that pass all checks, with no fallback to older versions."""
    return staged_candles.filter(
        reduce(and_, _build_validation_checks().values())
    ).select(*VALID_COLUMNS)


def filter_invalid_candles(staged_candles: DataFrame) -> DataFrame:
    """Return invalid staged candles, with the first failed check in ``reason``."""
    reason = coalesce(
        *(
            when(~is_valid, failure_reason)
            for failure_reason, is_valid in _build_validation_checks().items()
        )
    )
    return staged_candles.withColumn("reason", reason).filter(col("reason").isNotNull())


def scan_valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid candles from the stored table in ``data_dir``."""
    return valid_candles(clean_candles(scan_source(spark, data_dir, CANDLES)))


def _build_validation_checks() -> dict[str, Column]:
    """Return the conditions a valid candle must satisfy, keyed by failure reason."""
    low = col("low_price")
    high = col("high_price")
    return {
        "missing_value": reduce(and_, map(isnotnull, VALID_COLUMNS)),
        "off_the_hour": is_on_the_hour("price_timestamp"),
        "price_not_positive": low > 0,
        "open_outside_range": col("open_price").between(low, high),
        "close_outside_range": col("price_usd").between(low, high),
        "negative_volume": col("volume_crypto") >= 0,
    }
