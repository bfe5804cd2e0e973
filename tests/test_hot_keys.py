"""Skew tests on synthetic data in which one (symbol, hour) key holds a third of all rows.

When a hot key cannot be pre-aggregated, Spark must be able to apply its skew join optimization.
"""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, lit, when

from marketframe.feeds.candles import keep_latest_versions, find_rejected_pages
from marketframe.functions.times import add_hours, timestamp_literal
from marketframe.loading.candles import candles_after_cursor
from marketframe.models.staging import clean_candles
from marketframe.operators.keyed import with_key_not_in
from marketframe.quality.reconcile import stale_candles, trades_outside_candles
from marketframe.quality.validation import valid_candles
from marketframe.session import override_conf
from marketframe.sources.schemas import CANDLES
from tests.support import START, get_physical_plan, make_candle_payload, text

ROWS, PAIRS, HOURS = 30_000, 100, 47

# Disable auto-broadcast and partition coalescing, and lower the skew thresholds for small data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}


@pytest.fixture
def market(spark):
    """Yield a skewed DataFrame that combines the columns of candles, trades and failed pages."""
    row_id, is_hot = col("id"), col("id") % 3 == 0
    timestamp = add_hours(
        timestamp_literal(START), when(is_hot, 0).otherwise(row_id % HOURS)
    )
    columns = {
        "symbol": when(is_hot, "HOT").otherwise((row_id % PAIRS).cast("string")),
        **dict.fromkeys(
            ["open_time", "close_time", "trade_time", "fetched_at"], timestamp
        ),
        **dict.fromkeys(
            ["open", "high", "low", "close", "volume", "price", "quantity"],
            row_id + 1.0,
        ),
        **dict.fromkeys(["trade_id", "reply_id"], row_id),
        "status": when(row_id < 1_000, 200).otherwise(500),
        "payload": lit("[]"),
    }
    with ExitStack() as stack:
        for key, value in SKEW_JOIN_CONF.items():
            stack.enter_context(override_conf(spark, key, value))
        yield spark.range(ROWS, numPartitions=8).withColumns(columns)


def uses_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_upsert_uses_skew_join_for_key_with_many_versions(market):
    stored = market.select(*CANDLES.columns)
    assert uses_skew_join(
        with_key_not_in(stored, stored.filter("close < 3"), CANDLES.key)
    )


def test_trade_reconciliation_uses_skew_join_for_hot_hour(market):
    candles = valid_candles(clean_candles(market.select(*CANDLES.columns)))
    assert uses_skew_join(trades_outside_candles(market, candles))


def test_rejected_pages_use_skew_join_for_hot_pair(market):
    pages = market.select("reply_id", "symbol", "status", "fetched_at", "payload")
    assert uses_skew_join(find_rejected_pages(pages))


def test_cursor_lookup_uses_skew_join_for_hot_pair(market):
    pages = market.select("reply_id", "symbol", "status", "fetched_at", "payload")
    cursors = market.filter(col("id") < 3).select("symbol", lit(0).alias("start_ts"))
    body = lit(text([make_candle_payload(0)]))
    new_candles = candles_after_cursor(pages.withColumn("payload", body), cursors)
    assert uses_skew_join(keep_latest_versions(new_candles))


def test_stale_candle_check_uses_skew_join_for_key_with_many_versions(market):
    stored = market.select(*CANDLES.columns)
    assert uses_skew_join(stale_candles(stored, stored.filter("close < 3")))
