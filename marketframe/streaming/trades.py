"""Live tables built from a stream of trades that may include duplicates and late arrivals."""

from pyspark.sql import DataFrame

from marketframe.feeds.trades import (
    deduplicate_valid_trades,
    aggregate_hourly_candles,
    filter_valid_trades,
    compute_sliding_vwap,
)
from marketframe.models.staging import attach_assets, attach_fx, convert_to_ngn
from marketframe.operators.keyed import keep_max_per_key
from marketframe.sources.schemas import CANDLES, TRADES, TableSpec
from marketframe.streaming.live_table import LIVE_BUCKETS, LiveTotals, PricedTable


class _TradeTotals(LiveTotals):
    source = TRADES
    seen_spec = TableSpec(
        "seen_trades",
        "trade_id bigint, symbol string, trade_time timestamp_ntz, price double, quantity double",
        key=TRADES.key,
        time_column="trade_time",
        period="day",
        buckets=LIVE_BUCKETS,
    )
    events = staticmethod(deduplicate_valid_trades)


class LiveHourlyCandles(_TradeTotals):
    """Hourly candles aggregated from deduplicated trades."""

    spec = TableSpec(
        "live_hourly_candles",
        f"{CANDLES.ddl}, quote_volume double, n_trades bigint",
        key=CANDLES.key,
        time_column="open_time",
        period="day",
        buckets=LIVE_BUCKETS,
    )
    totals = staticmethod(aggregate_hourly_candles)


class LiveVwap(_TradeTotals):
    """Each pair's VWAP over a one-hour window that slides every 15 minutes."""

    spec = TableSpec(
        "live_vwap",
        "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, n_trades bigint, "
        "volume double, vwap double",
        key=("symbol", "window_start"),
        time_column="window_start",
        period="day",
        buckets=LIVE_BUCKETS,
    )
    totals = staticmethod(compute_sliding_vwap)


class LivePriceBoard(PricedTable):
    """Each pair's last traded price in USD and NGN."""

    source = TRADES
    spec = TableSpec(
        "live_price_board",
        "symbol string, coin_name string, trade_id bigint, trade_time timestamp_ntz, "
        "price_usd double, price_ngn double",
        key=("symbol",),
    )

    def absorb(self, batch_df: DataFrame) -> None:
        columns = ["symbol", "trade_id", "trade_time", "price_usd"]
        incoming_df = (
            filter_valid_trades(batch_df)
            .withColumnRenamed("price", "price_usd")
            .select(*columns)
        )
        trades_df = self.table.read().select(*columns).unionByName(incoming_df)
        latest_df = keep_max_per_key(trades_df, ["symbol"], ["trade_time", "trade_id"])
        rates_df, assets_df = self.lookups()
        enriched_df = attach_fx(
            attach_assets(latest_df, assets_df), rates_df, "trade_time"
        )
        self.table.replace(
            enriched_df.withColumn("price_ngn", convert_to_ngn("price_usd"))
        )
