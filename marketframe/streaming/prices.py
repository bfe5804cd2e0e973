"""Live marts built from a stream of candle versions."""

from pyspark.sql import DataFrame

from marketframe.models.marts import PRICE_MART, USD_PRICE_NAMES, build_price_history
from marketframe.models.signals import SIGNAL_COLUMNS_DDL, with_signals
from marketframe.models.staging import (
    CANDLE_KEY,
    STAGED_CANDLE_DDL,
    dedup_candles,
    rename_candles,
)
from marketframe.operators.series import SeriesWindows
from marketframe.plans.maintain import compute_affected_range
from marketframe.sources.schemas import CANDLES, TableSpec
from marketframe.streaming.live_table import LIVE_BUCKETS, LiveTable, PricedTable


class LivePriceHistory(PricedTable):
    """The price mart. Rows store ``close_time`` so stale versions cannot overwrite newer ones."""

    source = CANDLES
    spec = TableSpec(
        "live_price_history",
        f"{PRICE_MART.ddl}, close_time timestamp_ntz",
        key=CANDLE_KEY,
        time_column="price_timestamp",
        period="week",
        buckets=LIVE_BUCKETS,
    )

    def absorb(self, batch_df: DataFrame) -> None:
        incoming_df = rename_candles(batch_df)
        mart_columns = [USD_PRICE_NAMES.get(name, name) for name in incoming_df.columns]
        candles_df = dedup_candles(
            incoming_df.union(self.stored_versions(incoming_df).select(*mart_columns))
        )
        self.table.upsert(
            build_price_history(candles_df, *self.lookups(), "close_time")
        )


class LiveSignals(LiveTable):
    """The latest version of every candle, stored with its signals so both update atomically.

    A late or revised candle, however old, also updates later rows whose window frames it affects.
    """

    source = CANDLES
    spec = TableSpec(
        "live_signals",
        f"{STAGED_CANDLE_DDL}, {SIGNAL_COLUMNS_DDL}",
        key=CANDLE_KEY,
        time_column="price_timestamp",
        period="week",
        buckets=LIVE_BUCKETS,
    )

    def absorb(self, batch_df: DataFrame) -> None:
        incoming_df = rename_candles(batch_df).dropna(subset=list(CANDLE_KEY))
        if self.table.version() == 0:
            self.table.replace(self._signals(incoming_df))
            return
        with compute_affected_range(
            incoming_df, self.table.read_near(incoming_df)
        ) as affected_range:
            versions_df = (
                affected_range.needed_rows(self.table)
                .select(*incoming_df.columns)
                .unionByName(incoming_df)
            )
            affected_range.update(self.table, self._signals(versions_df))

    @staticmethod
    def _signals(versions_df: DataFrame) -> DataFrame:
        return with_signals(dedup_candles(versions_df), SeriesWindows(versions_df))
