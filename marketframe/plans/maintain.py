"""Incremental updates to published marts that avoid rebuilding unchanged history."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    bool_or,
    broadcast,
    col,
    count_if,
    desc_nulls_first,
    lit,
    unix_date,
    when,
)

from marketframe.functions.times import day_of
from marketframe.models.marts import convert_ohlc
from marketframe.models.project import models_from_stored_table
from marketframe.models.signals import LOOKBACK_ROWS, SIGNAL_MART
from marketframe.models.staging import attach_fx, rename_candles
from marketframe.operators.keyed import MAX_BROADCAST_ROWS
from marketframe.operators.sieve import bitmap_position
from marketframe.sources.scratch import cached, materialize
from marketframe.sources.table import Transform, Table


@dataclass(frozen=True)
class AffectedRange:
    """The days of each series to reprocess for a set of new or updated candles.

    A change alters the signals of its own row and of the next ``LOOKBACK_ROWS``; those days are
    affected. Recomputing them also requires the days that hold the preceding ``LOOKBACK_ROWS``.
    Window frames are row-based, so with gaps either range can span any length of time.
    """

    days: DataFrame

    def needed_rows(self, table: Table) -> DataFrame:
        """Return the rows of ``table`` to recompute from, reading only the cells that hold them."""
        return self._on_days(
            table.read_near(self.days, "day"), table.spec.time_column, "needed"
        )

    def update(
        self,
        mart: Table,
        signals: DataFrame,
        repartition: bool = True,
        refresh: Transform | None = None,
    ) -> None:
        """Upsert the affected days of ``signals``, computed from ``needed_rows``, into ``mart``."""
        affected_rows = self._on_days(signals, "price_timestamp", "affected")
        mart.upsert(affected_rows, repartition or not self._is_small, refresh)

    def _on_days(self, df: DataFrame, time_col: str, bitmap_col: str) -> DataFrame:
        word, bit = _day_bitmap_position(time_col)
        bitmap = broadcast(self._words) if self._is_small else self._words
        is_set = (word == col("word")) & (col(bitmap_col).bitwiseAND(bit) != 0)
        return df.join(bitmap, is_set, "left_semi")

    @cached_property
    def _words(self) -> DataFrame:
        """The days as a bitmap, 64 per row, compact enough to broadcast for very many pairs."""
        word, bit = _day_bitmap_position("day")
        return self.days.groupBy(word.alias("word")).agg(
            bit_or(bit).alias("needed"),
            bit_or(when(col("affected"), bit)).alias("affected"),
        )

    @cached_property
    def _is_small(self) -> bool:
        return self._words.count() <= MAX_BROADCAST_ROWS


@contextmanager
def compute_affected_range(
    changed: DataFrame, published: DataFrame
) -> Iterator[AffectedRange]:
    """Compute the affected range from the key columns of both inputs, aggregated to daily counts.

    New rows are not counted, which can only make the range wider than necessary.
    """
    day = day_of("price_timestamp").alias("day")
    flagged_rows = published.select(
        "symbol", day, lit(False).alias("changed")
    ).unionByName(changed.select("symbol", day, lit(True).alias("changed")))
    daily_counts = flagged_rows.groupBy("symbol", "day").agg(
        count_if(~col("changed")).alias("n_rows"), bool_or("changed").alias("changed")
    )
    asc_window = Window.partitionBy("symbol").orderBy(asc_nulls_last("day"))
    desc_window = Window.partitionBy("symbol").orderBy(desc_nulls_first("day"))
    end = col("end")
    start = col("end") - col("n_rows")
    rows_since_change = start - F.max(when(col("changed"), end)).over(asc_window)
    rows_until_change = F.min(when(col("changed"), start)).over(desc_window) - end
    classified_days = daily_counts.withColumn(
        "end", F.sum("n_rows").over(asc_window)
    ).select(
        "symbol",
        "day",
        (rows_since_change < LOOKBACK_ROWS).alias("affected"),
        (rows_until_change < LOOKBACK_ROWS).alias("leads_up"),
    )
    with cached(classified_days.filter(col("affected") | col("leads_up"))) as days:
        yield AffectedRange(days)


def update_signals(
    mart: Table,
    candles: Table,
    changed: DataFrame,
    rates: DataFrame,
    assets: DataFrame,
    refresh: Transform | None = None,
) -> None:
    """Recompute the signal rows that the already upserted ``changed`` candles may affect.

    ``refresh`` applies to the other rows that are rewritten with them, as in ``Table.upsert``.
    """
    with compute_affected_range(
        rename_candles(changed), mart.read_near(changed)
    ) as affected_range:
        models = models_from_stored_table(
            affected_range.needed_rows(candles), rates, assets
        )
        repartition = models.is_scattered(SIGNAL_MART.name)
        affected_range.update(mart, models.fct_crypto_signals, repartition, refresh)


def restate_prices(
    mart: Table,
    fx: DataFrame,
    convert: Callable[[DataFrame, DataFrame], DataFrame] = convert_ohlc,
) -> DataFrame:
    """Reprice the days whose rate in ``mart`` differs from the staged rate, and return their rows.

    Stale days are detected by comparison rather than taken from the last rate load, so the next run
    completes an interrupted restatement. There is at most one row per day, so they are broadcast.
    """
    day = day_of("price_timestamp")
    applied_rates = (
        mart.read()
        .select(day.alias("day"), col("usd_ngn_rate").alias("used"))
        .distinct()
    )
    is_stale = ~col("used").eqNullSafe(col("usd_ngn_rate"))
    stale_days = materialize(
        attach_fx(applied_rates, fx, "day").filter(is_stale).select("day"), "days"
    )
    mart.rewrite_near(stale_days, "day", lambda prices: convert(prices, fx))
    return mart.read_near(stale_days, "day").join(
        broadcast(stale_days), day == col("day"), "left_semi"
    )


def _day_bitmap_position(time_col: str) -> tuple[Column, Column]:
    return bitmap_position(["symbol"], unix_date(day_of(time_col)))
