"""Load the tracked assets: every pair that has ever ranked among the top tradable assets."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from marketframe.functions.times import timestamp_literal
from marketframe.settings import ASSET_MAX_AGE
from marketframe.sources.schemas import ASSETS, TableSpec
from marketframe.sources.table import Table

log = logging.getLogger(__name__)

REPLAYED_ASSETS = TableSpec(
    "replayed_coins", f"{ASSETS.ddl}, n_refreshes bigint", ASSETS.key
)


def check_freshness(
    assets: DataFrame, clock: datetime, max_age: timedelta = ASSET_MAX_AGE
) -> DataFrame:
    """Return one row with the last refresh time and whether its age at ``clock`` is under ``max_age``."""
    last_update = F.max("updated_at")
    is_fresh = coalesce(last_update > timestamp_literal(clock - max_age), lit(False))
    return assets.agg(last_update.alias("last_update"), is_fresh.alias("is_fresh"))


def get_tracked_symbols(assets: DataFrame) -> DataFrame:
    """Return the pairs to load candles for, in a ``symbol`` column."""
    return assets.select(col("pair_symbol").alias("symbol"))


def upsert_assets(table: Table, records: DataFrame, clock: datetime) -> None:
    """Upsert one full row per pair. Pairs not in ``records`` keep their existing rows and ranks."""
    table.upsert(records.withColumn("updated_at", timestamp_literal(clock)))


def refresh_assets(table: Table, top_assets: DataFrame, clock: datetime) -> None:
    """Upsert one run's top tradable assets, unless the table is still fresh."""
    last_update, is_fresh = check_freshness(table.read(), clock).first()
    if is_fresh:
        log.info("The assets were refreshed at %s and stay as they are", last_update)
    else:
        upsert_assets(table, top_assets, clock)


def replay_asset_refreshes(
    top_assets: DataFrame, max_age: timedelta = ASSET_MAX_AGE
) -> DataFrame:
    """Rebuild the asset table by replaying the refresh for each past run's top assets.

    Whether a run is skipped depends on the last run that refreshed, so the run times are reduced
    sequentially. The array holds one timestamp per scheduled run, regardless of feed size.
    """

    def append_if_stale(acc: Column, run_at: Column) -> Column:
        is_fresh = run_at < try_element_at(acc, lit(-1)) + lit(max_age)
        return when(is_fresh, acc).otherwise(array_append(acc, run_at))

    empty_array = array().cast("array<timestamp_ntz>")
    refresh_times = aggregate(
        sort_array(collect_set("run_at")), empty_array, append_if_stale
    )
    refreshes = top_assets.agg(refresh_times.alias("runs")).select(
        explode("runs").alias("run_at")
    )
    upserts = top_assets.join(refreshes, "run_at").withColumnRenamed(
        "run_at", "updated_at"
    )
    return (
        upserts.groupBy("pair_symbol")
        .agg(
            max_by(struct(*ASSETS.columns), "updated_at").alias("last"),
            count("*").alias("n_refreshes"),
        )
        .select("last.*", "n_refreshes")
    )
