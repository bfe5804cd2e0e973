"""Ingestion job: load tracked assets and rates, then candles for every tracked pair."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from marketframe.feeds.exchange import in_latest_run, get_tradable_pairs
from marketframe.feeds.listing import select_top_tradable
from marketframe.functions.times import timestamp_literal
from marketframe.loading.assets import refresh_assets, get_tracked_symbols
from marketframe.loading.candles import (
    LOAD_REPORT,
    get_current_cursors,
    candle_range_aggregates,
    load_from_cursors,
    load_report,
)
from marketframe.loading.page_log import build_log_entries, select_pages_to_parse
from marketframe.loading.rates import get_available_rates, sync_fx_rates
from marketframe.loading.store import Store
from marketframe.session import run_concurrently
from marketframe.settings import CANDLES_PER_RUN
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    CANDLE_PAGES,
    EXCHANGE_REPLIES,
    LISTING_PAGES,
    SPOT_REPLIES,
    create_empty_df,
)

log = logging.getLogger(__name__)

_SCHEDULE_REPORT = (
    "loaded_at timestamp_ntz, symbol string, n_new_replies bigint, start_ts bigint, n_rows bigint, "
    "failed boolean, last_open_time timestamp_ntz"
)


@dataclass(frozen=True)
class Feeds:
    """Source data for each stored table, derived from the landed API responses."""

    assets: DataFrame
    rates: DataFrame
    candle_pages: DataFrame


@dataclass(frozen=True)
class _RunResult:
    added: DataFrame
    new_replies: DataFrame
    report: DataFrame


def ingest(
    store: Store, landing_dir: str, clock: datetime, limit: int | None = CANDLES_PER_RUN
) -> DataFrame:
    """Run one load from ``landing_dir`` into ``store`` and return a report per tracked pair.

    If the latest run found no tradable pair, the exchange was unreachable: nothing is loaded, not
    even rates, and the report is empty. Any other failed response affects only its own rows.
    """
    store.ensure_tables()
    feeds = read_feeds(store.spark, landing_dir, clock)
    if feeds is None:
        return create_empty_df(store.spark, LOAD_REPORT.ddl)
    return _load(store, feeds, clock, limit).report


def run_schedule(
    store: Store, landing_dir: str, run_times: Iterable[datetime]
) -> DataFrame:
    """Run the loader for each of ``run_times`` in order, using the responses landed by that time.

    Returns the ``ingest`` report for each run, with the number of responses new to that run.
    """
    store.ensure_tables()
    reports = create_empty_df(store.spark, _SCHEDULE_REPORT)
    for clock in run_times:
        if feeds := read_feeds(store.spark, landing_dir, clock, landed_by=clock):
            result = _load(store, feeds, clock, CANDLES_PER_RUN)
            counts = result.new_replies.groupBy("symbol").agg(
                count("*").alias("n_new_replies")
            )
            report = result.report.join(counts, "symbol", "left").fillna(
                {"n_new_replies": 0}
            )
            reports = reports.unionByName(
                report.withColumn("loaded_at", timestamp_literal(clock))
            )
    return reports


def catch_up(
    store: Store, landing_dir: str, clock: datetime, limit: int | None = CANDLES_PER_RUN
) -> DataFrame:
    """Rerun the loader until it adds no candles, then summarize each tracked pair's history.

    This also recovers from a run interrupted at any point, as the remaining work is derived from
    the stored tables alone. Later runs parse only the pages that extend to or past a cursor.
    """
    store.ensure_tables()
    initial_counts = (
        store.candles.read().groupBy("symbol").agg(count("*").alias("n_before"))
    )
    if feeds := read_feeds(store.spark, landing_dir, clock):
        while not _load(store, feeds, clock, limit).added.isEmpty():
            log.info("The run added candles, so another one follows")

    return (
        get_tracked_symbols(store.assets.read())
        .join(
            store.candles.read().groupBy("symbol").agg(*candle_range_aggregates()),
            "symbol",
            "left",
        )
        .join(initial_counts, "symbol", "left")
        .fillna({"n_rows": 0, "n_before": 0})
        .withColumn("n_added", col("n_rows") - col("n_before"))
        .select("symbol", "n_rows", "n_added", "first_open_time", "last_open_time")
    )


def read_feeds(
    spark: SparkSession,
    landing_dir: str,
    clock: datetime,
    landed_by: datetime | None = None,
) -> Feeds | None:
    """Read the feeds for a run at ``clock``, or return None if no pair is tradable."""
    has_landed = (
        col("fetched_at") <= timestamp_literal(landed_by) if landed_by else lit(True)
    )
    exchange, listing, spot, archive, pages = (
        scan_source(spark, landing_dir, spec).filter(has_landed)
        for spec in (
            EXCHANGE_REPLIES,
            LISTING_PAGES,
            SPOT_REPLIES,
            ARCHIVE_REPLIES,
            CANDLE_PAGES,
        )
    )
    is_latest = in_latest_run(exchange)
    pairs = get_tradable_pairs(exchange.filter(is_latest))
    if pairs.isEmpty():
        log.warning(
            "The latest run in %s found no tradable pair; nothing is loaded",
            landing_dir,
        )
        return None
    return Feeds(
        assets=select_top_tradable(listing.filter(is_latest), pairs),
        rates=get_available_rates(spot, archive, clock.date()),
        candle_pages=pages,
    )


def load_assets_and_rates(store: Store, feeds: Feeds, clock: datetime) -> None:
    """Load assets and rates. This first phase of a run determines the pairs to load candles for."""
    writes = (
        lambda: refresh_assets(store.assets, feeds.assets, clock),
        lambda: sync_fx_rates(store.rates, feeds.rates),
    )
    run_concurrently(store.spark, writes, call)


def _load(store: Store, feeds: Feeds, clock: datetime, limit: int | None) -> _RunResult:
    load_assets_and_rates(store, feeds, clock)
    cursors = get_current_cursors(
        store.candles, get_tracked_symbols(store.assets.read())
    )
    selected_pages = select_pages_to_parse(
        feeds.candle_pages, cursors, store.page_log.read()
    )
    writes = (
        lambda: load_from_cursors(store.candles, cursors, selected_pages, limit),
        lambda: store.page_log.append(build_log_entries(selected_pages)),
    )
    candle_load, new_replies = run_concurrently(store.spark, writes, call)
    return _RunResult(
        candle_load.added, new_replies, load_report(candle_load, store.page_log.read())
    )
