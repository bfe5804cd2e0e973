"""Predefined queries that run complete jobs on scratch copies of the tables in ``data_dir``.

Queries that publish point the session's catalog at those copies, so do not use a shared catalog.
"""

from datetime import datetime, timedelta
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketframe.loading.candles import upsert_candles
from marketframe.loading.rates import (
    get_available_rates,
    sync_fx_rates,
    upsert_fx_rates,
)
from marketframe.loading.store import Store, create_writable_copy
from marketframe.models.marts import PRICE_MART
from marketframe.models.project import Models, models_from_stored_table
from marketframe.models.signals import SIGNAL_MART
from marketframe.models.staging import clean_fx_rates
from marketframe.plans import ingest as loader
from marketframe.plans import maintain, publish, scheduled
from marketframe.settings import DEFAULT_CLOCK
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import (
    ARCHIVE_REPLIES,
    ASSETS,
    CANDLE_PAGES,
    CANDLES,
    RATES,
    SPOT_REPLIES,
)
from marketframe.sources.scratch import materialize, create_scratch_folder
from marketframe.sources.table import create_scratch_table

# Queries that publish use the same catalog names, so they must not run concurrently.
_catalog_lock = Lock()

# Column summed per model as a checksum, so readers can detect changed values.
_SUM_COLUMN_BY_MODEL = {
    "stg_crypto_prices": "price_usd",
    "stg_fx_rates": "usd_ngn_rate",
    "stg_coins": "market_cap_rank",
    "int_hourly_prices_converted": "price_ngn",
    "dim_coins": "market_cap_rank",
    "fct_fx_rates": "usd_ngn_rate",
    "fct_price_history": "close_ngn",
    "fct_crypto_signals": "moving_avg_7d_usd",
}


def ingest(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the loader once and return the load report per tracked pair."""
    return loader.ingest(_copy_store(spark, data_dir), data_dir, clock)


def ingest_first_run(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run an initial load into an empty store and return the candle table."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    loader.ingest(store, data_dir, clock)
    return store.candles.read()


def ingest_restart(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Restart a run interrupted before the candle load and return each pair's history."""
    interrupted_store = _copy_store(spark, data_dir)
    if feeds := loader.read_feeds(spark, data_dir, clock):
        loader.load_assets_and_rates(interrupted_store, feeds, clock)
    return loader.catch_up(Store(spark, interrupted_store.root), data_dir, clock)


def scheduled_loads(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK, days: int = 4
) -> DataFrame:
    """Simulate daily loads up to ``clock`` as responses land, reporting per run and tracked pair."""
    run_times = [clock - timedelta(days=days_ago) for days_ago in reversed(range(days))]
    return loader.run_schedule(_copy_store(spark, data_dir), data_dir, run_times)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views and the four marts, and list them from the catalog."""
    models = Models.from_sources(spark, data_dir)
    with _catalog_lock:
        publish.publish_marts(spark, models, create_scratch_folder(spark, "marts"))
        return publish.describe_catalog(spark, _column_count)


def serve_marts(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Summarize the catalog from a separate session after a build, a load and a revision."""
    store = _copy_store(spark, data_dir)
    reader_session = spark.newSession()

    def snapshot_catalog(build_no: int) -> DataFrame:
        catalog_df = publish.describe_catalog(reader_session, _value_sum)
        return materialize(
            catalog_df.select(lit(build_no).alias("build_no"), "*"), "seen"
        )

    with _catalog_lock:
        publish.publish_marts(spark, scheduled.get_stored_models(store), store.root)
        snapshots = [snapshot_catalog(1)]
        loader.ingest(store, data_dir, clock)
        publish.publish_marts(spark, scheduled.get_stored_models(store), store.root)
        snapshots.append(snapshot_catalog(2))
        upsert_fx_rates(store.rates, scan_source(spark, data_dir, ARCHIVE_REPLIES))
        scheduled.apply_revisions(store, data_dir)
        return reduce(DataFrame.unionByName, [*snapshots, snapshot_catalog(3)])


def load_build_test(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the end-to-end load, build and test job and return the signals mart."""
    with _catalog_lock:
        outcome = scheduled.load_build_test(
            _copy_store(spark, data_dir), data_dir, clock
        )
    return outcome.published[SIGNAL_MART.name]


def incremental_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signals mart, update it incrementally with all landed candles and return it."""
    rates, assets = (scan_source(spark, data_dir, spec) for spec in (RATES, ASSETS))
    pages = scan_source(spark, data_dir, CANDLE_PAGES)
    candles = create_writable_copy(spark, data_dir, CANDLES)
    mart = create_scratch_table(spark, SIGNAL_MART)
    models_from_stored_table(candles.read(), rates, assets).rebuild(mart)
    maintain.update_signals(
        mart, candles, upsert_candles(candles, pages), rates, assets
    )
    return mart.read()


def restate_converted_prices(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Backfill missing FX rates and return the restated price mart rows."""
    spot, archive = (
        scan_source(spark, data_dir, spec) for spec in (SPOT_REPLIES, ARCHIVE_REPLIES)
    )
    mart = create_scratch_table(spark, PRICE_MART)
    mart.replace(Models.from_sources(spark, data_dir).fct_price_history)
    rates = create_writable_copy(spark, data_dir, RATES)
    sync_fx_rates(rates, get_available_rates(spot, archive, clock.date()))
    return maintain.restate_prices(mart, clean_fx_rates(rates.read()))


def _column_count(_: str, rows: DataFrame) -> Column:
    return lit(len(rows.columns)).alias("n_columns")


def _value_sum(model: str, _: DataFrame) -> Column:
    return F.sum(_SUM_COLUMN_BY_MODEL[model]).cast("double").alias("value_sum")


def _copy_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, create_scratch_folder(spark, "store"))
    store.fill(lambda spec: scan_source(spark, data_dir, spec))
    return store
