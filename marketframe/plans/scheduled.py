"""Store-level jobs: run the load, build and test pipeline, or apply candle revisions."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from marketframe.loading.candles import LOAD_REPORT, upsert_candles
from marketframe.loading.store import Store
from marketframe.models.marts import ASSET_MART, PRICE_MART, RATE_MART, convert_ohlc
from marketframe.models.project import (
    StagedModels,
    models_from_staged_table,
    models_from_stored_table,
)
from marketframe.models.signals import SIGNAL_MART
from marketframe.models.staging import (
    STAGED_ASSETS,
    STAGED_CANDLES,
    STAGED_RATES,
    clean_assets,
    clean_fx_rates,
    convert_close,
    rename_candles,
)
from marketframe.plans.ingest import ingest
from marketframe.plans.maintain import restate_prices, update_signals
from marketframe.plans.publish import (
    get_mart_tables,
    publish_marts,
    read_published_models,
    register_models,
    get_staged_tables,
)
from marketframe.quality.rules import QUALITY_REPORT, quality_report
from marketframe.session import run_concurrently
from marketframe.settings import CANDLES_PER_RUN
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import CANDLE_PAGES, TableSpec
from marketframe.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    """Pipeline results: rows and failures per pair, published models by name and rule results."""

    load_report: DataFrame
    published: dict[str, DataFrame]
    quality_report: DataFrame


def load_build_test(
    store: Store, landing_dir: str, clock: datetime, limit: int | None = CANDLES_PER_RUN
) -> RunOutcome:
    """Run the load, build and test stages, writing marts and reports alongside the stored tables.

    Rule failures are reported but do not roll back the published models.
    """
    load_report = save_report(
        store, LOAD_REPORT, ingest(store, landing_dir, clock, limit)
    )
    published = publish_marts(store.spark, get_stored_models(store), store.root)
    return RunOutcome(load_report, published, check_models(store))


def check_models(store: Store) -> DataFrame:
    """Evaluate all data quality rules on the published models and save the report."""
    published = read_published_models(store.spark, store.root)
    report = save_report(store, QUALITY_REPORT, quality_report(published, stored=True))
    for model, rule, column, failures, _ in report.filter("NOT passed").collect():
        log.warning("%s.%s fails the %s rule %d times", model, column, rule, failures)
    return report


def apply_revisions(store: Store, landing_dir: str) -> None:
    """Upsert all landed candles, then update the published models and the catalog.

    Candle models are updated incrementally: only in cells affected by the revisions and where an FX
    rate was added or changed since the last build. Small models are fully rebuilt. A partition that
    loses a row is repriced in the same write to avoid rewriting it twice.
    """
    spark, root = store.spark, store.root
    tables = get_staged_tables(spark, root) | get_mart_tables(spark, root)
    if not all(table.version() for table in tables.values()):
        raise FileNotFoundError(f"publish the marts under {root} before revising them")
    price_mart = tables[PRICE_MART.name]
    signal_mart = tables[SIGNAL_MART.name]

    changed_candles = upsert_candles(
        store.candles, scan_source(spark, landing_dir, CANDLE_PAGES)
    )
    rates = store.rates.read()
    assets = store.assets.read()
    fx = clean_fx_rates(rates)
    revised_models = models_from_staged_table(
        rename_candles(changed_candles), fx, clean_assets(assets)
    )
    full_refresh_names = [
        spec.name for spec in (STAGED_RATES, STAGED_ASSETS, RATE_MART, ASSET_MART)
    ]
    run_concurrently(
        spark,
        full_refresh_names,
        lambda name: tables[name].replace(revised_models[name]),
    )
    refresh_fns = {
        STAGED_CANDLES.name: None,
        PRICE_MART.name: partial(convert_ohlc, fx=fx),
    }

    def upsert_model(name: str) -> None:
        tables[name].upsert(
            revised_models[name], revised_models.is_scattered(name), refresh_fns[name]
        )

    run_concurrently(spark, list(refresh_fns), upsert_model)
    update_signals(
        signal_mart,
        store.candles,
        changed_candles,
        rates,
        assets,
        partial(convert_close, fx=fx),
    )
    restate_prices(price_mart, fx)
    restate_prices(signal_mart, fx, convert_close)
    register_models(spark, root, read_published_models(spark, root))


def get_stored_models(store: Store) -> StagedModels:
    """Return models built on the current version of the stored tables."""
    tables = (store.candles, store.rates, store.assets)
    return models_from_stored_table(*(table.read_existing() for table in tables))


def save_report(store: Store, spec: TableSpec, report: DataFrame) -> DataFrame:
    """Evaluate a report once, write it to its table and return the saved rows."""
    return get_report_table(store, spec).replace(report)


def get_report_table(store: Store, spec: TableSpec) -> Table:
    """Return the table that stores the latest report for ``spec``."""
    return Table(store.spark, f"{store.root}/reports", spec)
