"""Transformation job: rebuild the staging models and marts and register them in the SQL catalog.

The catalog holds ``staging.*`` as views and ``analytics.*`` as external tables. Both reference the
files of a specific version, so every job that changes a model must re-register them afterwards.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketframe.models.project import (
    MARTS,
    STAGED_SPECS,
    STAGING_VIEWS,
    StagedModels,
    models_from_staged_table,
)
from marketframe.session import run_concurrently
from marketframe.sources.table import Table

STAGING_SCHEMA = "staging"
MART_SCHEMA = "analytics"

RELATIONS = (
    *(f"{STAGING_SCHEMA}.{name}" for name in STAGING_VIEWS),
    *(f"{MART_SCHEMA}.{mart.name}" for mart in MARTS),
)

# Persistent views must be defined in SQL, so this duplicates ``staging.converted_prices``.
_CONVERTED_PRICES_VIEW = f"""
    CREATE OR REPLACE VIEW {STAGING_SCHEMA}.int_hourly_prices_converted AS
    SELECT symbol, coin_name, market_cap_rank, price_timestamp, open_price, high_price, low_price,
        price_usd, volume_crypto, usd_ngn_rate, price_usd * usd_ngn_rate AS price_ngn
    FROM {STAGING_SCHEMA}.stg_crypto_prices
    LEFT JOIN {STAGING_SCHEMA}.stg_coins USING (symbol)
    LEFT JOIN {STAGING_SCHEMA}.stg_fx_rates ON fx_date = CAST(price_timestamp AS date)
"""


def get_staged_tables(spark: SparkSession, root: str) -> dict[str, Table]:
    """Return the candle, rate and asset tables that back the staging views, keyed by name."""
    return {
        spec.name: Table(spark, f"{root}/{STAGING_SCHEMA}", spec)
        for spec in STAGED_SPECS
    }


def get_mart_tables(spark: SparkSession, root: str) -> dict[str, Table]:
    """Return the four mart tables under ``root``, keyed by name."""
    return {spec.name: Table(spark, f"{root}/{MART_SCHEMA}", spec) for spec in MARTS}


def publish_marts(
    spark: SparkSession, models: StagedModels, root: str
) -> dict[str, DataFrame]:
    """Fully refresh all eight models, register them in the catalog and return them.

    Candles are deduplicated once, and the result is reused by both price marts and both price views.
    """
    staged_models = models_from_staged_table(
        *_rebuild_tables(spark, get_staged_tables(spark, root), models).values()
    )
    published = _get_staging_views(staged_models) | _rebuild_tables(
        spark, get_mart_tables(spark, root), staged_models
    )
    register_models(spark, root, published)
    return published


def read_published_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the current version of all eight models under ``root``."""
    staged_models = StagedModels(
        *(table.read_existing() for table in get_staged_tables(spark, root).values())
    )
    marts = {
        name: mart.read_existing()
        for name, mart in get_mart_tables(spark, root).items()
    }
    return _get_staging_views(staged_models) | marts


def register_models(
    spark: SparkSession, root: str, published: Mapping[str, DataFrame]
) -> None:
    """Point the catalog and this session's temp views at the current files under ``root``."""
    for schema in (STAGING_SCHEMA, MART_SCHEMA):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    tables = [
        *get_staged_tables(spark, root).values(),
        *get_mart_tables(spark, root).values(),
    ]
    run_concurrently(spark, tables, _register_table)
    spark.sql(_CONVERTED_PRICES_VIEW)
    publish_views(published)


def publish_views(relations: Mapping[str, DataFrame]) -> None:
    """Register each relation as a temp view so it can be queried without a schema qualifier."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def describe_catalog(
    spark: SparkSession, metric_fn: Callable[[str, DataFrame], Column]
) -> DataFrame:
    """Return each catalog model's schema name, type, row count and metric, as seen by ``spark``."""

    def describe_relation(relation: str) -> DataFrame:
        # A Spark session caches a table's file listing until the table is refreshed.
        entry = spark.catalog.getTable(relation)
        if not (is_view := entry.tableType == "VIEW"):
            spark.catalog.refreshTable(relation)
        df = spark.sql(f"SELECT * FROM {relation}")
        return df.agg(
            lit(entry.name).alias("model"),
            lit(entry.database).alias("schema_name"),
            lit("view" if is_view else "table").alias("kind"),
            count("*").alias("n_rows"),
            metric_fn(entry.name, df),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, RELATIONS, describe_relation)
    )


def _rebuild_tables(
    spark: SparkSession, tables: Mapping[str, Table], models: StagedModels
) -> dict[str, DataFrame]:
    rebuilt_dfs = run_concurrently(spark, list(tables.values()), models.rebuild)
    return dict(zip(tables, rebuilt_dfs))


def _get_staging_views(staged_models: StagedModels) -> dict[str, DataFrame]:
    return {name: staged_models[name] for name in STAGING_VIEWS}


def _register_table(table: Table) -> None:
    """Register a table or view. Marts are repointed, not dropped, so they stay available."""
    sql = table.spark.sql
    spec = table.spec
    location = table.location()
    if spec in MARTS:
        name = f"{MART_SCHEMA}.{spec.name}"
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl}) USING parquet LOCATION {location!r}"
        )
        sql(f"ALTER TABLE {name} SET LOCATION {location!r}")
    else:
        parquet_select = f"* FROM parquet.`{location}`"
        empty_select = f"inline(CAST(NULL AS array<struct<{spec.ddl}>>))"
        select_body = parquet_select if table.current_folders() else empty_select
        sql(
            f"CREATE OR REPLACE VIEW {STAGING_SCHEMA}.{spec.name} AS SELECT {select_body}"
        )
