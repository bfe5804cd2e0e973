"""Dependency graph of the eight models, exposed under their published names."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketframe.models import marts, signals, staging
from marketframe.operators.keyed import MAX_BROADCAST_ROWS
from marketframe.operators.series import SeriesWindows
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import ASSETS, CANDLES, RATES
from marketframe.sources.scratch import materialize
from marketframe.sources.table import Table, is_large

STAGED_SPECS = (staging.STAGED_CANDLES, staging.STAGED_RATES, staging.STAGED_ASSETS)
STAGING_VIEWS = (*(spec.name for spec in STAGED_SPECS), "int_hourly_prices_converted")
MARTS = (marts.ASSET_MART, marts.RATE_MART, marts.PRICE_MART, signals.SIGNAL_MART)


class StagedModels:
    """All models built from staged candles, rates and assets, each planned lazily on first access."""

    def __init__(self, candles: DataFrame, fx: DataFrame, coins: DataFrame):
        self.stg_crypto_prices = candles
        self.stg_fx_rates = fx
        self.stg_coins = coins
        self._windows = SeriesWindows(candles)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def is_scattered(self, name: str) -> bool:
        """Return whether a model must be repartitioned to match the table layout before writing."""
        return True

    def rebuild(self, table: Table) -> DataFrame:
        """Overwrite ``table`` with the model of the same name and return the written rows."""
        return table.replace(
            self[table.spec.name], gather=self.is_scattered(table.spec.name)
        )

    @cached_property
    def int_hourly_prices_converted(self) -> DataFrame:
        return staging.converted_prices(
            self.stg_crypto_prices, self.stg_fx_rates, self.stg_coins
        )

    @cached_property
    def dim_coins(self) -> DataFrame:
        return marts.build_asset_dimension(self.stg_coins)

    @cached_property
    def fct_fx_rates(self) -> DataFrame:
        return marts.build_fx_history(self.stg_fx_rates)

    @cached_property
    def fct_price_history(self) -> DataFrame:
        return marts.build_price_history(
            self.stg_crypto_prices, self.stg_fx_rates, self.stg_coins
        )

    @cached_property
    def fct_crypto_signals(self) -> DataFrame:
        return signals.market_signals(
            self.stg_crypto_prices, self.stg_fx_rates, self.stg_coins, self._windows
        )


class Models(StagedModels):
    """All models built from the three stored tables."""

    def __init__(self, candles: DataFrame, rates: DataFrame, assets: DataFrame):
        fx = staging.clean_fx_rates(rates)
        coins = staging.clean_assets(assets)
        super().__init__(staging.clean_candles(candles), fx, coins)
        self._windows = SeriesWindows(staging.rename_candles(candles))

    @classmethod
    def from_sources(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from plain Parquet copies of the stored tables."""
        return cls(
            *(scan_source(spark, data_dir, spec) for spec in (CANDLES, RATES, ASSETS))
        )

    def staged_once(self) -> StagedModels:
        """Return models over materialized staged candles, so multi-model jobs deduplicate once."""
        candles = materialize(self.stg_crypto_prices, "staged")
        return StagedModels(candles, self.stg_fx_rates, self.stg_coins)


class _PartitionAlignedModels(StagedModels):
    """Models that preserve the layout of staged candles already clustered by table partition.

    This requires broadcasting the assets. If there are too many, the join shuffles the mart rows.
    """

    def __init__(
        self, candles: DataFrame, fx: DataFrame, coins: DataFrame, sized_by: DataFrame
    ):
        self._few_assets = coins.count() <= MAX_BROADCAST_ROWS
        super().__init__(candles, fx, broadcast(coins) if self._few_assets else coins)
        buckets = signals.SIGNAL_MART.buckets if self._few_assets else None
        self._windows = SeriesWindows(sized_by, buckets=buckets)

    def is_scattered(self, name: str) -> bool:
        if name == signals.SIGNAL_MART.name:
            return not self._windows.keeps_buckets
        if name == marts.PRICE_MART.name:
            return not self._few_assets
        return name != staging.STAGED_CANDLES.name


def models_from_stored_table(
    candles: DataFrame, rates: DataFrame, assets: DataFrame
) -> StagedModels:
    """Build the equivalent of ``Models`` with fewer shuffles, for candles read from a ``Table``."""
    if not is_large(candles):
        return Models(candles, rates, assets)
    fx = staging.clean_fx_rates(rates)
    coins = staging.clean_assets(assets)
    staged = staging.clean_candles_low_shuffle(candles)
    return _PartitionAlignedModels(
        staged, fx, coins, sized_by=staging.rename_candles(candles)
    )


def models_from_staged_table(
    candles: DataFrame, fx: DataFrame, coins: DataFrame
) -> StagedModels:
    """Build models like ``models_from_stored_table``, but from inputs that are already staged."""
    if not is_large(candles):
        return StagedModels(candles, fx, coins)
    return _PartitionAlignedModels(candles, fx, coins, sized_by=candles)
