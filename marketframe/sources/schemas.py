"""Schema definitions for the stored tables, raw feed responses and trades."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and logical primary key.

    A table with a ``time_column`` is partitioned by ``period``: day, week or month.
    If ``buckets`` is set, it is also hash-partitioned on ``symbol`` into that many buckets.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    time_column: str | None = None
    period: str = "month"
    buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.split()[0] for field in self.ddl.split(", ")]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)


CANDLES = TableSpec(
    "raw_klines",
    "symbol string, open_time timestamp_ntz, open double, high double, low double, close double, "
    "volume double, close_time timestamp_ntz",
    key=("symbol", "open_time"),
    time_column="open_time",
    period="week",
    buckets=8,
)
RATES = TableSpec(
    "raw_fx_rates",
    "date date, base_currency string, target_currency string, rate double",
    key=("date",),
)
ASSETS = TableSpec(
    "target_coins",
    "pair_symbol string, coin_id string, name string, symbol string, rank int, image_url string, "
    "updated_at timestamp_ntz",
    key=("pair_symbol",),
)
TRADES = TableSpec(
    "trade_ticks",
    "trade_id bigint, symbol string, trade_time timestamp_ntz, price double, quantity double, "
    "received_at timestamp_ntz",
    key=("trade_id",),
    time_column="trade_time",
    period="day",
)


def _reply_table_spec(name: str, request_ddl: str) -> TableSpec:
    ddl = f"reply_id bigint, {request_ddl}, status int, fetched_at timestamp_ntz, payload string"
    return TableSpec(name, ddl, key=("reply_id",), time_column="fetched_at")


CANDLE_PAGES = _reply_table_spec("kline_pages", "symbol string")
LISTING_PAGES = _reply_table_spec("listing_pages", "run_at timestamp_ntz, page int")
EXCHANGE_REPLIES = _reply_table_spec("exchange_replies", "run_at timestamp_ntz")
SPOT_REPLIES = _reply_table_spec("fx_spot_replies", "date date")
ARCHIVE_REPLIES = _reply_table_spec("fx_archive_replies", "date date")

INPUTS = (
    CANDLES,
    RATES,
    ASSETS,
    TRADES,
    CANDLE_PAGES,
    LISTING_PAGES,
    EXCHANGE_REPLIES,
    SPOT_REPLIES,
    ARCHIVE_REPLIES,
)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0).select(inline(lit(None).cast(f"array<struct<{ddl}>>"))).limit(0)
    )
