"""Access to the three stored tables under a shared root directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketframe.loading.page_log import PAGE_LOG
from marketframe.session import run_concurrently
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import ASSETS, CANDLES, RATES, TableSpec
from marketframe.sources.table import Table, create_scratch_table


class Store:
    """The asset, rate and candle tables under ``root``, plus the loader's candle page log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.assets = Table(spark, root, ASSETS)
        self.rates = Table(spark, root, RATES)
        self.candles = Table(spark, root, CANDLES)
        self.tables = (self.assets, self.rates, self.candles)
        self.page_log = Table(spark, root, PAGE_LOG)

    def ensure_tables(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for table in self.tables:
            table.ensure()

    def fill(self, read_source: Callable[[TableSpec], DataFrame]) -> None:
        """Overwrite all three tables, preserving any duplicates and nulls in the input."""
        run_concurrently(
            self.spark,
            self.tables,
            lambda table: table.replace(read_source(table.spec)),
        )


def create_writable_copy(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    """Create a scratch table populated from a read-only source."""
    table = create_scratch_table(spark, spec)
    table.replace(scan_source(spark, data_dir, spec))
    return table
