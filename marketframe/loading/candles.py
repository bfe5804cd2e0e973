"""Load hourly candles incrementally, using each pair's latest stored candle as its cursor."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit, struct

from marketframe.feeds.candles import (
    get_latest_candles,
    keep_latest_versions,
    parse_candles,
)
from marketframe.feeds.replies import FETCH_ORDER
from marketframe.functions.times import (
    day_of,
    from_epoch_millis,
    timestamp_literal,
    to_epoch_millis,
)
from marketframe.operators.keyed import (
    broadcast_if_small,
    join_before_aggregate,
    keep_max_per_key,
    keep_min_per_key,
)
from marketframe.settings import CANDLES_PER_RUN, HISTORY_START
from marketframe.sources.schemas import CANDLES, TableSpec
from marketframe.sources.scratch import materialize
from marketframe.sources.table import Table

LOAD_REPORT = TableSpec(
    "load_report",
    "symbol string, start_ts bigint, n_rows bigint, failed boolean, last_open_time timestamp_ntz",
    key=("symbol",),
)


@dataclass(frozen=True)
class CandleLoadResult:
    """Result of one load run: its starting cursors and the candles it appended."""

    cursors: DataFrame
    added: DataFrame


def load_cursors(
    symbols: DataFrame, candles: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return each pair's latest stored open time and next request start in epoch milliseconds."""
    latest_open_times = candles.groupBy("symbol").agg(
        F.max("open_time").alias("last_open_time")
    )
    start_ts = coalesce(
        to_epoch_millis("last_open_time") + 1, to_epoch_millis(timestamp_literal(start))
    )
    return symbols.join(latest_open_times, "symbol", "left").withColumn(
        "start_ts", start_ts
    )


def candles_after_cursor(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return all fetched versions of the tracked pairs' candles that open at or after their cursor.

    Untracked pairs are filtered out before parsing, and earlier candles before any shuffle.
    """
    return _filter_from_cursor(parse_candles(_with_cursor(pages, cursors), "cursor"))


def limit_per_symbol(
    candles: DataFrame, limit: int | None = CANDLES_PER_RUN
) -> DataFrame:
    """Return the earliest ``limit`` candles per pair, or all candles if ``limit`` is None.

    Spark applies the limit within each task before the shuffle, so a large backlog stays cheap.
    """
    if limit is None:
        return candles
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("open_time"))
    return (
        candles.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def sync_candles(
    table: Table,
    symbols: DataFrame,
    pages: DataFrame,
    limit: int | None = CANDLES_PER_RUN,
) -> CandleLoadResult:
    """Append the next ``limit`` candles per symbol, using the latest fetched version of each."""
    return load_from_cursors(table, get_current_cursors(table, symbols), pages, limit)


def get_current_cursors(table: Table, symbols: DataFrame) -> DataFrame:
    """Compute the table's current load cursors and materialize them for reuse within a run."""
    return materialize(load_cursors(symbols, table.read()), "cursors")


def load_from_cursors(
    table: Table, cursors: DataFrame, pages: DataFrame, limit: int | None
) -> CandleLoadResult:
    """Append candles from each cursor onward. Their keys cannot exist yet, so no upsert is needed."""
    pending = keep_latest_versions(
        candles_after_cursor(pages, broadcast_if_small(cursors))
    )
    return CandleLoadResult(cursors, table.append(limit_per_symbol(pending, limit)))


def backfill_candles(
    table: Table, symbols: DataFrame, pages: DataFrame, limit: int = CANDLES_PER_RUN
) -> DataFrame:
    """Load ``limit`` candles per pair per run until none remain; summarize by pair and run.

    The pages are parsed once and reused across runs.
    """
    cursors = get_current_cursors(table, symbols)
    backlog = materialize(
        keep_latest_versions(candles_after_cursor(pages, cursors)), "backlog"
    )
    runs: list[DataFrame] = []
    while True:
        added = table.append(
            limit_per_symbol(_filter_from_cursor(_with_cursor(backlog, cursors)), limit)
        )
        runs.append(added.withColumn("run_no", lit(len(runs) + 1)))
        if added.isEmpty():
            return (
                reduce(DataFrame.unionByName, runs)
                .groupBy("symbol", "run_no")
                .agg(*candle_range_aggregates())
            )
        cursors = get_current_cursors(table, symbols)


def candle_range_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's candle count and first and last open times."""
    return [
        count("*").alias("n_rows"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
    ]


def upsert_candles(table: Table, pages: DataFrame) -> DataFrame:
    """Upsert the latest fetched version of every candle and return the upserted batch.

    Unlike the incremental load, this corrects incomplete candles and fills gaps before the cursor.
    """
    return table.upsert(get_latest_candles(pages))


def load_report(result: CandleLoadResult, log_entries: DataFrame) -> DataFrame:
    """Report each pair's cursor, rows added, last open time and whether its latest response failed.

    ``log_entries`` holds the ``defect`` logged for each response, so pages are not revalidated.
    """
    added_stats = result.added.groupBy("symbol").agg(
        count("*").alias("n_rows"), F.max("open_time").alias("last_added")
    )
    latest_entries = keep_max_per_key(
        log_entries.drop("last_open_time"), ["symbol"], FETCH_ORDER
    )
    return (
        result.cursors.join(added_stats, "symbol", "left")
        .join(latest_entries, "symbol", "left")
        .select(
            "symbol",
            "start_ts",
            coalesce("n_rows", lit(0)).alias("n_rows"),
            col("defect").isNotNull().alias("failed"),
            coalesce("last_added", "last_open_time").alias("last_open_time"),
        )
    )


def replay_candle_loads(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the candles a page-by-page load in fetch order would add, with their ``reply_id``.

    Each page advances the cursor past its latest candle, so a candle is loaded from the first page
    that contains it, unless an earlier page contained a later candle. Instead of looping, this takes
    a running minimum of the fetch order in reverse time order, within each day and then across days.
    """
    pending = candles_after_cursor(pages, cursors)
    deduplicated = keep_min_per_key(pending, CANDLES.key, [*FETCH_ORDER, -col("pos")])
    first_versions = materialize(deduplicated, "first-versions").withColumns(
        {"day": day_of("open_time"), "page": struct(*FETCH_ORDER)}
    )
    day_desc_window = Window.partitionBy("symbol").orderBy(desc("day"))
    later_days_window = day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_day_minimums = (
        first_versions.groupBy("symbol", "day")
        .agg(F.min("page").alias("page"))
        .select(
            "symbol",
            "day",
            F.min("page").over(later_days_window).alias("first_of_later_days"),
        )
    )
    intraday_window = Window.partitionBy("symbol", "day").orderBy(desc("open_time"))
    earliest_page = least(F.min("page").over(intraday_window), "first_of_later_days")
    return (
        first_versions.join(later_day_minimums, ["symbol", "day"])
        .withColumn("first_to_reach", earliest_page)
        .filter(col("page") == col("first_to_reach"))
        .select(*CANDLES.columns, "reply_id")
    )


def _with_cursor(df: DataFrame, cursors: DataFrame) -> DataFrame:
    start_times = cursors.select(
        "symbol", from_epoch_millis(col("start_ts")).alias("cursor")
    )
    return join_before_aggregate(df, start_times, ["symbol"])


def _filter_from_cursor(candles: DataFrame) -> DataFrame:
    return candles.filter(col("open_time") >= col("cursor")).drop("cursor")
