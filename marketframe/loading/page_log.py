"""Metadata log of candle pages, used to skip pages the loader no longer needs to parse.

The log stores page metadata, not checkpoints. Whether a page is still needed depends only on the
stored candles, so a run can be interrupted at any point without losing a page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketframe.feeds.candles import last_open_time, page_rejection_reason
from marketframe.functions.times import to_epoch_millis
from marketframe.operators.keyed import broadcast_if_small, join_before_aggregate
from marketframe.operators.sieve import split_possible_matches
from marketframe.sources.schemas import TableSpec
from marketframe.sources.scratch import materialize
from marketframe.sources.table import is_large

PAGE_LOG = TableSpec(
    "page_log",
    "reply_id bigint, symbol string, fetched_at timestamp_ntz, defect string, "
    "last_open_time timestamp_ntz",
    key=("reply_id", "symbol", "fetched_at"),
    time_column="fetched_at",
)


def select_pages_to_parse(
    pages: DataFrame, cursors: DataFrame, page_log: DataFrame
) -> DataFrame:
    """Select the tracked pairs' pages that are unlogged (``is_new``) or end at or after their cursor.

    Selection does not read response bodies. IDs increase over time, so filtering on the minimum
    selected ID lets the scan skip older files. In large feeds, pages known to be new avoid a shuffle.
    """
    join_keys = list(PAGE_LOG.key)
    start_times = cursors.select("symbol", "start_ts")
    tracked = join_before_aggregate(pages.select(*join_keys), start_times, ["symbol"])
    logged = page_log.withColumn("is_new", lit(False))
    flagged = tracked.join(logged, join_keys, "left").fillna(True, "is_new")
    is_needed = col("is_new") | (to_epoch_millis("last_open_time") >= col("start_ts"))
    needed_keys = materialize(
        flagged.filter(is_needed).select(*join_keys, "is_new").distinct(),
        "needed-pages",
    )
    min_reply_id = needed_keys.agg(F.min("reply_id")).scalar()
    recent_pages, recent_log = (
        df.filter(col("reply_id") >= min_reply_id) for df in (pages, page_log)
    )
    if not is_large(pages):
        return recent_pages.join(needed_keys, join_keys)

    unlogged, possibly_logged = split_possible_matches(
        recent_pages, recent_log, join_keys, PAGE_LOG.time_column
    )
    symbols = broadcast_if_small(cursors.select("symbol"))
    new_pages = unlogged.dropna(subset=join_keys).join(symbols, "symbol", "left_semi")
    return possibly_logged.join(needed_keys, join_keys).unionByName(
        new_pages.withColumn("is_new", lit(True))
    )


def build_log_entries(selected_pages: DataFrame) -> DataFrame:
    """Build one ``PAGE_LOG`` row for each new response in ``selected_pages``."""
    validated = selected_pages.filter("is_new").withColumn(
        "defect", page_rejection_reason()
    )
    last_open_time_col = when(col("defect").isNull(), last_open_time()).alias(
        "last_open_time"
    )
    return validated.select(*PAGE_LOG.key, "defect", last_open_time_col).distinct()
