"""Load the daily USD to NGN exchange rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, date_add, lit

from marketframe.feeds.rates import (
    get_latest_archive_rates,
    parse_fx_archive,
    parse_fx_spot,
)
from marketframe.feeds.replies import FETCH_ORDER
from marketframe.functions.times import day_of
from marketframe.operators.keyed import keep_min_per_key
from marketframe.settings import HISTORY_START
from marketframe.sources.table import Table


def has_rate(rates: DataFrame, day: date) -> DataFrame:
    """Return one row with the number of rows stored for ``day`` and whether any exist."""
    row_count = count("*")
    return rates.filter(col("date") == day).agg(
        row_count.alias("n_rates_today"), (row_count > 0).alias("has_rate")
    )


def find_missing_dates(
    rates: DataFrame, today: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the dates from ``start`` through yesterday with no stored row, and their archive keys."""
    date_spine = rates.sparkSession.range((today - start).days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    missing_dates = date_spine.join(rates, "date", "left_anti")
    return missing_dates.withColumn("archive_key", col("date").cast("string"))


def count_affected_candles(missing_dates: DataFrame, candles: DataFrame) -> DataFrame:
    """Add ``n_candles``, the number of distinct stored candles that open on each missing date.

    ``missing_dates`` has at most one row per day of history, so it is broadcast to filter the scan.
    """
    candle_keys = candles.select(
        "symbol", "open_time", day_of("open_time").alias("date")
    )
    counts = (
        candle_keys.join(broadcast(missing_dates), "date", "left_semi")
        .groupBy("date")
        .agg(count_distinct("symbol", "open_time").alias("n_candles"))
    )
    return missing_dates.join(counts, "date", "left").fillna({"n_candles": 0})


def get_available_rates(
    spot_responses: DataFrame,
    archive_responses: DataFrame,
    today: date,
    start: date = HISTORY_START,
) -> DataFrame:
    """Return the first valid rate fetched for each date from ``start`` through ``today``.

    Today's rate comes only from the spot feed, and earlier rates only from the archive.
    """
    date_col = col("date")
    spot_rates = parse_fx_spot(spot_responses.filter(date_col == today))
    archive_rates = parse_fx_archive(
        archive_responses.filter((date_col >= start) & (date_col < today))
    )
    return keep_min_per_key(
        spot_rates.unionByName(archive_rates), ["date"], FETCH_ORDER
    )


def sync_fx_rates(table: Table, available_rates: DataFrame) -> DataFrame:
    """Append ``available_rates`` for dates not yet in the table, and return the appended rows.

    Existing dates are never updated. Dates with no available rate stay missing until a later run.
    """
    return table.append(available_rates.join(table.read(), "date", "left_anti"))


def upsert_fx_rates(table: Table, archive_responses: DataFrame) -> DataFrame:
    """Upsert the latest valid archive rate for each date."""
    return table.upsert(get_latest_archive_rates(archive_responses))
