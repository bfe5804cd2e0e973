"""Parse the exchange's trading pair list, which each loader run fetches in several responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, posexplode

from marketframe.feeds.replies import deduplicate_replies, request_succeeded
from marketframe.functions.parsing import parse_json_objects
from marketframe.functions.times import timestamp_literal
from marketframe.settings import QUOTE_ASSET

TRADING = "TRADING"

_ENTRY_FIELDS = "symbol string, status string, quoteAsset string"


def parse_exchange_info(responses: DataFrame) -> DataFrame:
    """Parse distinct valid responses into one row per entry, with its position in the response."""
    return _explode_entries(deduplicate_replies(responses.filter(request_succeeded())))


def get_pair_statuses(responses: DataFrame, quote: str = QUOTE_ASSET) -> DataFrame:
    """Return each run's pairs quoted in ``quote`` and whether any entry marks them as tradable."""
    grouped = _get_pairs_for_quote(responses, quote).groupBy("run_at", "symbol")
    return grouped.agg(bool_or("is_tradable").alias("is_tradable"))


def get_tradable_pairs(responses: DataFrame, quote: str = QUOTE_ASSET) -> DataFrame:
    """Return the pairs tradable against ``quote`` in each run."""
    return (
        _get_pairs_for_quote(responses, quote)
        .filter("is_tradable")
        .select("run_at", "symbol")
        .distinct()
    )


def in_latest_run(responses: DataFrame) -> Column:
    """Build a filter, usable on any feed, for the latest run in ``responses``, even if it failed.

    The run timestamp is collected once; filtering on it avoids parsing earlier runs.
    """
    (run_at,) = responses.agg(F.max("run_at")).first()
    return lit(False) if run_at is None else col("run_at") == timestamp_literal(run_at)


def _get_pairs_for_quote(responses: DataFrame, quote: str) -> DataFrame:
    return (
        _explode_entries(responses.filter(request_succeeded()))
        .filter((col("quote_asset") == quote) & col("symbol").isNotNull())
        .withColumn("is_tradable", col("pair_status").eqNullSafe(TRADING))
    )


def _explode_entries(responses: DataFrame) -> DataFrame:
    entries = parse_json_objects(col("payload"), _ENTRY_FIELDS, under="symbols")
    return (
        responses.select(
            "reply_id", "run_at", posexplode(entries).alias("pos", "entry")
        )
        .select("reply_id", "pos", "run_at", "entry.*")
        .withColumnsRenamed({"status": "pair_status", "quoteAsset": "quote_asset"})
    )
