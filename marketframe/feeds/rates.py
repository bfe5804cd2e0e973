"""Parse the two exchange rate feeds: current spot quotes and the daily historical archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, posexplode, struct, to_json, when

from marketframe.feeds.replies import FETCH_ORDER, request_succeeded
from marketframe.functions.parsing import parse_double, parse_json_document
from marketframe.operators.keyed import keep_max_per_key
from marketframe.settings import BASE_CURRENCY, LOCAL_CURRENCY

# JSON keys that locate the rate in a spot response.
_SPOT_QUOTE_KEY = "Realtime Currency Exchange Rate"
_SPOT_RATE_KEY = "5. Exchange Rate"


def parse_fx_spot(responses: DataFrame) -> DataFrame:
    """Parse the rate from each spot response that has one, including zero rates.

    The HTTP status is ignored because this feed reports errors in the payload.
    """
    schema = f"struct<`{_SPOT_QUOTE_KEY}`: struct<`{_SPOT_RATE_KEY}`: string>>"
    raw_rate = parse_json_document(col("payload"), schema)[_SPOT_QUOTE_KEY][
        _SPOT_RATE_KEY
    ]
    return _build_rate_rows(responses, parse_double(raw_rate)).filter(
        col("rate").isNotNull()
    )


def parse_fx_archive(responses: DataFrame) -> DataFrame:
    """Parse the requested date's rate from each successful archive response. Zero means missing."""
    rate = _parse_json_number(_parse_archive_quotes()[LOCAL_CURRENCY.lower()])
    return _build_rate_rows(responses.filter(request_succeeded()), rate).filter(
        col("rate") != 0
    )


def get_latest_archive_rates(responses: DataFrame) -> DataFrame:
    """Return the latest valid archive rate for each requested date."""
    return keep_max_per_key(parse_fx_archive(responses), ["date"], FETCH_ORDER)


def get_valid_rates(
    spot_responses: DataFrame, archive_responses: DataFrame
) -> DataFrame:
    """Return one row per spot or archive response with a valid rate."""
    spot = parse_fx_spot(spot_responses).select(lit("spot").alias("feed"), "*")
    archive = parse_fx_archive(archive_responses).select(
        lit("archive").alias("feed"), "*"
    )
    return spot.unionByName(archive).distinct()


def parse_archive_currencies(responses: DataFrame) -> DataFrame:
    """Return all positive currency rates from each date's latest parseable archive response."""
    parsed = responses.filter(request_succeeded()).withColumn(
        "quotes", _parse_archive_quotes()
    )
    order_key = when(col("quotes").isNotNull(), struct(*FETCH_ORDER))
    quotes = (
        parsed.groupBy("date")
        .agg(max_by("quotes", order_key).alias("quotes"))
        .select("date", posexplode("quotes").alias("pos", "currency", "value"))
        .select(
            "date", "currency", "pos", _parse_json_number(col("value")).alias("rate")
        )
    )
    deduplicated = keep_max_per_key(quotes, ["date", "currency"], ["pos"])
    return deduplicated.filter(col("rate") > 0).drop("pos")


def _parse_archive_quotes() -> Column:
    base = BASE_CURRENCY.lower()
    return parse_json_document(col("payload"), f"struct<{base}: map<string, variant>>")[
        base
    ]


def _parse_json_number(value: Column) -> Column:
    """Parse a variant as a double via its JSON text, so strings and other non-numbers yield null."""
    return parse_double(to_json(value))


def _build_rate_rows(responses: DataFrame, rate: Column) -> DataFrame:
    return responses.select(
        "reply_id",
        "date",
        "fetched_at",
        lit(BASE_CURRENCY).alias("base_currency"),
        lit(LOCAL_CURRENCY).alias("target_currency"),
        rate.alias("rate"),
    )
