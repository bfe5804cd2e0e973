"""Parse and validate candle pages: arrays of hourly candles, each with twelve positional fields.

A page is accepted or rejected as a whole. Dropping only an invalid candle would advance the load
cursor past a gap that is never requested again.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    exists,
    forall,
    from_json,
    isnull,
    json_array_length,
    lit,
    posexplode,
    size,
    transform,
    when,
    window,
)

from marketframe.feeds.replies import (
    FETCH_ORDER,
    deduplicate_replies,
    request_succeeded,
)
from marketframe.functions.parsing import (
    parse_double,
    parse_json_document,
    parse_bigint,
)
from marketframe.functions.times import MAX_EPOCH_MILLIS, from_epoch_millis
from marketframe.operators.keyed import join_summary, keep_max_per_key
from marketframe.sources.schemas import CANDLES, TableSpec
from marketframe.sources.scratch import materialize

# Field indices within a candle. The five fields after the close time are not stored.
_OPEN_TIME_INDEX = 0
_OHLCV_INDICES = {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 5}
_CLOSE_TIME_INDEX = 6
_TRADED_VALUE = 7
_TRADE_COUNT = 8
_TAKER_BUY_VALUE = 10
_CANDLE_FIELD_COUNT = 12
_PAGE_TYPE = "array<array<string>>"

# The feed's canonical page format: unquoted integers for times and counts, quoted plain decimals.
_INTEGER_PATTERN = r"(?:[1-9]\d{0,14}+|0)"
_AMOUNT_PATTERN = r'"\d{1,30}+\.?+\d{0,30}+"'
_CANDLE_PATTERN = rf"\[{_INTEGER_PATTERN}(?:,{_AMOUNT_PATTERN}){{5}}+,{_INTEGER_PATTERN}(?:,{_AMOUNT_PATTERN}|,{_INTEGER_PATTERN}){{5}}+\]"
_CANONICAL_PAGE_PATTERN = rf"\A\[{_CANDLE_PATTERN}(?:,{_CANDLE_PATTERN})*+\]\z"

REJECTED_PAGES = TableSpec(
    "rejected_candle_pages",
    "reply_id bigint, symbol string, status int, fetched_at timestamp_ntz, reason string, "
    "recovered boolean, payload string",
    key=("reply_id",),
    time_column="fetched_at",
)


def page_rejection_reason() -> Column:
    """Return the rejection reason (``http``, ``json``, ``shape`` or ``number``), or null if valid.

    Pages in the canonical format are validated with a single regex match, which is several times
    faster than parsing them and checking each value. Only the remaining pages are parsed.
    """
    parsed = array(parse_json_document(col("payload"), _PAGE_TYPE))
    return when(~request_succeeded(), "http").when(
        ~col("payload").rlike(_CANONICAL_PAGE_PATTERN).eqNullSafe(True),
        transform(parsed, _payload_rejection_reason)[0],
    )


def parse_candles(pages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse valid pages into typed candles without deduplicating.

    ``extra_cols`` may reference the page columns and ``candle``, the array of raw values.
    """
    valid_candles = from_json(
        when(page_rejection_reason().isNull(), col("payload")), _PAGE_TYPE
    )
    candle = col("candle")
    return pages.select("*", posexplode(valid_candles).alias("pos", "candle")).select(
        "reply_id",
        "pos",
        "fetched_at",
        "symbol",
        from_epoch_millis(candle[_OPEN_TIME_INDEX].cast("bigint")).alias("open_time"),
        *(
            candle[index].cast("double").alias(name)
            for name, index in _OHLCV_INDICES.items()
        ),
        from_epoch_millis(candle[_CLOSE_TIME_INDEX].cast("bigint")).alias("close_time"),
        *extra_cols,
    )


def last_open_time() -> Column:
    """Return the latest open time in a valid page, or null if the page is empty."""
    candles = from_json("payload", _PAGE_TYPE)
    open_times = transform(
        candles, lambda candle: candle[_OPEN_TIME_INDEX].cast("bigint")
    )
    return from_epoch_millis(array_max(open_times))


def parse_distinct_candles(pages: DataFrame) -> DataFrame:
    """Parse valid pages into one typed candle per response and position.

    Duplicate responses are rare, so they are identified by ID and only their payloads are shuffled.
    """
    successful = pages.filter(request_succeeded())
    duplicate_ids = (
        successful.groupBy("reply_id")
        .count()
        .filter(col("count") > 1)
        .select("reply_id")
    )
    duplicate_ids = materialize(duplicate_ids, "repeated-replies")
    unique, duplicates = (
        successful.join(duplicate_ids, "reply_id", how)
        for how in ("left_anti", "left_semi")
    )
    return parse_candles(unique.unionByName(deduplicate_replies(duplicates)))


def get_latest_candles(pages: DataFrame) -> DataFrame:
    """Return the latest candle version from valid pages for each pair and open time."""
    return keep_latest_versions(parse_candles(pages))


def get_latest_order_flow(pages: DataFrame) -> DataFrame:
    """Return each candle's latest trade count, turnover and taker buy value; null if unparseable."""
    candle = col("candle")
    order_flow = parse_candles(
        pages,
        parse_bigint(candle[_TRADE_COUNT]).alias("n_trades"),
        parse_double(candle[_TRADED_VALUE]).alias("turnover_usd"),
        parse_double(candle[_TAKER_BUY_VALUE]).alias("taker_buy_usd"),
    )
    return keep_latest_versions(order_flow.drop(*_OHLCV_INDICES, "close_time"))


def keep_latest_versions(candles: DataFrame) -> DataFrame:
    """Deduplicate parsed candles by key, keeping the last occurrence in the latest response."""
    return keep_max_per_key(candles, CANDLES.key, [*FETCH_ORDER, "pos"])


def find_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return distinct rejected pages with the reason and whether the pair has a later valid page."""
    is_rejected = col("reason").isNotNull()
    validated = pages.withColumn("reason", page_rejection_reason())
    results = materialize(
        validated.withColumn("payload", when(is_rejected, validated.payload)),
        "verdicts",
    )
    last_valid = (
        results.filter(~is_rejected)
        .groupBy("symbol")
        .agg(F.max("fetched_at").alias("good_at"))
    )
    recovered = coalesce(col("good_at") > col("fetched_at"), lit(False))
    return (
        join_summary(
            deduplicate_replies(results.filter(is_rejected)),
            last_valid,
            ["symbol"],
            "left",
        )
        .withColumn("recovered", recovered)
        .select(*REJECTED_PAGES.columns)
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per response with its ``defect`` or, if valid, its ``length`` in candles.

    Validation runs before deduplication, so only the results are shuffled, not the payloads.
    """
    candle_count = when(col("defect").isNull(), json_array_length("payload")).alias(
        "length"
    )
    validated = pages.withColumn("defect", page_rejection_reason())
    return validated.select(*FETCH_ORDER, "defect", candle_count).distinct()


def aggregate_feed_health(verdicts: DataFrame) -> DataFrame:
    """Count responses, HTTP errors, invalid pages, empty pages and candles per hour."""
    defect, length = col("defect"), col("length")
    counts = {
        "n_replies": F.count("*"),
        "n_http_errors": count_if(defect == "http"),
        "n_bad_pages": count_if(defect != "http"),
        "n_empty_pages": count_if(length == 0),
        "n_candles": coalesce(F.sum(length), lit(0)),
    }
    return (
        verdicts.groupBy(window("fetched_at", "1 hour"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(col("window.start").alias("hour_start"), *counts)
    )


def _payload_rejection_reason(candles: Column) -> Column:
    return (
        when(candles.isNull() | exists(candles, isnull), "json")
        .when(
            exists(candles, lambda candle: size(candle) != _CANDLE_FIELD_COUNT), "shape"
        )
        .when(~forall(candles, _has_valid_numbers), "number")
    )


def _has_valid_numbers(candle: Column) -> Column:
    """Check that the open time is valid and the other stored fields are valid or null."""
    ohlcv_values = [candle[index] for index in _OHLCV_INDICES.values()]
    checks = [
        _is_valid_epoch_millis(candle[_OPEN_TIME_INDEX]),
        candle[_CLOSE_TIME_INDEX].isNull()
        | _is_valid_epoch_millis(candle[_CLOSE_TIME_INDEX]),
        *(value.isNull() | parse_double(value).isNotNull() for value in ohlcv_values),
    ]
    return reduce(and_, checks)


def _is_valid_epoch_millis(text: Column) -> Column:
    return (
        parse_bigint(text).between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS).eqNullSafe(True)
    )
