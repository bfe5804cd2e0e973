"""Currency conversions beyond the mart's same-day NGN rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    max_by,
    min_by,
    sequence,
)

from marketframe.analytics.rollups import aggregate_daily_usd_candles
from marketframe.functions.times import day_of, period_of
from marketframe.models.staging import attach_fx, convert_to_ngn


def convert_with_last_rate(candles: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert each close to NGN at the latest positive rate as of its date, adding the rate's age.

    Rates are forward-filled onto a daily calendar, which is broadcast to avoid shuffling the
    candles. Dates past the end of the calendar use its last day.
    """
    rates = fx.filter(col("usd_ngn_rate") > 0).dropna(subset="fx_date")
    valid_until = date_sub(lead("fx_date").over(Window.orderBy("fx_date")), 1)
    calendar = rates.withColumn("until", coalesce(valid_until, "fx_date")).select(
        explode(sequence("fx_date", "until")).alias("day"), "fx_date", "usd_ngn_rate"
    )
    price_date = day_of("price_timestamp")
    return (
        candles.withColumn(
            "day", least(price_date, rates.agg(F.max("fx_date")).scalar())
        )
        .join(broadcast(calendar), "day", "left")
        .select(
            "symbol",
            "price_timestamp",
            "price_usd",
            col("fx_date").alias("rate_date"),
            "usd_ngn_rate",
            datediff(price_date, "fx_date").alias("rate_age_days"),
            convert_to_ngn("price_usd").alias("price_ngn"),
        )
    )


def multi_currency_closes(candles: DataFrame, currencies: DataFrame) -> DataFrame:
    """Convert each pair's daily close to every currency that has a rate for that day."""
    closes = aggregate_daily_usd_candles(candles).join(
        currencies, col("price_date") == col("date")
    )
    close_local = (col("close_usd") * col("rate")).alias("close_local")
    return closes.select(
        "symbol", "price_date", "currency", "close_usd", "rate", close_local
    )


def local_return_split(candles: DataFrame, fx: DataFrame) -> DataFrame:
    """Decompose each pair's monthly NGN return into its USD return and the FX return.

    All three are measured between the month's first and last candles that have a positive rate.
    """

    def period_return(column: str):
        return max_by(column, "price_timestamp") / min_by(column, "price_timestamp") - 1

    return (
        attach_fx(candles, fx)
        .filter(col("usd_ngn_rate") > 0)
        .groupBy("symbol", period_of("price_timestamp", "month").alias("month_start"))
        .agg(
            F.min("price_timestamp").alias("first_time"),
            F.max("price_timestamp").alias("last_time"),
            period_return("price_usd").alias("usd_return"),
            period_return("usd_ngn_rate").alias("fx_return"),
        )
        .filter(col("first_time") < col("last_time"))
        .withColumn("ngn_return", (1 + col("usd_return")) * (1 + col("fx_return")) - 1)
    )
