"""Shared helpers for raw feed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Responses are ordered by fetch time, with the ID as a tiebreaker.
FETCH_ORDER = ("fetched_at", "reply_id")


def request_succeeded() -> Column:
    """Check whether the HTTP status is 200. A null status (timeout) evaluates to false."""
    return col("status").eqNullSafe(200)


def deduplicate_replies(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``reply_id``."""
    return responses.dropDuplicates(["reply_id"])
