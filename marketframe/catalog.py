"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from marketframe.analytics import queries as analytics
from marketframe.feeds import queries as feeds
from marketframe.learning import queries as learning
from marketframe.loading import queries as loading
from marketframe.models import queries as models
from marketframe.plans import queries as plans
from marketframe.quality import queries as quality
from marketframe.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        feeds,
        loading,
        models,
        plans,
        quality,
        analytics,
        learning,
        streaming,
    )
    for name, query in getmembers(module, isfunction)
    if getmodule(query) is module and not name.startswith("_")
}
