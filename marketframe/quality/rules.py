"""Not-null and uniqueness checks, and the rules that the models are tested against."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from marketframe.operators.sieve import split_possible_duplicates
from marketframe.sources.schemas import TableSpec
from marketframe.sources.table import is_large

QUALITY_REPORT = TableSpec(
    "quality_report",
    "model string, rule string, column_name string, failures bigint, passed boolean",
    key=("model", "rule", "column_name"),
)


@dataclass(frozen=True)
class Rules:
    """A model's not-null columns and unique key."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


MODEL_RULES = {
    "stg_crypto_prices": Rules(not_null=("symbol", "price_timestamp", "price_usd")),
    "stg_fx_rates": Rules(not_null=("fx_date",), unique=("fx_date",)),
    "stg_coins": Rules(not_null=("symbol",), unique=("symbol",)),
    "fct_fx_rates": Rules(not_null=("fx_date",), unique=("fx_date",)),
    "dim_coins": Rules(not_null=("symbol",), unique=("symbol",)),
    "fct_price_history": Rules(
        not_null=("price_timestamp",), unique=("symbol", "price_timestamp")
    ),
}


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    any_null = reduce(or_, map(isnull, columns))
    return df.filter(any_null).select(explode(null_columns).alias("column_name"), "*")


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in ``n_rows``. Keys containing nulls are ignored."""
    counts = df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("n_rows"))
    return counts.filter(col("n_rows") > 1)


def check_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``check_unique``, plus distinct rows per key in ``n_versions`` (1 if all identical)."""
    versions = df.dropna(subset=list(key)).groupBy(*df.columns).count()
    counts = versions.groupBy(*key).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return counts.filter(col("n_rows") > 1)


def quality_report(
    models: Mapping[str, DataFrame],
    rules: Mapping[str, Rules] = MODEL_RULES,
    stored: bool = False,
) -> DataFrame:
    """Return one row per rule with its failure count. All rules are evaluated even if some fail.

    Not-null rules count rows and unique rules count duplicate keys, in one pass per model.
    ``stored`` marks the models as materialized and cheap to rescan, so large ones avoid a shuffle.
    """
    results = (
        _count_failures(models[model], model_rules, stored).select(
            lit(model).alias("model"), "*"
        )
        for model, model_rules in rules.items()
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def _count_failures(df: DataFrame, rules: Rules, stored: bool) -> DataFrame:
    null_counts = [
        count_if(isnull(name)).alias(f"null_{name}") for name in rules.not_null
    ]
    counts_by_key = _aggregate_by_key(
        df, rules.unique, [F.count("*").alias("n_rows"), *null_counts], stored
    )

    failure_counts = {
        ("not_null", name): F.sum(f"null_{name}") for name in rules.not_null
    }
    if rules.unique:
        is_duplicate = reduce(and_, map(isnotnull, rules.unique), col("n_rows") > 1)
        failure_counts["unique", "-".join(rules.unique)] = count_if(is_duplicate)
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            coalesce(count, lit(0)).alias("failures"),
        )
        for (rule, column), count in failure_counts.items()
    )
    return counts_by_key.agg(array(*rule_results).alias("outcomes")).select(
        inline("outcomes")
    )


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], agg_exprs: list[Column], stored: bool
) -> DataFrame:
    """Aggregate by ``key``. Rows with known-unique keys are combined into one null-keyed group."""
    time_columns = [
        name for name, dtype in df.dtypes if name in key and dtype == "timestamp_ntz"
    ]
    if not (stored and time_columns and is_large(df)):
        return df.groupBy(*key).agg(*agg_exprs)
    unique_df, possible_duplicates_df = split_possible_duplicates(
        df, key, time_columns[0]
    )
    grouped_df = possible_duplicates_df.groupBy(*key).agg(*agg_exprs)
    return grouped_df.unionByName(unique_df.agg(*agg_exprs), allowMissingColumns=True)
