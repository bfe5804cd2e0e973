"""Risk metrics: drawdown, beta, correlation and volatility quantiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from marketframe.analytics.returns import compute_hourly_returns, pair_history_window
from marketframe.functions.indicators import range_volatility
from marketframe.operators.keyed import broadcast_if_small
from marketframe.sources.scratch import materialize

# Minimum number of overlapping hourly returns required to compare two series.
MIN_COMMON_HOURS = 24
CORRELATION_TOP_N = 25

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000


def compute_max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown with its peak, trough and recovery times.

    An episode starts just after a close at the running peak and ends at the next one (recovery).
    """
    window = pair_history_window()
    ts = col("price_timestamp")
    price = col("price_usd")
    peak = col("peak")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_peak = coalesce(price > col("earlier_peak"), lit(True))
    with_peaks = (
        candles.withColumn("earlier_peak", F.max(price).over(preceding_rows))
        .withColumn("peak", greatest(price, "earlier_peak"))
        .withColumns(
            {
                "peak_time": F.max(when(is_new_peak, ts)).over(window),
                "episode": count_if(price == peak).over(preceding_rows),
            }
        )
    )
    drawdown = (price / peak - 1).alias("change")
    drawdown_sort_key = struct(drawdown, ts.alias("trough_time"), "peak_time")
    max_drawdowns = (
        with_peaks.groupBy("symbol", "episode")
        .agg(
            F.min(drawdown_sort_key).alias("fall"),
            F.max(when(price == peak, ts)).alias("recovery_time"),
        )
        .groupBy("symbol")
        .agg(F.min(struct("fall.*", "recovery_time")).alias("worst"))
        .select("symbol", "worst.*")
    )
    time_columns = ("peak_time", "trough_time", "recovery_time")
    return max_drawdowns.select(
        "symbol",
        F.abs("change").alias("max_drawdown"),
        *(when(col("change") < 0, col(name)).alias(name) for name in time_columns),
    )


def get_top_ranked_symbols(coins: DataFrame, n: int) -> list[str]:
    """Collect the ``n`` top-ranked tracked symbols as literals, enabling predicate pushdown."""
    ranked = coins.dropna(subset="market_cap_rank").orderBy("market_cap_rank", "symbol")
    return [row["symbol"] for row in ranked.select("symbol").take(n)]


def compute_market_beta(candles: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute the beta of each pair's hourly returns against those of the top-ranked pair."""
    benchmark = compute_hourly_returns(
        candles.filter(col("symbol").isin(get_top_ranked_symbols(coins, 1)))
    )
    market_returns = benchmark.select(
        "price_timestamp", col("log_return").alias("market")
    )
    return (
        compute_hourly_returns(candles)
        .join(
            broadcast_if_small(materialize(market_returns, "market-returns")),
            "price_timestamp",
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n_hours"),
            try_divide(covar_pop("log_return", "market"), var_pop("market")).alias(
                "beta"
            ),
            _safe_correlation("log_return", "market"),
        )
        .filter(col("n_hours") >= MIN_COMMON_HOURS)
    )


def top_asset_correlation(
    candles: DataFrame, coins: DataFrame, n: int = CORRELATION_TOP_N
) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the ``n`` top-ranked symbols.

    Each hour has at most ``n`` returns, so the join does not grow with the total number of pairs.
    """
    returns = compute_hourly_returns(
        candles.filter(col("symbol").isin(get_top_ranked_symbols(coins, n)))
    )
    returns_a, returns_b = (
        returns.withColumnsRenamed({"symbol": f"symbol_{side}", "log_return": side})
        for side in "ab"
    )
    return (
        returns_a.join(returns_b, "price_timestamp")
        .filter(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(count("*").alias("n_hours"), _safe_correlation("a", "b"))
        .filter(col("n_hours") >= MIN_COMMON_HOURS)
    )


def compute_volatility_quantiles(candles: DataFrame) -> DataFrame:
    """Compute approximate range-volatility quantiles per pair and market-wide (null symbol).

    Bounded-size sketches are merged across tasks, with a rank error of at most 0.05%. Rows are
    repartitioned by symbol first; otherwise every task would hold a sketch for every pair.
    """
    quantiles = percentile_approx(
        "volatility", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_pair = candles.select(
        "symbol", range_volatility().alias("volatility")
    ).repartition("symbol")
    summary = by_pair.rollup("symbol").agg(
        count("*").alias("n_rows"), quantiles.alias("at")
    )
    return summary.select(
        "symbol",
        "n_rows",
        *(col("at")[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Return the correlation, or null for a constant series, where ``corr`` divides by zero."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return try_divide(covar_pop(x, y), stddev_product).alias("correlation")
