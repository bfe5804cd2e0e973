"""Tests that the data quality checks detect injected errors."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from marketframe.functions.times import add_hours, timestamp_literal
from marketframe.models.project import Models
from marketframe.models.staging import clean_assets, clean_candles
from marketframe.quality import (
    coverage,
    monitoring,
    queries,
    reconcile,
    rules,
    validation,
)
from marketframe.quality.rules import Rules
from marketframe.sources.schemas import ASSETS, CANDLES, RATES
from tests.support import (
    make_asset,
    make_candle,
    make_df,
    hour,
    make_rate,
    collect_sorted_rows,
    run_sql,
    make_candle_series,
    valid,
)


def test_all_13_rules_pass_on_clean_models():
    models = Models(
        make_df(CANDLES, make_candle_series("AUSDT", [1, 2]) * 2),
        make_df(RATES, [make_rate(0, 1.0)]),
        make_df(ASSETS, []),
    )
    report_df = rules.quality_report({name: models[name] for name in rules.MODEL_RULES})
    assert collect_sorted_rows(report_df, "failures", "passed") == [(0, True)] * 13


def test_not_null_counts_rows_and_unique_counts_non_null_duplicate_keys():
    rows = [("a", 1)] * 3 + [("b", 1)] * 2 + [("A", 1)] + [(None, 1)] * 2
    model_rules = {"model": Rules(not_null=("name", "n"), unique=("name", "n"))}
    report_df = rules.quality_report(
        {"model": make_df("name string, n int", rows)}, model_rules
    )
    assert collect_sorted_rows(report_df.drop("model")) == [
        ("not_null", "n", 0, True),
        ("not_null", "name", 2, False),
        ("unique", "name-n", 2, False),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_versions():
    rows = [make_candle("A", 0, None)] * 2 + [
        make_candle("B", 0, 1.0),
        make_candle("B", 0, None),
    ]
    duplicates_df = rules.check_unique_key(
        make_df(CANDLES, rows + [make_candle(None, 0, 1.0)] * 2), CANDLES.key
    )
    assert collect_sorted_rows(duplicates_df.drop("open_time")) == [
        ("A", 2, 1),
        ("B", 2, 2),
    ]


def test_staged_candles_are_either_valid_or_quarantined_with_reason():
    invalid_rows = [
        make_candle("close_outside_range", 0, 10.0, open=1.0, high=1.0, low=1.0),
        make_candle("missing_value", 0, 1.0, volume=None),
        make_candle("negative_volume", 0, 1.0, volume=-1.0),
        make_candle("off_the_hour", 1e-9, 1.0),
        make_candle("open_outside_range", 0, 1.0, high=0.5),
        make_candle("price_not_positive", 0, 0.0),
    ]
    superseded_row = make_candle("missing_value", 0, 1.0, close_time=hour(0.5))
    valid_row = make_candle("sound", 0, 1.0, volume=0.0, close_time=None)
    staged_df = clean_candles(
        make_df(CANDLES, [*invalid_rows, superseded_row, valid_row])
    )
    assert collect_sorted_rows(validation.valid_candles(staged_df), "symbol") == [
        ("sound",)
    ]
    quarantined_rows = collect_sorted_rows(
        validation.filter_invalid_candles(staged_df), "symbol", "reason"
    )
    assert quarantined_rows == [(row[0], row[0]) for row in invalid_rows]


def test_only_candles_before_cursor_can_be_stale():
    stored_rows = [
        make_candle("A", 0, None),
        make_candle("A", 1, None),
        make_candle("A", 3, 1.0, close_time=None),
    ]
    source_rows = [
        make_candle("A", 0, None),
        *make_candle_series("A", [1, 1, 1, 1], first=1),
        make_candle("B", 0, 1.0),
    ]
    stale_df = reconcile.stale_candles(
        make_df(CANDLES, stored_rows), make_df(CANDLES, source_rows)
    )
    assert collect_sorted_rows(stale_df, "open_time", "issue") == [
        (hour(1), "changed"),
        (hour(2), "missing"),
    ]


def test_misspelled_symbol_is_matched_to_tracked_pair():
    stored_df = make_df(
        CANDLES,
        [make_candle(symbol, 0, 1.0) for symbol in ("AUSDT", " ausdt", "B", None)],
    )
    untracked_df = monitoring.find_untracked_symbols(
        stored_df, clean_assets(make_df(ASSETS, [make_asset("A")]))
    )
    assert collect_sorted_rows(untracked_df, "symbol", "misspelling_of") == [
        (" ausdt", "AUSDT"),
        ("B", None),
    ]


def test_gap_or_price_change_ends_frozen_price_run():
    candles_df = valid(make_candle_series("A", [1, 1, 1, None, 1, 1, 2, 1, 1, 1, 1]))
    frozen_df = monitoring.find_frozen_prices(candles_df, min_hours=3)
    assert collect_sorted_rows(frozen_df, "start_time", "n_hours") == [
        (hour(0), 3),
        (hour(7), 4),
    ]


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        """
        WITH dated AS (SELECT *, open_time::DATE AS day FROM raw_klines WHERE symbol IS NOT NULL)
        SELECT day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, open_time)),
            (SELECT count(DISTINCT symbol) FROM dated w WHERE w.day BETWEEN d.day - 6 AND d.day)
        FROM dated d WHERE day IS NOT NULL GROUP BY day ORDER BY day
        """,
        data_dir,
    )
    estimated_rows = collect_sorted_rows(
        queries.daily_coverage_estimates(spark, data_dir)
    )
    for estimates, counts in zip(estimated_rows, exact_rows, strict=True):
        assert estimates[:2] == counts[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(estimates[2:], counts[2:])
        )


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates_or_row_order(
    spark,
):
    pairs_per_day = [2**n for n in range(16)]
    stored_df = spark.range(1, 2**16, numPartitions=1).select(
        col("id").cast("string").alias("symbol"),
        add_hours(timestamp_literal(hour(0)), 24 * length(F.bin("id"))).alias(
            "open_time"
        ),
    )
    baseline, with_duplicates = (
        collect_sorted_rows(coverage.daily_coverage_estimates(df).drop("n_rows"))
        for df in (stored_df, stored_df.union(stored_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert [symbol_count for _, symbol_count, *_ in baseline] == pytest.approx(
        pairs_per_day, rel=0.05
    )
