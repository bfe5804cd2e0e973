"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from marketframe.catalog import QUERIES
from marketframe.feeds.candles import get_latest_candles, keep_latest_versions
from marketframe.loading.candles import candles_after_cursor, limit_per_symbol
from marketframe.models.project import Models
from marketframe.plans.publish import publish_marts
from marketframe.session import override_conf
from marketframe.sources.inputs import scan_source
from marketframe.sources.schemas import ASSETS, CANDLE_PAGES, CANDLES, RATES
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def test_deduplication_uses_partial_aggregation_and_signals_share_one_sort(
    spark, data_dir
):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        plan = get_physical_plan(
            Models.from_sources(spark, data_dir).fct_crypto_signals
        )
    shuffle_pattern = (
        r"Exchange hashpartitioning\(symbol#\d+, price_timestamp#\d+, \d+\)"
    )
    assert re.search(rf"{shuffle_pattern}.*\n.*partial_max", plan)
    assert plan.count("Exchange hashpartitioning(symbol") == 2
    assert len(re.findall(r"Sort \[symbol.*NULLS LAST", plan)) == 1
    assert "SinglePartition" not in plan and "Python" not in plan


def test_only_daily_rates_are_broadcast_regardless_of_size(spark, data_dir):
    plan = get_physical_plan(Models.from_sources(spark, data_dir).fct_price_history)
    (broadcast_join,) = re.findall(r"BroadcastHashJoin .*", plan)
    assert "fx_date" in broadcast_join


def test_page_limit_is_applied_before_shuffle_and_pages_are_validated_once(
    spark, data_dir
):
    plan = get_physical_plan(
        limit_per_symbol(get_latest_candles(scan_source(spark, data_dir, CANDLE_PAGES)))
    )
    assert re.search(
        r"Exchange hashpartitioning\(symbol.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("RLIKE(payload") == 1


def test_cursor_query_scans_only_key_columns(spark, data_dir):
    plan = get_physical_plan(QUERIES["load_cursors"](spark, data_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(read_schemas) == [
        "pair_symbol:string",
        "symbol:string,open_time:timestamp_ntz",
    ]


@pytest.mark.parametrize("name", ["top_asset_correlation", "top_ten_index"])
def test_top_asset_filter_is_pushed_down_to_scan(spark, data_dir, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(symbol", get_candle_scan(spark, data_dir, name)
    )


@pytest.mark.parametrize("name", ["trades_outside_candles", "stale_rates"])
def test_candles_are_filtered_by_date_before_shuffle(spark, data_dir, name):
    assert "unix_date" in get_candle_scan(spark, data_dir, name)


def test_symbol_filter_precedes_parsing_and_cursor_filter_precedes_shuffle(
    spark, data_dir
):
    pages_df = scan_source(spark, data_dir, CANDLE_PAGES)
    cursors_df = QUERIES["load_cursors"](spark, data_dir)
    plan = get_physical_plan(
        keep_latest_versions(candles_after_cursor(pages_df, cursors_df))
    )
    shuffle_pattern = r"Exchange hashpartitioning\(symbol#\d+, open_time"
    assert appear_in_plan_order(
        plan, shuffle_pattern, ">= cursor", "Generate", "Join .*symbol", "kline_pages"
    )


def test_load_report_does_not_read_payloads(spark, data_dir):
    assert "payload" not in get_physical_plan(QUERIES["ingest"](spark, data_dir))


def test_screener_stages_only_recent_candles(spark, data_dir):
    plan = get_physical_plan(QUERIES["latest_signals"](spark, data_dir))
    assert appear_in_plan_order(
        plan, r"partial_max\(struct\(close_time", ">= first_day", "raw_klines"
    )


def test_quality_report_reads_materialized_staged_candles(spark, data_dir):
    assert "raw_klines" not in get_physical_plan(
        QUERIES["quality_report"](spark, data_dir)
    )


def test_publishing_reads_stored_candles_once(spark, data_dir, tmp_path):
    candles_df, rates_df, assets_df = (
        scan_source(spark, data_dir, spec) for spec in (CANDLES, RATES, ASSETS)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    models = Models(
        candles_df.mapInArrow(count_rows, candles_df.schema), rates_df, assets_df
    )
    published_marts = publish_marts(spark, models, str(tmp_path))
    assert all(df.count() for df in published_marts.values())
    assert rows_read.value == candles_df.count()


def test_only_resent_candles_are_staged_for_reconciliation(spark, data_dir):
    plan = get_physical_plan(QUERIES["stale_candles"](spark, data_dir))
    assert plan.index("partial_max") < plan.index("LeftSemi") < plan.index("raw_klines")


def appear_in_plan_order(plan: str, *patterns: str) -> bool:
    """Return whether the patterns first appear in this order (the reverse of execution order)."""
    assert all(re.search(pattern, plan) for pattern in patterns), plan
    positions = [re.search(pattern, plan).start() for pattern in patterns]
    return positions == sorted(positions)


def get_candle_scan(spark, data_dir, query_name) -> str:
    with override_conf(spark, "spark.sql.maxMetadataStringLength", 10_000):
        return re.search(
            r"FileScan.*raw_klines.*",
            get_physical_plan(QUERIES[query_name](spark, data_dir)),
        )[0]
