"""Tests that signals on large tables shuffle candles only once, using synthetic market data."""

from marketframe.models.project import Models
from marketframe.operators import series as windows
from marketframe.plans import queries
from marketframe.sources.schemas import ASSETS, CANDLE_PAGES, CANDLES, RATES
from tests.support import (
    assert_rows,
    make_asset,
    make_candle,
    make_df,
    write_parquet,
    make_candle_page,
    get_physical_plan,
    make_rate,
    make_candle_payload,
)


def test_signals_are_written_without_extra_shuffle(
    spark, tmp_path, large_tables, table_writes, monkeypatch
):
    monkeypatch.setattr(windows, "SHARD_ROWS", 50)
    hours = [*range(300), 7, 7.5, None]
    stored_rows = [
        make_candle(symbol, open_hour, 1.0 + n % 17)
        for symbol in ("A", None)
        for n, open_hour in enumerate(hours)
    ]
    rates = [make_rate(0, 10.0)]
    assets = [make_asset("A")]
    pages = [
        make_candle_page(
            1, "A", [make_candle_payload(100, "9"), make_candle_payload(300, "9")]
        )
    ]
    for spec, rows in {
        CANDLES: stored_rows,
        RATES: rates,
        ASSETS: assets,
        CANDLE_PAGES: pages,
    }.items():
        write_parquet(tmp_path, spec, rows)

    updated_df = queries.incremental_signals(spark, str(tmp_path))
    batch = [make_candle("A", 100, 9.0), make_candle("A", 300, 9.0)]
    merged_df = make_df(
        CANDLES, [row for row in stored_rows if row[:2] != batch[0][:2]] + batch
    )
    rebuilt_df = Models(
        merged_df, make_df(RATES, rates), make_df(ASSETS, assets)
    ).fct_crypto_signals
    assert_rows(updated_df, rebuilt_df, rel=0, abs_tol=0)
    initial_plan, update_plan, _ = (
        get_physical_plan(write) for write in table_writes if "rsi_14h" in write.columns
    )
    for plan in (initial_plan, update_plan):
        assert "hashpartitioning(bucket" not in plan and "SortMergeJoin" not in plan
