"""Test that revisions to large tables shuffle few rows and match a full rebuild, on synthetic data."""

from unittest.mock import Mock

import pytest

from marketframe.loading.store import Store
from marketframe.models.project import Models
from marketframe.models.staging import clean_candles, clean_candles_low_shuffle
from marketframe.operators import sieve
from marketframe.plans import publish, scheduled
from marketframe.sources import table as tables
from marketframe.sources.schemas import ASSETS, CANDLE_PAGES, CANDLES, RATES
from tests.support import (
    assert_rows,
    make_asset,
    make_candle,
    make_df,
    write_parquet,
    make_candle_page,
    make_rate,
    make_candle_payload,
    make_candle_series,
)

EDGE_CASE_KEYS = [(None, 3), ("A", None), (None, None), ("A", 5.5), ("B", -600_000)]
EDGE_CASE_CANDLES = [
    make_candle(*key, float(close))
    for n, key in enumerate(EDGE_CASE_KEYS)
    for close in range(n + 1)
]


def test_upsert_joins_only_rows_in_batch_hours(spark, large_tables, monkeypatch):
    anti_join_spy = Mock(wraps=tables.with_key_not_in)
    monkeypatch.setattr(tables, "with_key_not_in", anti_join_spy)
    existing_rows = make_candle_series("A", range(100)) + EDGE_CASE_CANDLES
    batch = [make_candle("A", 5, 9.0), make_candle(None, None, 9.0)]
    table = tables.create_scratch_table(spark, CANDLES)
    table.replace(make_df(CANDLES, existing_rows))
    table.upsert(make_df(CANDLES, batch))
    batch_keys = {row[:2] for row in batch}
    assert_rows(
        table.read(),
        [row for row in existing_rows if row[:2] not in batch_keys] + batch,
    )
    assert anti_join_spy.call_args.args[0].count() == 1 + 4 + 3


@pytest.mark.parametrize("slots", [1, sieve.SLOTS])
def test_low_shuffle_dedup_finds_all_duplicates_despite_slot_collisions(
    monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    duplicates = [
        make_candle(f"P{n}", n, float(close))
        for n in range(64)
        for close in range(2 + n % 4)
    ]
    candles_df = make_df(
        CANDLES,
        make_candle_series("A", range(100))
        + make_candle_series("P0", range(70))
        + duplicates
        + EDGE_CASE_CANDLES,
    )
    assert_rows(clean_candles_low_shuffle(candles_df), clean_candles(candles_df))


def test_revision_with_updated_rate_writes_each_mart_row_once(
    spark, tmp_path, large_tables, table_writes
):
    rows_by_spec = {
        CANDLES: make_candle_series("A", range(48)) + EDGE_CASE_CANDLES,
        RATES: [make_rate(0, 10.0)],
        ASSETS: [make_asset("A")],
    }
    store = Store(spark, str(tmp_path))
    store.fill(lambda spec: make_df(spec, rows_by_spec[spec]))
    publish.publish_marts(spark, scheduled.get_stored_models(store), store.root)
    store.rates.upsert(make_df(RATES, [make_rate(0, 11.0)]))
    write_parquet(
        tmp_path,
        CANDLE_PAGES,
        [make_candle_page(1, "A", [make_candle_payload(5, "9")])],
    )
    table_writes.clear()
    scheduled.apply_revisions(store, store.root)

    price_rows_written = sum(
        df.count() for df in table_writes if "close_ngn" in df.columns
    )
    assert price_rows_written == len(
        {*(("A", n) for n in range(24)), ("A", 5.5), (None, 3)}
    )
    rebuilt_models = Models(
        store.candles.read(), store.rates.read(), store.assets.read()
    )
    for name, published_df in publish.read_published_models(spark, store.root).items():
        assert_rows(published_df, rebuilt_models[name], rel=0, abs_tol=0)
