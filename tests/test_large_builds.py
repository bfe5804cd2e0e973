"""Tests that large-table builds write models without an extra shuffle. The data is synthetic."""

import re

from marketframe.loading.store import Store
from marketframe.models.project import Models
from marketframe.plans import scheduled
from marketframe.sources import schemas
from marketframe.sources.schemas import CANDLES
from tests import support
from tests.support import (
    assert_rows,
    make_candle,
    make_df,
    hour,
    write_parquet,
    get_physical_plan,
    make_candle_series,
)


def test_scheduled_job_does_not_repartition_models_before_write(
    spark, tmp_path, large_tables, table_writes
):
    run_at = hour(30)
    responses = {
        schemas.CANDLE_PAGES: support.make_candle_page(
            1, "AUSDT", [support.make_candle_payload(26)]
        ),
        schemas.EXCHANGE_REPLIES: support.make_exchange_response(1, run_at, ["A"]),
        schemas.LISTING_PAGES: support.make_listing_page(1, run_at, ["A"]),
        schemas.SPOT_REPLIES: support.make_spot_response(1, 1, "1501"),
        schemas.ARCHIVE_REPLIES: support.make_archive_response(1, 0, 1500),
    }
    for spec, response in responses.items():
        write_parquet(tmp_path, spec, [response])
    store = Store(spark, str(tmp_path))
    edge_case_rows = [
        make_candle("AUSDT", 3, 99.0),
        make_candle(None, None, 1.0),
        make_candle(None, None, 2.0),
    ]
    store.candles.replace(
        make_df(CANDLES, make_candle_series("AUSDT", range(25)) + edge_case_rows)
    )

    result = scheduled.load_build_test(store, store.root, run_at)
    expected = Models(store.candles.read(), store.rates.read(), store.assets.read())
    for name, published in result.published.items():
        assert_rows(published, expected[name], rel=0, abs_tol=0)
    plans = [
        get_physical_plan(df) for df in table_writes if "price_timestamp" in df.columns
    ]
    assert len(plans) == 3
    assert not any(
        re.search(r"Exchange hashpartitioning\((bucket|0, period)", plan)
        for plan in plans
    )
