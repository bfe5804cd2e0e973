"""End-to-end job tests on a small synthetic dataset: reruns, failure recovery and the CLI."""

import random
from dataclasses import replace
from datetime import datetime

import duckdb
import pytest

from marketframe.cli import main
from marketframe.loading.store import Store
from marketframe.models.marts import RATE_MART
from marketframe.models.project import Models
from marketframe.models.signals import SIGNAL_MART
from marketframe.models.staging import clean_candles
from marketframe.plain_sql import load_statement
from marketframe.plans import maintain, publish, queries, scheduled
from marketframe.plans.ingest import catch_up, ingest, run_schedule
from marketframe.sources import schemas
from marketframe.sources.csv_export import read_export
from marketframe.sources.schemas import ASSETS, CANDLE_PAGES, CANDLES, RATES
from marketframe.sources.table import create_scratch_table
from tests.support import (
    make_archive_response,
    assert_rows,
    make_candle,
    day,
    make_exchange_response,
    make_df,
    hour,
    write_parquet,
    make_listing_page,
    make_candle_page,
    make_rate,
    collect_sorted_rows,
    make_candle_payload,
    make_candle_series,
    make_spot_response,
)

CLOCK = hour(30)
HISTORY_START_MILLIS = 1_735_689_600_000


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store whose root directory holds the raw responses for one run."""
    pages = [
        make_candle_page(1, "AUSDT", [make_candle_payload(n) for n in range(3)]),
        make_candle_page(2, "BUSDT", [make_candle_payload(0)]),
        make_candle_page(3, "BUSDT", [make_candle_payload(1, "x")]),
    ]
    write_parquet(tmp_path, CANDLE_PAGES, pages)
    write_parquet(
        tmp_path,
        schemas.EXCHANGE_REPLIES,
        [make_exchange_response(1, CLOCK, ["A", "B", "C"])],
    )
    write_parquet(
        tmp_path,
        schemas.LISTING_PAGES,
        [make_listing_page(1, CLOCK, ["A", "B", "C", "D"])],
    )
    write_parquet(tmp_path, schemas.SPOT_REPLIES, [make_spot_response(1, 1, "1501")])
    write_parquet(
        tmp_path, schemas.ARCHIVE_REPLIES, [make_archive_response(1, 0, 1500)]
    )
    return Store(spark, str(tmp_path))


def assert_matches_rebuild(store) -> list[str]:
    """Assert that tables read from a new session match a full rebuild; return their input files."""
    reader_session = store.spark.newSession()
    models = scheduled.get_stored_models(store)
    published = {
        relation.partition(".")[2]: reader_session.table(relation)
        for relation in publish.RELATIONS
    }
    for name, df in published.items():
        assert df.dtypes == models[name].dtypes
        assert_rows(df, models[name])
    return [file for df in published.values() for file in df.inputFiles()]


def test_failed_pair_keeps_valid_pages_and_does_not_block_other_pairs(store):
    assert collect_sorted_rows(ingest(store, store.root, CLOCK)) == [
        ("AUSDT", HISTORY_START_MILLIS, 3, False, hour(2)),
        ("BUSDT", HISTORY_START_MILLIS, 1, True, hour(0)),
        ("CUSDT", HISTORY_START_MILLIS, 0, False, None),
    ]


def test_ingest_loads_nothing_without_tradable_pairs(store, tmp_path):
    responses = [
        make_exchange_response(1, hour(0), ["A"]),
        make_exchange_response(2, CLOCK, ["A"], status=451),
    ]
    write_parquet(tmp_path, schemas.EXCHANGE_REPLIES, responses)
    assert ingest(store, store.root, CLOCK).isEmpty()
    assert all(table.read_existing().isEmpty() for table in store.tables)


def test_next_run_recovers_from_failure_before_candle_commit(spark, store, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    store.ensure_tables()
    monkeypatch.setattr(store.candles, "_publish", raise_connection_error)
    with pytest.raises(ConnectionError):
        ingest(store, store.root, CLOCK)
    assert store.candles.unused_paths() and store.candles.read().isEmpty()

    restarted = Store(spark, store.root)
    assert collect_sorted_rows(catch_up(restarted, store.root, CLOCK, limit=2)) == [
        ("AUSDT", 3, 3, hour(0), hour(2)),
        ("BUSDT", 1, 1, hour(0), hour(0)),
        ("CUSDT", 0, 0, None, None),
    ]
    assert_rows(
        restarted.candles.read(),
        make_candle_series("AUSDT", [1, 1, 1]) + make_candle_series("BUSDT", [1]),
    )
    assert [table.version() for table in restarted.tables] == [2, 2, 3]


def test_scheduled_runs_load_available_responses_and_later_runs_catch_up(
    store, tmp_path
):
    runs = {1: ["A"], 30: [], 60: ["A", "B"]}
    write_parquet(
        tmp_path,
        schemas.EXCHANGE_REPLIES,
        [make_exchange_response(n, hour(n), runs[n]) for n in runs],
    )
    write_parquet(
        tmp_path,
        schemas.LISTING_PAGES,
        [make_listing_page(n, hour(n), ["A", "B"]) for n in runs],
    )
    pages = [
        make_candle_page(0, "BUSDT", [make_candle_payload(0)]),
        make_candle_page(1, "AUSDT", [make_candle_payload(0)]),
    ]
    pages += [
        make_candle_page(2, "AUSDT", [make_candle_payload(0), make_candle_payload(1)]),
        make_candle_page(40, "AUSDT", None),
    ]
    write_parquet(tmp_path, CANDLE_PAGES, pages * 2)
    start_ms = HISTORY_START_MILLIS
    hour_ms = 3_600_000
    assert collect_sorted_rows(
        run_schedule(store, store.root, map(hour, [1, 30, 60, 61]))
    ) == [
        (hour(1), "AUSDT", 1, start_ms, 1, False, hour(0)),
        (hour(60), "AUSDT", 2, start_ms + 1, 1, True, hour(1)),
        (hour(60), "BUSDT", 1, start_ms, 1, False, hour(0)),
        (hour(61), "AUSDT", 0, start_ms + hour_ms + 1, 0, True, hour(1)),
        (hour(61), "BUSDT", 0, start_ms + 1, 0, False, hour(0)),
    ]
    assert not [path for path in store.candles.unused_paths() if "/data/" in path]


def test_scheduled_loads_match_sequential_sql_runs(spark, data_dir):
    expected, previous_counts = [], {}
    with duckdb.connect() as conn:
        for spec in schemas.INPUTS:
            conn.sql(
                f"CREATE TABLE {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        for run_at in (datetime(2025, 3, n, 7) for n in range(17, 21)):
            for name in (
                spec.name for spec in schemas.INPUTS if "fetched_at" in spec.columns
            ):
                as_of_sql = (
                    f"FROM '{data_dir}/{name}.parquet' WHERE fetched_at <= '{run_at}'"
                )
                conn.sql(f"CREATE OR REPLACE TABLE {name} AS {as_of_sql}")
            report_sql, assets_sql, candles_sql = (
                load_statement(name).replace("2025-03-20", str(run_at.date()))
                for name in ("ingest", "refresh_assets", "sync_candles")
            )
            count_sql = "SELECT symbol, count(DISTINCT reply_id) FROM kline_pages GROUP BY symbol"
            response_counts = dict(conn.sql(count_sql).fetchall())
            rows = conn.sql(report_sql).fetchall()
            for symbol, *metrics in rows:
                count_before, previous_counts[symbol] = previous_counts.get(
                    symbol, 0
                ), response_counts.get(symbol, 0)
                expected.append(
                    (run_at, symbol, previous_counts[symbol] - count_before, *metrics)
                )
            if rows:
                conn.sql(f"CREATE OR REPLACE TABLE target_coins AS {assets_sql}")
                conn.sql(f"CREATE OR REPLACE TABLE raw_klines AS {candles_sql}")
    assert_rows(queries.scheduled_loads(spark, data_dir), expected)


def test_rebuild_removes_stale_rows_and_exposes_all_models_to_sql(spark, tmp_path):
    root = str(tmp_path)
    empty_assets = make_df(ASSETS, [])
    reader_session = spark.newSession()
    for candles in (
        make_candle_series("OLD", [1] * 800),
        make_candle_series("NEW", [2, 3], first=743),
    ):
        models = Models(
            make_df(CANDLES, candles),
            make_df(RATES, [make_rate(30, 10.0)]),
            empty_assets,
        )
        publish.publish_marts(spark, models, root)
        assert reader_session.table("analytics.fct_crypto_signals").count() == len(
            candles
        )
    for session, prefix in ((spark, "int"), (reader_session, "staging.int")):
        converted = session.sql(
            f"SELECT price_ngn FROM {prefix}_hourly_prices_converted"
        )
        assert collect_sorted_rows(converted) == [(20.0,), (None,)]
    assert (
        collect_sorted_rows(
            reader_session.table("analytics.fct_price_history"), "symbol"
        )
        == [("NEW",)] * 2
    )
    assert reader_session.table("analytics.dim_coins").isEmpty()


def test_incremental_signal_update_matches_rebuild_and_skips_unaffected_months(spark):
    rng = random.Random(11)
    dense = make_candle_series("DENSE", [rng.uniform(1, 2) for _ in range(3_600)])
    sparse = [make_candle("SPARSE", 800 + 5 * n, rng.uniform(1, 2)) for n in range(400)]
    updates = [make_candle("DENSE", 1_416, 9.0), make_candle("NEW", 1_500, 1.0)]
    updates += [make_candle("SPARSE", 1_701, None), make_candle("SPARSE", 2_800, 9.0)]
    rates = make_df(RATES, [])
    assets = make_df(ASSETS, [])
    monthly_specs = (replace(spec, period="month") for spec in (CANDLES, SIGNAL_MART))
    candles, mart = (create_scratch_table(spark, spec) for spec in monthly_specs)
    candles.replace(
        make_df(CANDLES, [*dense, *sparse, make_candle("SPARSE", None, 1.5)])
    )
    mart.replace(Models(candles.read(), rates, assets).fct_crypto_signals)
    paths_before = set(mart.current_folders())

    changed = candles.upsert(make_df(CANDLES, updates))
    for _ in range(2):
        maintain.update_signals(mart, candles, changed, rates, assets)
        assert_rows(
            mart.read(), Models(candles.read(), rates, assets).fct_crypto_signals
        )
    unchanged_periods = sorted(
        path[-10:] for path in paths_before & set(mart.current_folders())
    )
    assert unchanged_periods == [
        "2025-01-01",
        "2025-02-01",
        "2025-02-01",
        "2025-04-01",
        "2025-05-01",
    ]


def test_affected_range_spans_exactly_167_rows_before_and_after_change():
    published = clean_candles(
        make_df(CANDLES, [make_candle("A", 48 * n, 1.0) for n in range(500)])
    )
    changed = clean_candles(make_df(CANDLES, [make_candle("A", 48 * 200, 2.0)]))
    with maintain.compute_affected_range(changed, published) as affected_range:
        assert collect_sorted_rows(affected_range.days, "day") == [
            (day(2 * n),) for n in range(33, 368)
        ]
        affected_days = affected_range.days.filter("affected")
        assert collect_sorted_rows(affected_days, "day") == [
            (day(2 * n),) for n in range(200, 368)
        ]


def test_cli_daily_workflow_end_to_end(spark, store, tmp_path, capsys):
    data_args = ["--data", store.root]
    assert main(["run", *data_args, "--clock", CLOCK.isoformat()]) == 0
    assert_matches_rebuild(store)
    assert main(["export", "fct_fx_rates", *data_args, "--to", f"{tmp_path}/csv"]) == 0
    exported = read_export(spark, f"{tmp_path}/csv/fct_fx_rates", RATE_MART.ddl)
    assert collect_sorted_rows(exported) == [
        (day(0), 1500.0, None),
        (day(1), 1501.0, 1.0),
    ]

    write_parquet(
        tmp_path,
        CANDLE_PAGES,
        [
            make_candle_page(
                4,
                "AUSDT",
                [make_candle_payload(1, None), make_candle_payload(900, "4")],
            )
        ],
    )
    store.rates.upsert(make_df(RATES, [make_rate(0, 1400.0)]))
    assert main(["revise", *data_args]) == 0
    published_files = assert_matches_rebuild(store)
    export_args = ["--to", str(tmp_path), "--first", "2025-01-02"]
    assert main(["export", SIGNAL_MART.name, *data_args, *export_args]) == 0
    assert (
        read_export(spark, f"{tmp_path}/{SIGNAL_MART.name}", SIGNAL_MART.ddl).count()
        == 1
    )

    assert main(["test", *data_args]) == 1
    assert (
        main(["query", "candle_gaps", *data_args, "--output", f"{tmp_path}/gaps"]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/gaps"), "missing_hours"
    ) == [(1,), (897,)]
    capsys.readouterr()
    assert main(["unused", *data_args]) == 0
    unused_paths = set(capsys.readouterr().out.split())
    assert unused_paths and not unused_paths & set(store.candles.current_folders())
    assert not [
        file for file in published_files for path in unused_paths if path in file
    ]


def test_history_can_be_imported_into_existing_tables(store, tmp_path):
    store.ensure_tables()
    for spec, rows in {
        CANDLES: make_candle_series("AUSDT", [1, 2]) * 2,
        RATES: [],
        ASSETS: [],
    }.items():
        write_parquet(tmp_path, spec, rows)
    main(["import", store.root, "--data", store.root])
    assert_rows(store.candles.read(), make_candle_series("AUSDT", [1, 2]) * 2)


def test_cli_raises_when_data_directory_has_no_tables(tmp_path):
    for command in ("publish", "test", "revise"):
        with pytest.raises(FileNotFoundError):
            main([command, "--data", str(tmp_path)])
