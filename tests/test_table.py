"""Tables change all at once or not at all, and only where they have to."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from marketframe.session import override_conf
from marketframe.sources import schemas
from marketframe.sources import table as tables
from marketframe.sources.inputs import scan_source
from marketframe.sources.scratch import materialize_temporarily, create_scratch_folder
from marketframe.sources.table import Table
from tests.support import assert_rows, make_candle, day, make_df, write_parquet

CANDLES = replace(schemas.CANDLES, period="month")
FEBRUARY_START_HOUR = 31 * 24
STORED_CANDLES = [
    make_candle("A", 0, 1.0),
    make_candle("A", 0, 2.0),
    make_candle("A", FEBRUARY_START_HOUR, 3.0),
]
STORED_CANDLES += [make_candle(None, None, 4.0)] * 2


@pytest.fixture
def table(spark, tmp_path):
    filled = Table(spark, str(tmp_path), CANDLES)
    filled.replace(make_df(CANDLES, STORED_CANDLES))
    return filled


def test_a_missing_table_is_created_empty_and_only_once(spark, tmp_path):
    table = Table(spark, str(tmp_path), CANDLES)
    with pytest.raises(FileNotFoundError):
        table.read_existing()
    table.ensure()
    table.ensure()
    assert table.version() == 1
    assert table.read_existing().schema == CANDLES.schema and table.read().isEmpty()


def test_many_folders_are_listed_with_one_task_per_core(spark, table):
    context = spark.sparkContext
    months = spark.sparkContext.defaultParallelism + 3
    table.replace(
        make_df(
            CANDLES,
            [make_candle("A", n * FEBRUARY_START_HOUR, 1.0) for n in range(months)],
        )
    )
    tracker = context.statusTracker()
    with override_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", 1
    ):
        rows = table.read()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    (listing,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(listing).numTasks == context.defaultParallelism
    assert rows.count() == len(table.current_folders()) == months


def test_an_upsert_replaces_all_rows_of_a_key_and_rewrites_only_their_cell(table):
    before = table.read()
    folders = set(table.current_folders())
    batch = [make_candle("A", 0, None), make_candle("B", 0, 5.0)]
    table.upsert(make_df(CANDLES, batch))
    table.upsert(make_df(CANDLES, batch))
    assert_rows(table.read(), STORED_CANDLES[2:] + batch)
    (retired,) = folders - set(table.current_folders())
    assert retired.endswith("period=2025-01-01") and retired in table.unused_paths()
    assert_rows(before, STORED_CANDLES)


def test_an_upsert_leaves_alone_every_folder_that_loses_no_row(table):
    folders = set(table.current_folders())
    for close in (5.0, 6.0):
        table.upsert(make_df(CANDLES, [make_candle("A", 1, close)]))
    assert len(set(table.current_folders()) ^ folders) == 1
    assert_rows(table.read(), [*STORED_CANDLES, make_candle("A", 1, 6.0)])


def test_columns_are_bound_by_name_and_given_their_declared_types(table):
    shuffled = make_df(CANDLES, [make_candle("B", 0, 5.0)]).select(
        *reversed(CANDLES.columns)
    )
    added = table.append(shuffled.withColumns({"volume": lit(1), "extra": lit("x")}))
    assert_rows(added, [make_candle("B", 0, 5.0)])


def test_an_empty_batch_publishes_nothing(table):
    table.upsert(make_df(CANDLES, []))
    table.append(make_df(CANDLES, []))
    assert table.version() == 1


def test_an_upsert_that_fails_after_writing_its_batch_loses_no_rows(table, monkeypatch):
    def fail_in_a_task(stored, *_):
        return stored.withColumn("close", raise_error("lost").cast("double"))

    monkeypatch.setattr(tables, "with_key_not_in", fail_in_a_task)
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(make_df(CANDLES, [make_candle("A", 0, 9.0)]))
    assert_rows(table.read(), STORED_CANDLES)


def test_a_writer_that_was_overtaken_fails_instead_of_undoing_the_other(table):
    def overtaken(stored):
        table.append(make_df(CANDLES, [make_candle("B", 0, 5.0)]))
        return stored

    with pytest.raises(FileExistsError):
        table.rewrite_near(table.read(), "open_time", overtaken)
    assert_rows(table.read(), [*STORED_CANDLES, make_candle("B", 0, 5.0)])


def test_many_appends_are_folded_into_one_folder(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_CELL", 3)
    added = [make_candle("A", n, 5.0) for n in range(1, 3)]
    for row in added:
        table.append(make_df(CANDLES, [row]))
    assert len(table.current_folders()) == 3
    assert_rows(table.read(), STORED_CANDLES + added)


def test_reading_near_some_rows_opens_only_their_cells(table):
    table.append(
        make_df(
            CANDLES, [make_candle(f"P{n}", FEBRUARY_START_HOUR, 1.0) for n in range(40)]
        )
    )
    wanted = make_df(
        CANDLES,
        [make_candle("A", FEBRUARY_START_HOUR + 5, 1.0), make_candle(None, None, 1.0)],
    )
    nearby = table.read_near(wanted, "open_time")
    assert len(nearby.inputFiles()) == 3
    assert_rows(nearby.filter("close > 1"), STORED_CANDLES[2:])
    assert table.read_near(wanted.drop("symbol"), "open_time").count() == 43
    assert_rows(table.read_near(wanted).filter("symbol = 'A'"), STORED_CANDLES[:3])


def test_reading_some_days_opens_only_their_periods(table):
    table.append(
        make_df(
            CANDLES,
            [
                make_candle("A", FEBRUARY_START_HOUR + 24, 5.0),
                make_candle("A", 2_000, 6.0),
            ],
        )
    )
    rows = table.read_days(day(32), day(40))
    assert all("period=2025-02-01" in path for path in rows.inputFiles())
    assert_rows(rows, [make_candle("A", FEBRUARY_START_HOUR + 24, 5.0)])
    assert (
        table.read_days(first=day(32)).count()
        == 2
        == table.read_days(last=day(0)).count()
    )


def test_a_day_is_found_in_the_middle_of_its_week(spark, tmp_path):
    weekly = Table(spark, str(tmp_path), schemas.CANDLES)
    weekly.replace(make_df(CANDLES, [make_candle("A", 24 * n, 1.0) for n in range(20)]))
    rows = weekly.read_days(day(8), day(11))
    assert (rows.count(), len(rows.inputFiles())) == (4, 1)


def test_a_cell_gets_one_file_however_many_tasks_hold_its_rows(table):
    rows = make_df(CANDLES, [make_candle(f"P{n % 40}", n, 1.0) for n in range(1_000)])
    written = table.replace(rows.repartition(16))
    assert (
        len(written.inputFiles()) == len(table.current_folders()) == 2 * CANDLES.buckets
    )


def test_a_hot_cell_is_written_by_several_tasks(spark, table):
    rows = make_df(
        CANDLES, [make_candle("HOT", 0, float(n)) for n in range(1_000)]
    ).repartition(4)
    with override_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000):
        assert len(table.replace(rows).inputFiles()) == 4


def test_a_table_keeps_the_layout_that_it_was_created_with(spark, tmp_path):
    daily = spark.newSession()
    daily.conf.set(tables.PERIOD_SETTING, "day")
    daily.conf.set(tables.BUCKETS_SETTING, 1)
    Table(daily, str(tmp_path), CANDLES).ensure()
    table = Table(spark, str(tmp_path), CANDLES)
    table.append(
        make_df(
            CANDLES, [make_candle(symbol, n, 1.0) for symbol in "ABC" for n in (23, 24)]
        )
    )
    assert [folder[-10:] for folder in table.current_folders()] == [
        "2025-01-01",
        "2025-01-02",
    ]


def test_a_kept_table_takes_the_place_of_a_plain_file(spark, table, tmp_path):
    write_parquet(tmp_path, CANDLES, [make_candle("OLD", 0, 1.0)])
    assert_rows(scan_source(spark, str(tmp_path), CANDLES), STORED_CANDLES)


def test_scratch_space_lies_in_the_shared_checkpoint_folder(spark):
    assert create_scratch_folder(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_rows_materialized_for_a_block_leave_no_files():
    with materialize_temporarily(make_df(CANDLES, STORED_CANDLES), "brief") as rows:
        files = [Path(path.removeprefix("file://")) for path in rows.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = Mock()
    cluster.conf.get.return_value = (
        cluster.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster, "any")
