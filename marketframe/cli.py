"""Load hourly market data, then publish, test and query its marts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketframe.catalog import QUERIES
from marketframe.loading.candles import LOAD_REPORT
from marketframe.loading.store import Store
from marketframe.models.project import MARTS
from marketframe.plans import publish, scheduled
from marketframe.plans.ingest import catch_up, ingest
from marketframe.quality.rules import QUALITY_REPORT
from marketframe.session import build_session
from marketframe.settings import CANDLES_PER_RUN
from marketframe.sources.csv_export import export_csv
from marketframe.sources.inputs import scan_plain
from marketframe.streaming import pages, prices, trades

_LIVE_TABLES = {
    live_cls.spec.name: live_cls
    for live_cls in (
        pages.LiveCandles,
        pages.LiveAssets,
        pages.LiveFeedHealth,
        prices.LivePriceHistory,
        prices.LiveSignals,
        trades.LiveHourlyCandles,
        trades.LiveVwap,
        trades.LivePriceBoard,
    )
}

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if a data quality test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketframe").setLevel(logging.INFO)
    return args.run(args) or 0


def _import(args: argparse.Namespace) -> None:
    """Overwrite the three stored tables with data from plain Parquet files."""
    store = _open_store(args)
    store.fill(lambda spec: scan_plain(store.spark, args.source, spec))


def _ingest(args: argparse.Namespace) -> None:
    """Run a single ingestion of the landed responses."""
    store = _open_store(args)
    report = ingest(store, args.landing or args.data, args.clock, args.limit or None)
    _show_load_report(scheduled.save_report(store, LOAD_REPORT, report))


def _catch_up(args: argparse.Namespace) -> None:
    """Ingest the landed responses until no candles remain to be loaded."""
    history = catch_up(
        _open_store(args), args.landing or args.data, args.clock, args.limit or None
    )
    history.orderBy(desc("n_added"), "symbol").show(_PREVIEW_ROWS)


def _publish(args: argparse.Namespace) -> None:
    """Rebuild the staging views and marts from the stored tables, and update the catalog."""
    store = _open_store(args)
    publish.publish_marts(store.spark, scheduled.get_stored_models(store), store.root)


def _test(args: argparse.Namespace) -> int:
    """Run data quality tests on the staging models and published marts."""
    return _show_test_report(scheduled.check_models(_open_store(args)))


def _run(args: argparse.Namespace) -> int:
    """Run the full pipeline: ingest, publish and test."""
    landing_dir = args.landing or args.data
    limit = args.limit or None
    result = scheduled.load_build_test(
        _open_store(args), landing_dir, args.clock, limit
    )
    _show_load_report(result.load_report)
    return _show_test_report(result.quality_report)


def _revise(args: argparse.Namespace) -> None:
    """Upsert all landed candles and update the published models in place."""
    scheduled.apply_revisions(_open_store(args), args.landing or args.data)


def _export(args: argparse.Namespace) -> None:
    """Export a published mart as CSV and print the output directory."""
    mart = publish.get_mart_tables(build_session(), args.data)[args.mart]
    date_range = {
        bound: day for bound in ("first", "last") if (day := getattr(args, bound))
    }
    if date_range and not mart.spec.time_column:
        raise ValueError(f"{args.mart} is not stored by time")
    df = mart.read_days(**date_range) if date_range else mart.read_existing()
    print(export_csv(df, f"{args.to}/{args.mart}"))


def _stream(args: argparse.Namespace) -> None:
    """Stream files from a landing directory into a live table."""
    live_table = _LIVE_TABLES[args.table](build_session(), args.data)
    live_table.start(args.files, args.every, args.max_files).awaitTermination()


def _list_unused_paths(args: argparse.Namespace) -> None:
    """Print unreferenced table paths, which are safe to delete while no job is running."""
    store = _open_store(args)
    table_args = store.spark, store.root
    models = (
        publish.get_staged_tables(*table_args) | publish.get_mart_tables(*table_args)
    ).values()
    reports = (
        scheduled.get_report_table(store, spec)
        for spec in (LOAD_REPORT, QUALITY_REPORT)
    )
    live_tables = (
        table
        for live_cls in _LIVE_TABLES.values()
        for table in live_cls(*table_args).tables
    )
    for table in (*store.tables, store.page_log, *models, *reports, *live_tables):
        for path in table.unused_paths():
            print(path)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query and preview or save the result."""
    # Some queries publish scratch tables, which must not replace entries in a shared catalog.
    spark = build_session(conf={"spark.sql.catalogImplementation": "in-memory"})
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_PREVIEW_ROWS)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")


def _open_store(args: argparse.Namespace) -> Store:
    return Store(build_session(), args.data)


def _show_load_report(report: DataFrame) -> None:
    report.orderBy(desc("failed"), desc("n_rows"), "symbol").show(_PREVIEW_ROWS)


def _show_test_report(report: DataFrame) -> int:
    report.orderBy("passed", "model", "rule", "column_name").show(
        _PREVIEW_ROWS, truncate=False
    )
    return 0 if report.filter(~col("passed")).isEmpty() else 1


def _parse_utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("marketframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="the folder of the tables")
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    landing_parser.add_argument(
        "--landing", help="the folder of the landed replies (default: --data)"
    )
    loader_parser = argparse.ArgumentParser(add_help=False, parents=[landing_parser])
    now = datetime.now(UTC).isoformat()
    loader_parser.add_argument(
        "--clock",
        type=_parse_utc,
        default=now,
        help="the run's UTC time (default: now)",
    )
    loader_parser.add_argument(
        "--limit",
        type=int,
        default=CANDLES_PER_RUN,
        help="candles per pair and run; 0 for all",
    )

    add_command("import", _import, data_parser).add_argument(
        "source", help="the folder of the copies"
    )
    add_command("ingest", _ingest, loader_parser)
    add_command("catch-up", _catch_up, loader_parser)
    add_command("publish", _publish, data_parser)
    add_command("test", _test, data_parser)
    add_command("run", _run, loader_parser)
    add_command("revise", _revise, landing_parser)

    export_parser = add_command("export", _export, data_parser)
    export_parser.add_argument("mart", choices=[mart.name for mart in MARTS])
    export_parser.add_argument("--to", required=True, help="the folder of the exports")
    for bound in ("first", "last"):
        export_parser.add_argument(
            f"--{bound}", type=date.fromisoformat, help=f"the {bound} day to export"
        )

    stream_parser = add_command("stream", _stream, data_parser)
    stream_parser.add_argument("table", choices=_LIVE_TABLES)
    stream_parser.add_argument(
        "--files", required=True, help="the folder in which new files land"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    add_command("unused", _list_unused_paths, data_parser)
    query_parser = add_command("query", _query, data_parser)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )
    add_command("list", _list)
    return parser
