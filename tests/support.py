"""Assertion helpers and test data builders. All assets and API responses are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.models.staging import clean_candles
from marketframe.plain_sql import load_statement
from marketframe.quality.validation import valid_candles
from marketframe.sources.schemas import CANDLES, TableSpec

START = datetime(2025, 1, 1)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(df.select(*columns or "*").collect())


def collect_in_time_order(df: DataFrame, column: str) -> list:
    """Collect one column of a single time series, ordered by timestamp."""
    return [value for _, value in collect_sorted_rows(df, "price_timestamp", column)]


def assert_rows(actual, expected, rel=1e-9, abs_tol=1e-12):
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual, expected = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else _sort_rows(data)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _is_close(a, b, rel, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str):
    """Assert that the columns, types and rows match those of the SQL statement ``name``."""
    dtypes, rows = run_sql(load_statement(name), data_dir)
    assert result_df.dtypes == dtypes
    assert_rows(result_df, rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the Parquet inputs and return the Spark dtypes and the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def make_df(schema: TableSpec | str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using a table spec or a DDL string as the schema."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), _to_struct_type(schema)
    )


def write_parquet(
    directory: Path, spec: TableSpec, rows, name: str | None = None
) -> None:
    """Write tuples to a single Parquet file, named after the table by default."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(spec, rows), directory / f"{name or spec.name}.parquet"
    )


def valid(rows) -> DataFrame:
    """Clean raw candle tuples and return the valid ones as a DataFrame."""
    return valid_candles(clean_candles(make_df(CANDLES, rows)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def hour(n: float) -> datetime:
    """Return the timestamp ``n`` hours after ``START``."""
    return START + timedelta(hours=n)


def day(n: int) -> date:
    """Return the date ``n`` days after ``START``."""
    return hour(24 * n).date()


def make_candle(symbol, n, close, **overrides) -> tuple:
    """Build a closed raw candle for hour ``n``, with all prices defaulting to ``close``."""
    row = {
        "symbol": symbol,
        "open_time": None if n is None else hour(n),
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": 1.0,
        "close_time": None if n is None else hour(n + 1) - timedelta(milliseconds=1),
    }
    return tuple({**row, **overrides}.values())


def make_candle_series(symbol, closes, first=0) -> list[tuple]:
    """Build consecutive hourly candles, one per close price. None leaves a gap."""
    return [
        make_candle(symbol, n, float(c))
        for n, c in enumerate(closes, first)
        if c is not None
    ]


def make_asset(ticker, rank=1, updated_at=START) -> tuple:
    """Build a tracked asset row."""
    return (
        f"{ticker}USDT",
        ticker.lower(),
        ticker.title(),
        ticker,
        rank,
        None,
        updated_at,
    )


def make_rate(n, value) -> tuple:
    """Build a raw USD/NGN rate row for day ``n``."""
    return (None if n is None else day(n), "USD", "NGN", value)


def make_candle_payload(n, close="1.0") -> list:
    """Build the 12-element candle array that the feed returns for hour ``n``."""
    open_ms = round((hour(n) - datetime(1970, 1, 1)).total_seconds() * 1000)
    return [
        open_ms,
        close,
        close,
        close,
        close,
        "1.0",
        open_ms + 3_599_999,
        "0",
        0,
        "0",
        "0",
        "0",
    ]


def make_candle_page(reply_id, symbol, body, fetched=None, status=200) -> tuple:
    """Build a raw candle page row. The fetch hour defaults to ``reply_id``."""
    return (
        reply_id,
        symbol,
        status,
        hour(reply_id if fetched is None else fetched),
        text(body),
    )


def make_exchange_response(reply_id, run_at, tickers, status=200) -> tuple:
    """Build a raw exchange info response in which the given tickers trade against USDT."""
    pairs = [
        {"symbol": f"{t}USDT", "status": "TRADING", "quoteAsset": "USDT"}
        for t in tickers
    ]
    return (reply_id, run_at, status, run_at, text({"symbols": pairs}))


def make_listing_page(reply_id, run_at, tickers, page_number=1, status=200) -> tuple:
    """Build a raw market listing page with the tickers ranked in the order given."""
    entries = [
        {
            "id": f"{t.lower()}-{rank}",
            "name": t,
            "symbol": t.lower(),
            "market_cap_rank": rank,
        }
        for rank, t in enumerate(tickers, 1)
    ]
    return (reply_id, run_at, page_number, status, run_at, text(entries))


def make_spot_response(reply_id, n, quote, status=200) -> tuple:
    """Build a raw FX spot response for a request made on day ``n``."""
    body = {"Realtime Currency Exchange Rate": {"5. Exchange Rate": quote}}
    return (reply_id, day(n), status, hour(reply_id), text(body))


def make_archive_response(reply_id, n, quote, status=200) -> tuple:
    """Build a raw FX archive response for day ``n``."""
    return (reply_id, day(n), status, hour(reply_id), text({"usd": {"ngn": quote}}))


def text(body) -> str | None:
    """Serialize a response body to JSON, passing strings and None through unchanged."""
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _to_struct_type(schema: TableSpec | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema


def _to_arrow_table(schema: TableSpec | str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _is_close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not change the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )
