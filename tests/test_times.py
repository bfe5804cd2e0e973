"""Time arithmetic returns UTC results regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from marketframe.functions import times
from tests.support import assert_rows, make_df

EPOCH = datetime(1970, 1, 1)
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 999_999)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 1, 30)
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 59, 999_500)


def test_edge_case_timestamps_match_python_datetime():
    timestamps = [DST_GAP_TIME, DST_OVERLAP_TIME, PRE_EPOCH_TIME]
    timestamps += [datetime(2025, 3, 9, 2), datetime(2025, 3, 9, 2, microsecond=1)]
    result = make_df("t timestamp_ntz", [(t,) for t in timestamps]).select(
        "t",
        times.to_epoch_millis("t"),
        times.epoch_hour("t"),
        times.is_on_the_hour("t"),
        times.add_hours("t", -24),
    )
    expected = [
        (
            t,
            (t - EPOCH) // timedelta(milliseconds=1),
            (t - EPOCH) // timedelta(hours=1),
            t == t.replace(minute=0, second=0, microsecond=0),
            t - timedelta(days=1),
        )
        for t in timestamps
    ]
    assert_rows(result, expected)


def test_literals_and_periods(spark):
    lagos_time = datetime(2025, 3, 9, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    timestamp_col = times.timestamp_literal(lagos_time)
    periods = [
        times.period_of(timestamp_col, unit) for unit in ("day", "week", "month")
    ]
    row = (
        spark.range(1)
        .select(timestamp_col, *periods, times.from_epoch_millis(lit(1)))
        .first()
    )
    assert tuple(row) == (
        datetime(2025, 3, 8, 23, 30),
        date(2025, 3, 8),
        date(2025, 3, 3),
        date(2025, 3, 1),
        EPOCH + timedelta(milliseconds=1),
    )


def test_rejects_unknown_period():
    with pytest.raises(ValueError, match="fortnight"):
        times.period_of("t", "fortnight")
