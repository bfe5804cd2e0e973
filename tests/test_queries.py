"""Tests that every catalog query with a SQL equivalent matches DuckDB on dirty sample data."""

import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketframe.catalog import QUERIES
from marketframe.plain_sql import has_statement
from marketframe.sources.schemas import ASSETS, CANDLES, INPUTS, RATES
from tests.support import assert_matches_sql, get_physical_plan

NULLABLE_COLUMNS = {
    CANDLES: CANDLES.columns,
    RATES: ["date", "rate"],
    ASSETS: ["coin_id", "name", "rank", "image_url"],
}


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of the sample tables in random order, with extra duplicates and nulls."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for spec in INPUTS:
        table = pq.read_table(f"{data_dir}/{spec.name}.parquet")
        duplicate_indices = rng.integers(
            len(table), size=0 if spec is ASSETS else len(table) // 10
        )
        table = table.take(
            rng.permutation(np.append(np.arange(len(table)), duplicate_indices))
        )
        for name in NULLABLE_COLUMNS.get(spec, []):
            null_mask = pa.array(rng.random(len(table)) < 0.01)
            column_index = table.column_names.index(name)
            table = table.set_column(
                column_index, name, pc.if_else(null_mask, None, table[name])
            )
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir):
    """Run the selected checks concurrently, since planning dominates query time on small tables."""

    def check_query(name):
        result_df = QUERIES[name](spark, rough_dir)
        assert_matches_sql(result_df, name, rough_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_plain_sql(checks, name):
    checks[name].result()
