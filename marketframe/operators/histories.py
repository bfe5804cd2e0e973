"""Per-pair pandas computations that window frames cannot express, or cannot run efficiently."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.operators.batches import map_groups


def with_history_columns(
    candles: DataFrame,
    input_col: str,
    func: Callable[[pd.Series, np.ndarray], Sequence[pd.Series]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return the key columns, ``input_col`` and the double ``output_cols`` computed by ``func``.

    ``func(values, group_ids)`` receives the full histories of several pairs, each in time order,
    and an integer group id per row. ``candles`` must be valid candles: the limit of one row per
    hour is what keeps each history small.
    """

    def append_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_ids = batch["symbol"].dictionary_encode().indices.to_numpy()
        results = func(batch[input_col].to_pandas(), group_ids)
        new_arrays = [
            pa.array(result, pa.float64(), from_pandas=True) for result in results
        ]
        yield pa.record_batch(
            [*batch.columns, *new_arrays], [*batch.column_names, *output_cols]
        )

    key = ["symbol", "price_timestamp"]
    double_fields = ", ".join(f"{name} double" for name in (input_col, *output_cols))
    schema = f"symbol string, price_timestamp timestamp_ntz, {double_fields}"
    return map_groups(candles.select(*key, input_col), key, append_columns, schema)
