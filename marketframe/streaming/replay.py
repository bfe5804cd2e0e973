"""Backfill a live table by replaying stored rows in their original arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from marketframe.sources.filesystem import Folder
from marketframe.sources.parquet import parquet_writer
from marketframe.sources.scratch import create_scratch_folder
from marketframe.streaming.live_table import LiveTable

DEFAULT_NUM_BATCHES = 3


def replay(
    live_table: LiveTable,
    df: DataFrame,
    arrival_column: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream ``df`` into ``live_table`` in roughly equal batches, ordered by ``arrival_column``.

    The stream starts and stops for each batch, as it would under a scheduler, so every batch
    after the first resumes from the checkpoint.
    """
    work_dir = Folder(
        live_table.spark, create_scratch_folder(live_table.spark, "replay")
    )
    upper_bounds = percentile_approx(
        arrival_column, [n / num_batches for n in range(1, num_batches + 1)], 100
    )
    exceeds_bound = [
        when(col(arrival_column) > col("ends")[n], 1).otherwise(0)
        for n in range(num_batches)
    ]
    with_bounds_df = df.withColumn("ends", df.agg(upper_bounds).scalar())
    batched_df = with_bounds_df.select(
        *df.columns, sum(exceeds_bound).alias("delivery")
    )
    parquet_writer(batched_df).partitionBy("delivery").save(f"{work_dir.path}/waiting")

    for name in work_dir.names("waiting/delivery=*"):
        work_dir.move(f"waiting/{name}", f"landed/{name}")
        live_table.start(f"{work_dir.path}/landed").awaitTermination()
