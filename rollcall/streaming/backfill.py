"""Backfill a streaming job's tables by replaying historical data through the job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from rollcall.sources.files import FileSystem
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming.runner import FileStreamSource

StreamingJob = Callable[[Warehouse, FileStreamSource], StreamingQuery]

_DELIVERY_COLUMN = "delivery"


def backfill(
    job: StreamingJob,
    warehouse: Warehouse,
    inbox_folder: str,
    history_df: DataFrame,
    time_column: str,
    num_batches: int = 3,
) -> None:
    """Land ``history_df`` in the inbox in batches of equal time span, running the job after each.

    Each run resumes from the previous run's checkpoint, as does the live job afterwards.
    Backfilling the same rows again redelivers them to the job.
    """
    epoch_seconds = col(time_column).cast("timestamp").cast("long")
    min_time, max_time = history_df.agg(
        zeroifnull(F.min(epoch_seconds)), zeroifnull(F.max(epoch_seconds))
    ).first()
    batch_index_col = floor(
        zeroifnull(epoch_seconds - min_time) * num_batches / (max_time - min_time + 1)
    )

    filesystem = FileSystem(warehouse.spark, inbox_folder)
    staging_folder = filesystem.new_folder(
        f"{inbox_folder.rstrip('/')}.backfill", "waiting"
    )
    landing_folder = filesystem.new_folder(inbox_folder, "backfill")
    try:
        writer = history_df.withColumn(
            _DELIVERY_COLUMN, batch_index_col
        ).write.partitionBy(_DELIVERY_COLUMN)
        # Compress with zstd because the inbox retains this full copy of the history.
        writer.parquet(staging_folder.path, mode="append", compression="zstd")
        if not filesystem.names(staging_folder.path, _DELIVERY_COLUMN):
            # With no history, write an empty batch so that the job still creates its tables.
            history_df.write.parquet(f"{staging_folder.path}/{_DELIVERY_COLUMN}=0")
        for batch_index in range(num_batches):
            if filesystem.exists(
                batch_path := f"{staging_folder.path}/{_DELIVERY_COLUMN}={batch_index}"
            ):
                filesystem.rename(batch_path, f"{landing_folder.path}/{batch_index}")
                job(warehouse, FileStreamSource(inbox_folder)).awaitTermination()
    finally:
        staging_folder.remove()
