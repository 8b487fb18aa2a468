"""Write a file stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.sources.scratch import Scope
from rollcall.sources.warehouse import Transaction, Warehouse

# Streaming state has one entry per person or setting, which is too large for the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that recursively reads Parquet files from a directory.

    poll_every: trigger interval, such as ``"5 minutes"``. If unset, the query processes all
        available files and stops; the next run resumes from the checkpoint.
    """

    folder: str
    poll_every: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def publish_batches(
    stream_df: DataFrame,
    source: FileStreamSource,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch as one warehouse version via ``write_batch``.

    A streaming aggregation emits only the keys updated by the batch. The batch id is committed
    with the data, so a batch that Spark replays after a restart is not written twice.
    Batch ids are specific to a checkpoint, so the checkpoint is stored in the warehouse.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn, Scope():
            last_batch_id = txn.marks.get(last_batch_key, -1)
            if batch_id > last_batch_id:
                write_batch(txn, batch_df)
                txn.marks[last_batch_key] = batch_id
            elif batch_id == last_batch_id:
                # The state store only advances if the batch is evaluated, so force a no-op write.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
        if after_batch:
            after_batch()

    trigger = (
        {"processingTime": source.poll_every}
        if source.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _with_default_conf(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
