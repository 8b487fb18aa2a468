"""Streaming ingestion of XML personnel files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.jobs.feeds import load_feeds
from rollcall.plans.feeds import content_hash
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.streaming.runner import FileStreamSource, publish_batches
from rollcall.streaming.sinks import insert_if_absent, hash_partition

RECORDS_BY_CONTENT = "personnel_records_by_content"
LOADED_FILES = "personnel_files"


def load_arriving_feeds(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Append the valid records of each file with unseen content to ``RECORDS_BY_CONTENT``.

    Files are deduplicated by content hash before parsing, regardless of their id or feed.
    Deduplication uses only the hash and id, so a large number of copies cannot overload a task.
    """

    def write_batch(txn: Transaction, files_df: DataFrame) -> None:
        files_by_hash = files_df.dropna(subset=["content_hash"]).groupBy("content_hash")
        keys_df = files_by_hash.agg(F.min("doc_id").alias("doc_id"))
        partition_col = hash_partition("content_hash")
        keys_df = insert_if_absent(
            txn, LOADED_FILES, keys_df, partition_col, keys=["content_hash"]
        )
        new_df = files_df.join(keys_df, keys_df.columns, "left_semi").dropDuplicates(
            keys_df.columns
        )
        null_xml_df = files_df.where(col("xml_text").isNull())
        load_feeds(
            txn,
            new_df.unionByName(null_xml_df),
            RECORDS_BY_CONTENT,
            file_key="content_hash",
        )

    raw_df = inbox.read(warehouse.spark, schemas.XML_FILES)
    files_df = raw_df.withColumn("content_hash", content_hash())
    return publish_batches(files_df, inbox, warehouse, RECORDS_BY_CONTENT, write_batch)
