"""Error store that quarantines batches of rejected records in named buckets.

The table is partitioned by bucket, so draining a bucket rewrites no data. All operations run in
the caller's transaction, so appends and drains commit atomically with the job's other writes.
"""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, struct, to_json
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.operators.frames import create_empty_df, project_to_schema
from rollcall.operators.ordering import add_row_number
from rollcall.sources.scratch import Scope
from rollcall.sources.warehouse import Transaction

TABLE = "error_store"
DEFAULT_BUCKET = "default"
CONTACTS_BUCKET = "contacts"

_LAST_BATCH_KEY = f"{TABLE}.last_batch"

log = logging.getLogger(__name__)


def quarantine_import(txn: Transaction, existing_df: DataFrame) -> None:
    """Initialize the error store with the batches from an existing store."""
    schemas.require_columns(existing_df, schemas.ERROR_STORE, "the error store")
    txn.replace(
        TABLE, project_to_schema(existing_df, _schema()), part=sha2("bucket", 256)
    )
    txn.marks[_LAST_BATCH_KEY] = existing_df.agg(F.max("batch_id")).first()[0] or 0


def to_json_items(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object for ``quarantine_append``."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))


def quarantine_append(
    txn: Transaction, items_df: DataFrame, bucket: str | None = None
) -> int | None:
    """Append a single-column DataFrame as a new batch and return the batch ID.

    Empty input is a no-op and returns ``None``. Batch IDs increase monotonically across all
    buckets and are never reused.
    """
    item_count = items_df.count()
    if not item_count:
        return None
    bucket = bucket or DEFAULT_BUCKET
    batch_id = txn.marks[_LAST_BATCH_KEY] = txn.marks.get(_LAST_BATCH_KEY, 0) + 1
    with Scope():
        numbered_df = add_row_number(items_df.toDF("item"), ["item"], "item_pos")
        batch_df = project_to_schema(
            numbered_df, _schema(), {"bucket": bucket, "batch_id": batch_id}
        )
        txn.append(TABLE, batch_df, part=lit(_bucket_partition_name(bucket)))
    log.warning(
        "Set %d item(s) aside as batch %d of bucket %r", item_count, batch_id, bucket
    )
    return batch_id


def quarantine_drain(txn: Transaction, bucket: str | None = None) -> DataFrame:
    """Remove a bucket's batches from the store and return them. The result remains readable."""
    if not txn.has(TABLE):
        return create_empty_df(txn.spark, _schema())
    partitions = [_bucket_partition_name(bucket or DEFAULT_BUCKET)]
    drained_df = txn.read(TABLE, partitions)
    txn.drop_parts(TABLE, partitions)
    return drained_df


def _bucket_partition_name(bucket: str) -> str:
    """Hash the bucket name for use in a path, as names may contain slashes or differ only by case."""
    return hashlib.sha256(bucket.encode()).hexdigest()


def _schema() -> StructType:
    return StructType.fromDDL(schemas.ERROR_STORE)
