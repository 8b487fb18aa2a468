"""Reader for address book exports from the mail directory."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from rollcall import schemas
from rollcall.sources.files import FileSystem


def read_address_book(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    declared: str = schemas.ADDRESS_BOOK,
) -> DataFrame:
    """Read the export's pages using the declared nested schema.

    The inferred schema is validated first. Otherwise Spark would fill a missing column with
    nulls, and a sync would treat every member as departed.
    """
    inferred_df = spark.read.load(path, file_format)
    schemas.require_columns(inferred_df, declared, f"the export at {path}")
    return spark.read.load(path, file_format, schema=declared)


def compute_export_id(pages_df: DataFrame, path: str) -> str:
    """Compute an ID for an undated export from its path and an order-independent content hash.

    File names and timestamps are ignored, so re-uploading an export yields the same ID.
    """
    page_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
    content_hash = pages_df.agg(F.sum(page_hash)).first()[0]
    absolute_path = FileSystem(pages_df.sparkSession, path).absolute(path)
    return sha256(f"{absolute_path} {content_hash}".encode()).hexdigest()[:32]
