"""Read XML feeds from landing directories and export tables as XML."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    size,
    split,
    substr,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
)

from rollcall.functions.xml_values import build_var_elements
from rollcall.operators.xml_parser import OK, var_fields
from rollcall.operators.xml_tables import parse_xml
from rollcall.sources.files import FileSystem
from rollcall.sources.listing import find_empty_files
from rollcall.sources.warehouse import WarehouseVersion, Warehouse

_XML_DECLARATION = 'version="1.0" encoding="UTF-8"'
# Cap the file size, since most consumers parse an entire document in memory.
_RECORDS_PER_FILE = 100_000


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``*.xml`` files under ``folder`` into the landing table's schema.

    A top-level file named like ``123.xml`` uses that number as its ``doc_id``. Other files use a
    hash of their relative path, so file names need not be unique across senders. ``feed`` is the
    name of the file's parent directory, and ``xml_text`` holds the raw bytes.
    """
    root = FileSystem(spark, folder).absolute(folder).rstrip("/")
    # Spark skips zero-byte files. They indicate failed transfers, so list them separately.
    empty_files_df = find_empty_files(spark, folder).where(col("path").endswith(".xml"))
    empty_files_df = empty_files_df.withColumn("content", lit(b""))
    relative_path = substr("path", lit(len(root) + 2))
    filename_id = regexp_extract(
        relative_path, r"^(0|-?[1-9][0-9]*)\.xml$", 1
    ).try_cast("bigint")
    files_df = _read_binary_xml_files(spark, folder).unionByName(
        empty_files_df, allowMissingColumns=True
    )
    return files_df.select(
        coalesce(filename_id, xxhash64(relative_path)).alias("doc_id"),
        regexp_extract("path", r"([^/]*)/[^/]*$", 1).alias("feed"),
        col("modificationTime").alias("received_at"),
        col("content").alias("xml_text"),
    )


def xml_write(df: DataFrame, folder: str, keep_falsy: bool = False) -> None:
    """Write ``df`` to a new or empty directory as XML (root tag ``records``, row tag ``record``)."""
    filesystem = FileSystem(df.sparkSession, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    (
        df.select(build_var_elements(df.schema, keep_falsy).alias("var"))
        .write.mode("append")
        .option("maxRecordsPerFile", _RECORDS_PER_FILE)
        .xml(folder, rootTag="records", rowTag="record", declaration=_XML_DECLARATION)
    )
    # Spark's first task always writes a file. With no rows it is empty, which is not valid XML.
    for name in filesystem.names(folder, prefix="part-00000"):
        if filesystem.size(f"{folder}/{name}") == 0:
            filesystem.write_text(
                f"{folder}/{name}", f"<?xml {_XML_DECLARATION}?>\n<records/>\n"
            )


def replace_export(df: DataFrame, folder: str, keep_falsy: bool = False) -> str | None:
    """Write an export to a fixed path, for consumers that do not read from the warehouse.

    The export is staged in a sibling directory and renamed once complete. Any previous export is
    moved to a backup path, which is returned. Raises ``FileExistsError`` if ``folder`` contains
    anything other than an export.
    """
    filesystem = FileSystem(df.sparkSession, folder)
    if any(
        not name.startswith(("part-", "_", ".")) for name in filesystem.names(folder)
    ):
        raise FileExistsError(f"{folder} holds more than an export")
    parent, _, name = filesystem.absolute(folder).rpartition("/")
    staging_folder = filesystem.new_folder(parent, f"{name}.next")
    try:
        xml_write(df, staging_folder.path, keep_falsy)
    except BaseException:
        staging_folder.remove()
        raise
    backup_path = (
        f"{parent}/{name}.previous-{uuid4().hex}" if filesystem.exists(folder) else None
    )
    if backup_path:
        filesystem.rename(folder, backup_path)
    filesystem.rename(staging_folder.path, folder)
    return backup_path


def publish_export(
    warehouse: Warehouse, name: str, df: DataFrame, keep_falsy: bool = False
) -> str:
    """Publish an export, atomically replacing any of the same name, and return its directory."""
    with warehouse.transaction() as txn:
        folder = txn.new_folder()
        xml_write(df, folder, keep_falsy)
        txn.marks[_export_marker_key(name)] = {"folder": folder, "columns": df.columns}
    return folder


def read_export(version: WarehouseVersion, name: str) -> DataFrame:
    """Parse a published export into string columns, failing on any malformed file."""
    export_metadata = version.marks[_export_marker_key(name)]
    documents_df = _split_into_records(
        _read_binary_xml_files(version.spark, export_metadata["folder"])
    )
    parsed_df = parse_xml(documents_df, "content", "record", read_fields=var_fields)
    malformed_error = raise_error(concat(lit("malformed export file "), "path"))
    is_record = when(col("outcome") == OK, col("record_pos").isNotNull()).otherwise(
        malformed_error
    )
    columns = [
        try_element_at("fields", lit(col_name)).alias(col_name)
        for col_name in export_metadata["columns"]
    ]
    return parsed_df.where(is_record).select(columns)


def _split_into_records(files_df: DataFrame) -> DataFrame:
    """Split each export file into small per-record documents to limit parser memory usage.

    A parsed tree is many times larger than its source text. Splitting on the closing tag is safe
    because values are escaped. Each file's original header and footer are preserved, so
    corruption anywhere in the file still causes a parse failure.
    """
    fragments = split(try_validate_utf8(col("content").cast("string")), "</record>")
    opening_tag = when(col("pos") > 0, "<records>").otherwise("")
    closing_tags = when(col("pos") < col("last"), "</record></records>").otherwise("")
    return (
        files_df.select("path", fragments.alias("pieces"))
        .withColumn("last", size("pieces") - 1)
        .select("path", "last", posexplode_outer("pieces").alias("pos", "piece"))
        .select("path", concat(opening_tag, "piece", closing_tags).alias("content"))
    )


def _export_marker_key(name: str) -> str:
    return f"{name}.xml_export"


def _read_binary_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xml", recursiveFileLookup=True
    )
