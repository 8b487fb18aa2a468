"""Queries that read XML personnel files and write tables as XML."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.jobs import feeds as jobs
from rollcall.operators import xml_tables
from rollcall.plans import feeds
from rollcall.queries.dataset import Dataset
from rollcall.sources.xml_files import publish_export, read_export


def xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records into a typed table and quarantine invalid files and records."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    with warehouse.transaction() as txn:
        jobs.load_feeds(txn, data["xml_files"])
    return warehouse.read(jobs.RECORDS_TABLE)


def xml_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the XML records into the employees table, keeping the latest record per ID."""
    data = Dataset(spark, data_dir)
    with data.warehouse("employees").transaction() as txn:
        return jobs.upsert_employees(txn, data["xml_files"])


def xml_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's parse status, duplicate status and failed record checks."""
    return feeds.build_validation_report(Dataset(spark, data_dir)["xml_files"])


def xml_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record into name-value pairs, keeping the first value per name."""
    return xml_tables.xml_flatten(_load_parsed_xml(spark, data_dir))


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, with the standard personnel fields as trimmed string columns."""
    return xml_tables.xml_records(
        _load_parsed_xml(spark, data_dir, fields=feeds.FIELDS), feeds.FIELDS
    )


def xml_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each file's records into one set of fields, initialized with its action and feed."""
    initial_fields = {"action": lit("load"), "feed": col("feed")}
    return xml_tables.xml_merge(
        _load_parsed_xml(spark, data_dir, carry=["feed"]), "doc_id", initial_fields
    )


def xml_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with one column per distinct field name and describe its columns."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    with warehouse.transaction() as txn:
        jobs.write_wide_table(txn, data["xml_files"], "personnel_fields")
    return jobs.describe_wide_table(warehouse.latest(), "personnel_fields")


def xml_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each roster row as an XML record fragment."""
    encoded_df = xml_tables.xml_encode(Dataset(spark, data_dir)["roster"])
    return encoded_df.select("email", "record_xml", "field_count")


def xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employees table to a directory of XML documents and read it back."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    publish_export(warehouse, "employees", data["employees"])
    return read_export(warehouse.latest(), "employees")


def _load_parsed_xml(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] = (),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    files_df = Dataset(spark, data_dir)["xml_files"].select(
        "doc_id", *carry, "xml_text"
    )
    return xml_tables.parse_xml(files_df, "xml_text", feeds.RECORD_PATH, fields)
