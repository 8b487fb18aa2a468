"""Validate and merge personnel feeds: XML files with one ``person`` element per employee."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    max_by,
    nullif,
    sha2,
    struct,
    when,
)

from rollcall import schemas
from rollcall.functions.text import exact, is_non_empty, nullify_placeholders
from rollcall.operators.frames import project_to_schema
from rollcall.operators.lookup import anti_join, lookup
from rollcall.operators.matching import MatchRule, update_from
from rollcall.operators.xml_parser import OK
from rollcall.operators.xml_tables import field_value, parse_xml
from rollcall.sources.scratch import materialize

RECORD_PATH = "person"
FIELDS = ("id", "action", "name", "email", "phone", "hired", "department")
LOADED_COLUMNS = (
    "linenumber",
    "employee_id",
    "name",
    "email",
    "department",
    "hired_on",
)

_LOADED_FIELDS = ("id", "name", "email", "department", "hired")
_VALIDATION_FLAGS = ("bad_id", "bad_name", "bad_date")
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def content_hash() -> Column:
    """Return the SHA-256 of a file's content, which identifies it even if resent or renamed."""
    return sha2("xml_text", 256)


def validate_records(files: DataFrame) -> DataFrame:
    """Parse ``xml_text`` into typed records with validation flags, keeping the other columns.

    The ID must have 1 to 18 digits, the name must be non-empty, and the hire date, if present,
    must be a valid yyyy-MM-dd date. A file without records produces one row with a null
    ``linenumber``.
    """
    record_id, name, email, department, hired = map(field_value, _LOADED_FIELDS)
    employee_id = when(record_id.rlike(_ID_PATTERN), record_id.try_cast("long"))
    hired_on = when(hired.rlike(_DATE_PATTERN), hired.try_cast("date"))
    is_record = col("record_pos").isNotNull()
    return parse_xml(files, "xml_text", RECORD_PATH, _LOADED_FIELDS).select(
        *files.drop("xml_text").columns,
        "outcome",
        col("record_pos").cast("long").alias("linenumber"),
        employee_id.alias("employee_id"),
        name.alias("name"),
        email.alias("email"),
        department.alias("department"),
        hired_on.alias("hired_on"),
        (is_record & employee_id.isNull()).alias("bad_id"),
        (is_record & ~is_non_empty(name)).alias("bad_name"),
        (hired.isNotNull() & hired_on.isNull()).alias("bad_date"),
    )


def valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(_is_valid()).drop("outcome", *_VALIDATION_FLAGS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, linenumber, reason)`` for each invalid record or unusable file.

    ``linenumber`` is null for file-level failures.
    """
    reasons = [when(col(flag), flag) for flag in _VALIDATION_FLAGS]
    reason = concat_ws(",", nullify_placeholders("outcome", OK), *reasons)
    return validated_df.select("doc_id", "linenumber", reason.alias("reason")).where(
        is_non_empty("reason")
    )


def build_validation_report(files: DataFrame) -> DataFrame:
    """Report each file's parse outcome, failures per check, and the file it duplicates, if any."""
    hashed_files = files.select(
        "doc_id", content_hash().alias("content_hash"), "xml_text"
    )
    counts = materialize(
        validate_records(hashed_files)
        .groupBy("doc_id", "outcome", "content_hash")
        .agg(
            count("linenumber").alias("records"),
            count_if(_is_valid()).alias("valid_records"),
            *[count_if(flag).alias(flag) for flag in _VALIDATION_FLAGS],
        )
    )
    originals = counts.groupBy("content_hash").agg(F.min("doc_id").alias("copy_of"))
    report = lookup(counts, originals, ["content_hash"]).drop("content_hash")
    return report.withColumn("copy_of", nullif("copy_of", "doc_id"))


def merge_employees(employees: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest valid record per ID and record each row's ``merge_action``.

    A missing department or hire date does not overwrite the existing value.
    """
    schemas.require_columns(employees, schemas.EMPLOYEE_DETAILS, "the employees table")
    latest = max_by(
        struct("name", "department", "hired_on"),
        struct("received_at", "doc_id", "linenumber"),
    )
    latest_records = records.groupBy("employee_id").agg(latest.alias("latest"))
    latest_records = latest_records.select("employee_id", "latest.*")
    updated_df = update_from(
        employees,
        latest_records,
        MatchRule(("employee_id",), ("employee_id",)),
        assign=["name"],
        assign_unless_null={
            "department": nullify_placeholders("department", ""),
            "hired_on": "hired_on",
        },
        flag="_updated",
        compare=exact,
    )
    action = when(col("_updated"), "updated").otherwise("kept")
    existing_df = updated_df.withColumn("merge_action", action).drop("_updated")
    new_records = anti_join(latest_records, employees, ["employee_id"])
    inserted_df = project_to_schema(
        new_records, existing_df.schema, {"merge_action": "inserted"}
    )
    return existing_df.unionByName(inserted_df)


def _is_valid() -> Column:
    return col("linenumber").isNotNull() & ~greatest(*_VALIDATION_FLAGS)
