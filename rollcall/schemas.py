"""Input table schemas and schema validation helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

MEMBER = "email string, first_name string, display_name string, last_name string, phone string"
LIST_PAGES = f"entry_type string, entry_name string, members array<struct<{MEMBER}>>"
ADDRESS_BOOK = f"page_no bigint, {LIST_PAGES}, sublists array<string>"
LIST_SNAPSHOTS = f"entry_name string, entry_type string, snapshot_date date, received_at timestamp, {MEMBER}"
ROSTER = (
    "active int, email string, first_name string, maiden_name string, last_name string, "
    "phone string, employee_id bigint"
)
TEAM = (
    "member_id bigint, team string, position string, full_name string, initials string, "
    "status string, phone string, email string"
)
EMPLOYEE_NAMES = "employee_id bigint, name string"
EMPLOYEE_DETAILS = f"{EMPLOYEE_NAMES}, department string, hired_on date"
XML_FILES = "doc_id bigint, feed string, received_at timestamp, xml_text string"
SETTING_STORE = "store_id bigint, setting_key string, setting_value string"
SETTING_CHANGES = (
    "seq bigint, store_id bigint, changed_at timestamp, op string, setting_key string, "
    "setting_value string, is_secret boolean"
)
ERROR_STORE = "bucket string, batch_id bigint, item_pos bigint, item string"

_TYPE_FAMILIES = dict.fromkeys(["byte", "short", "long"], "integer")
_TYPE_FAMILIES |= dict.fromkeys(["char", "varchar"], "string")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema_ddl: str, table_name: str) -> None:
    """Validate that ``df`` has every column in ``schema_ddl``, including nested fields.

    Extra columns are allowed. Integer types are interchangeable, and a void (all-null) column
    matches any type.
    """
    actual = _get_type_families(df.schema)
    expected = _get_type_families(StructType.fromDDL(schema_ddl))
    if missing := [path for path in expected if path not in actual]:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")
    for path, expected_type in expected.items():
        if actual[path] not in (expected_type, "void"):
            raise SchemaError(
                f"the column {path} of {table_name} is {actual[path]}, not {expected_type}"
            )


def require_same_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Validate that ``df`` has exactly the column names and types of ``schema``, in any order."""
    actual = _get_column_types(df.schema)
    expected = _get_column_types(schema)
    if actual != expected:
        raise SchemaError(
            f"rows with columns {actual} do not fit {table_name}, which has {expected}"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _get_type_families(data_type: DataType, prefix: str = "") -> dict[str, str]:
    """Map the dotted path of each column and nested field to its type family."""
    if isinstance(data_type, ArrayType):
        return _get_type_families(data_type.elementType, prefix)
    families = {}
    if isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            type_name = field.dataType.typeName()
            families |= {
                path: _TYPE_FAMILIES.get(type_name, type_name)
            } | _get_type_families(field.dataType, f"{path}.")
    return families
