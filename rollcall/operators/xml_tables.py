"""Convert between XML document columns with no predefined schema and tabular DataFrames."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    inline,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_count,
    regexp_replace,
    struct,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollcall.functions.text import strip
from rollcall.functions.xml_values import record_xml
from rollcall.operators.ordering import add_row_number
from rollcall.operators.xml_parser import OK, FieldReader, flat_fields, parse_batches

_PARSED_SCHEMA = "outcome string, record_pos int, fields map<string, string>"
_SEED_POSITION = -1


def parse_xml(
    documents: DataFrame,
    xml_column: str,
    path: str,
    fields: Sequence[str] | None = None,
    read_fields: FieldReader = flat_fields,
) -> DataFrame:
    """Parse XML into one row per element at ``path`` below the root, keeping the other columns.

    ``record_pos`` is the zero-based index of a record in its document. The ``fields`` map holds
    the record's values in document order, or only the requested fields if specified. A document
    without records produces one row with nulls in both columns. ``outcome`` is ok, missing or
    malformed; a bad document never fails the job. The XML may be a string, or bytes in its
    declared encoding.
    """
    passthrough_df = documents.drop(xml_column)
    schema = StructType(
        passthrough_df.schema.fields + StructType.fromDDL(_PARSED_SCHEMA).fields
    )
    parse = partial(parse_batches, path=path, read_fields=read_fields, wanted=fields)
    return documents.select(*passthrough_df.columns, xml_column).mapInArrow(
        parse, schema
    )


def field_value(name: str) -> Column:
    """Return a parsed record's field with whitespace trimmed, or null if it is missing."""
    return strip(try_element_at("fields", lit(name)))


def xml_flatten(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed records into one row per field, leaving the values unchanged."""
    entries = posexplode("fields").alias("field_pos", "field_name", "field_value")
    return parsed_df.select("*", entries).drop("outcome", "fields")


def xml_records(
    parsed_df: DataFrame, fields: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Return one row per record with ``fields`` as columns. Pass a mapping to alias them."""
    aliases = fields if isinstance(fields, Mapping) else {name: name for name in fields}
    passthrough_columns = parsed_df.drop("outcome", "fields").columns
    values = [field_value(name).alias(alias) for name, alias in aliases.items()]
    return parsed_df.where(col("record_pos").isNotNull()).select(
        *passthrough_columns, *values
    )


def xml_merge(
    parsed_df: DataFrame, id_column: str, seed: Mapping[str, Column] | None = None
) -> DataFrame:
    """Merge each document's records, keeping the first non-null value of each field.

    Non-null ``seed`` values have ``record_pos`` -1, so they take precedence over all records.
    """
    records = [struct("record_pos", "fields")]
    if seed:
        seed_map = map_from_arrays(lit(list(seed)), array(*seed.values()))
        seed_record = struct(
            lit(_SEED_POSITION).alias("record_pos"), seed_map.alias("fields")
        )
        records.append(when(zeroifnull("record_pos") == 0, seed_record))
    return (
        parsed_df.where(col("outcome") == OK)
        .select(id_column, inline(array(*records)))
        .select(
            id_column,
            "record_pos",
            explode("fields").alias("field_name", "field_value"),
        )
        .where(col("field_value").isNotNull())
        .groupBy(id_column, "field_name")
        .agg(
            min_by("field_value", "record_pos").alias("field_value"),
            F.min("record_pos").alias("record_pos"),
        )
    )


def discover_columns(parsed_df: DataFrame, id_column: str) -> DataFrame:
    """Return each ``field_name`` with its ``column_pos`` (by first occurrence) and ``label``.

    Labels are numbered because Spark cannot distinguish column names that differ only by case.
    """
    first = F.min(struct(id_column, "record_pos", "field_pos")).alias("first")
    ranked_df = add_row_number(
        xml_flatten(parsed_df).groupBy("field_name").agg(first), ["first"], "n"
    )
    safe_name = regexp_replace(
        substring_index("field_name", "}", -1), "[^0-9A-Za-z]+", "_"
    )
    label = format_string("f%d_%s", "n", safe_name).alias("label")
    return ranked_df.select(
        "field_name", col("n").cast("int").alias("column_pos"), label
    )


def xml_encode(
    df: DataFrame, columns: Sequence[str] | None = None, keep_falsy: bool = False
) -> DataFrame:
    """Serialize each row to a ``record_xml`` fragment and add its ``field_count``."""
    schema = df.schema if columns is None else df.select(*columns).schema
    encoded_df = df.withColumn("record_xml", record_xml(schema, keep_falsy))
    return encoded_df.withColumn(
        "field_count", regexp_count("record_xml", lit("</var>"))
    )
