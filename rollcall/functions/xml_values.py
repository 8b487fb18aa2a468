"""Serialize rows as ``<record>`` elements with one ``<var var_name="column">`` per value."""

from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    isnan,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from rollcall.functions.columns import named

# Matches any character outside the Char production of XML 1.0.
_INVALID_XML_CHAR_PATTERN = (
    r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)
# Characters to escape in element text. A parser would normalize a bare carriage return to "\n".
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def format_var_text(field: StructField, keep_falsy: bool = False) -> Column:
    """Format a column's value as unescaped text, or null if its ``var`` should be omitted.

    Nulls are always omitted. So are empty strings, zero, NaN and false unless ``keep_falsy`` is set.
    """
    value = named(field.name)
    text = value.cast("string")
    if keep_falsy:
        should_write = value.isNotNull()
    elif isinstance(field.dataType, BooleanType):
        should_write = value
    elif isinstance(field.dataType, NumericType):
        should_write = (value != 0) & ~isnan(value)
    else:
        should_write = text != ""
    return when(should_write, regexp_replace(text, _INVALID_XML_CHAR_PATTERN, ""))


def build_var_elements(schema: StructType, keep_falsy: bool = False) -> Column:
    """Build a row's ``var`` elements in column order, as structs for Spark's XML writer."""
    elements = [
        struct(
            lit(field.name).alias("_var_name"),
            format_var_text(field, keep_falsy).alias("_VALUE"),
        )
        for field in schema
    ]
    return F.filter(array(*elements), lambda element: element["_VALUE"].isNotNull())


def record_xml(schema: StructType, keep_falsy: bool = False) -> Column:
    """Serialize a row as an indented, well-formed ``<record>`` fragment."""
    lines = [_format_var_line(field, keep_falsy) for field in schema]
    return concat_ws("\n", lit("  <record>"), *lines, lit("  </record>"))


def _format_var_line(field: StructField, keep_falsy: bool) -> Column:
    text = format_var_text(field, keep_falsy)
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    name = escape(field.name, {'"': "&quot;"})
    return concat(lit(f'    <var var_name="{name}">'), text, lit("</var>"))
