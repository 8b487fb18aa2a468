"""Strict parsing of JSON objects.

Spark's ``from_json`` is lenient by design: it continues after a syntax error, ignores trailing
text and coerces numbers to strings. Detecting malformed records requires strict parsing, so
this module uses a Python Arrow UDF.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.functions.columns import ColumnOrName


def parse_json_strings(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse JSON into a struct of string fields, or null unless it is exactly one valid object.

    A missing key or non-string value yields a null field. For duplicate keys, the last value is
    used. An unpaired surrogate, which JSON allows but UTF-8 cannot encode, becomes ``?``.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_string_fields(raw_json: str | None) -> dict[str, bytes] | None:
        try:
            parsed = json.loads(
                raw_json or "", parse_int=float, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        if not isinstance(parsed, dict):
            return None
        string_keys = (key for key in keys if isinstance(parsed.get(key), str))
        return {key: parsed[key].encode(errors="replace") for key in string_keys}

    @arrow_udf(StructType([StructField(key, StringType()) for key in keys]))
    def parse_batch(batch: pa.Array) -> pa.Array:
        struct_type = pa.struct(dict.fromkeys(keys, pa.string()))
        return pa.array(
            [extract_string_fields(raw_json) for raw_json in batch.to_pylist()],
            struct_type,
        )

    return parse_batch(text)
