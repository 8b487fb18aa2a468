"""XML parsing that runs on executors over Arrow record batches.

Spark's built-in XML functions need the schema in advance, keep only the last of repeated tags and
drop whitespace-only text, so this one step runs in Python. The parser never fetches external
entities and rejects documents with excessive entity expansion.
"""

import sys
from collections.abc import Callable, Collection, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"

FieldReader = Callable[[ElementTree.Element], dict[str, str]]

_PARSED_SCHEMA = pa.schema(
    {
        "outcome": pa.string(),
        "record_pos": pa.int32(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)
_ROWS_PER_BATCH = 10_000


def flat_fields(record: ElementTree.Element) -> dict[str, str]:
    """Flatten a record's attributes and leading element text into a dict keyed by name, not path.

    If a name repeats, its first value is kept. An element's text is read after its first attribute
    and before the others.
    """
    fields: dict[str, str] = {}
    for element in record.iter():
        items = element.items()
        if element.text:
            items.insert(1, (element.tag, element.text))
        for name, value in items:
            fields.setdefault(name, value)
    return fields


def var_fields(record: ElementTree.Element) -> dict[str, str]:
    """Extract the fields of a record in the ``<var var_name="...">`` layout."""
    return {var.attrib["var_name"]: var.text or "" for var in record}


def parse_batches(
    batches: Iterator[pa.RecordBatch],
    path: str,
    read_fields: FieldReader,
    wanted: Collection[str] | None,
) -> Iterator[pa.RecordBatch]:
    """Parse the XML in each batch's last column, repeating the other columns for every record."""
    for batch in batches:
        passthrough = batch.remove_column(batch.num_columns - 1)
        rows = []
        for index, document in enumerate(batch.columns[-1]):
            outcome, records = _find_records(document.as_py(), path)
            if not records:
                rows.append((index, outcome, None, None))
            for position, record in enumerate(records):
                fields = read_fields(record)
                if wanted is not None:
                    fields = {name: fields[name] for name in wanted if name in fields}
                rows.append((index, outcome, position, fields))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield _to_record_batch(passthrough, rows)
                    rows = []
        if rows:
            yield _to_record_batch(passthrough, rows)


def _find_records(
    document: str | bytes | None, path: str
) -> tuple[str, list[ElementTree.Element]]:
    if document is None:
        return MISSING, []
    try:
        root = ElementTree.fromstring(document)
    except (ElementTree.ParseError, LookupError, ValueError):
        # LookupError and ValueError come from files declaring an unknown or unsupported encoding.
        return MALFORMED, []
    return OK, root.findall(path)


def _to_record_batch(passthrough: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indices, *parsed = zip(*rows)
    columns = [column.take(list(indices)) for column in passthrough.columns]
    columns += [
        pa.array(values, field.type) for values, field in zip(parsed, _PARSED_SCHEMA)
    ]
    return pa.RecordBatch.from_arrays(
        columns, passthrough.schema.names + _PARSED_SCHEMA.names
    )
