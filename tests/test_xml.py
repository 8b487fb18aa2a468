"""Test the XML queries against an independent, DOM-based reference implementation."""

import hashlib
import re
from datetime import date
from itertools import takewhile
from pathlib import Path
from xml.dom import XMLNS_NAMESPACE, minidom
from xml.parsers.expat import ExpatError

import pytest

from rollcall.jobs.feeds import (
    RECORDS_TABLE,
    REJECTS_TABLE,
    describe_wide_table,
    load_feeds,
    write_wide_table,
)
from rollcall.operators.frames import create_small_df
from rollcall.operators.xml_tables import (
    discover_columns,
    parse_xml,
    xml_encode,
    xml_records,
)
from rollcall.queries import feeds, streams
from rollcall.sources import xml_files
from rollcall.sources.xml_files import (
    publish_export,
    read_export,
    read_xml_folder,
    replace_export,
    xml_write,
)
from tests.helpers import bag, read_rows


def get_qualified_name(node):
    return (
        f"{{{node.namespaceURI}}}{node.localName}"
        if node.namespaceURI
        else node.localName
    )


def get_child_elements(element):
    return [node for node in element.childNodes if isinstance(node, minidom.Element)]


def extract_field_candidates(element):
    attributes = [
        (get_qualified_name(node), node.value)
        for node in element.attributes.values()
        if node.namespaceURI != XMLNS_NAMESPACE
    ]
    leading_nodes = takewhile(
        lambda node: not isinstance(node, minidom.Element), element.childNodes
    )
    text = "".join(
        node.data for node in leading_nodes if isinstance(node, minidom.Text)
    )
    element_fields = (
        attributes[:1]
        + [(get_qualified_name(element), text)] * bool(text)
        + attributes[1:]
    )
    return element_fields + [
        field
        for child in get_child_elements(element)
        for field in extract_field_candidates(child)
    ]


def keep_first_per_key(pairs):
    return {
        key: next(value for other_key, value in pairs if other_key == key)
        for key, _ in pairs
    }


def parse_records(file):
    """Return the file's records as dicts, or None if it cannot be parsed."""
    try:
        root = minidom.parseString(file["xml_text"] or "").documentElement
    except ExpatError:
        return None
    return [
        keep_first_per_key(extract_field_candidates(node))
        for node in get_child_elements(root)
        if get_qualified_name(node) == "person"
    ]


def read_all_records(data_dir):
    files = sorted(read_rows(data_dir, "xml_files"), key=lambda file: file["doc_id"])
    return [
        (file, *indexed_record)
        for file in files
        for indexed_record in enumerate(parse_records(file) or [])
    ]


def get_stripped_fields(record, names):
    return [record[name].strip() if name in record else None for name in names.split()]


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def get_failed_checks(record):
    employee_id, name, hire_date = get_stripped_fields(record, "id name hired")
    checks = {
        "bad_id": not re.fullmatch("[0-9]{1,18}", employee_id or ""),
        "bad_name": not name,
        "bad_date": hire_date is not None and not parse_date(hire_date),
    }
    return [check for check, failed in checks.items() if failed]


def loaded(data_dir):
    for file, position, record in read_all_records(data_dir):
        if not get_failed_checks(record):
            employee_id, *text_fields, hire_date = get_stripped_fields(
                record, "id name email department hired"
            )
            yield file, (
                position,
                int(employee_id),
                *text_fields,
                parse_date(hire_date),
            )


def test_flatten(spark, data_dir):
    assert bag(feeds.xml_flatten(spark, data_dir)) == bag(
        (file["doc_id"], position, field_index, *field)
        for file, position, record in read_all_records(data_dir)
        for field_index, field in enumerate(record.items())
    )


def test_records(spark, data_dir):
    assert bag(feeds.xml_records(spark, data_dir)) == bag(
        (
            file["doc_id"],
            position,
            *get_stripped_fields(record, "id action name email phone hired department"),
        )
        for file, position, record in read_all_records(data_dir)
    )


def test_merge(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "xml_files"):
        if (records := parse_records(file)) is not None:
            sources = enumerate(
                [{"action": "load", "feed": file["feed"]}, *records], -1
            )
            entries = [
                (k, (v, position))
                for position, source in sources
                for k, v in source.items()
            ]
            non_null_entries = [
                (name, entry) for name, entry in entries if entry[0] is not None
            ]
            expected += [
                (file["doc_id"], name, *first_entry)
                for name, first_entry in keep_first_per_key(non_null_entries).items()
            ]
    assert bag(feeds.xml_merge(spark, data_dir)) == bag(expected)


def test_load(spark, data_dir):
    expected = [(file["doc_id"], *row) for file, row in loaded(data_dir)]
    assert bag(feeds.xml_load(spark, data_dir)) == bag(expected)


def test_stream_load_deduplicates_by_content_hash(spark, data_dir):
    assert bag(streams.stream_xml_load(spark, data_dir)) == bag(
        {
            (hashlib.sha256(f["xml_text"].encode()).hexdigest(), *row)
            for f, row in loaded(data_dir)
        }
    )


def test_validate(spark, data_dir):
    files = read_rows(data_dir, "xml_files")
    expected = []
    for file in files:
        text, records = file["xml_text"], parse_records(file)
        status = "missing" if text is None else "malformed" if records is None else "ok"
        failures_per_record = [get_failed_checks(record) for record in records or []]
        checks = ("bad_id", "bad_name", "bad_date")
        failure_counts = [
            sum(check in failures for failures in failures_per_record)
            for check in checks
        ]
        same_content_ids = [
            other["doc_id"] for other in files if other["xml_text"] == text
        ]
        earlier_ids = [doc_id for doc_id in same_content_ids if doc_id < file["doc_id"]]
        duplicate_of = min(earlier_ids) if earlier_ids and text is not None else None
        expected.append(
            (
                file["doc_id"],
                status,
                len(failures_per_record),
                failures_per_record.count([]),
                *failure_counts,
                duplicate_of,
            )
        )
    assert bag(feeds.xml_validate(spark, data_dir)) == bag(expected)


def test_employee_upsert(spark, data_dir):
    sorted_records = sorted(loaded(data_dir), key=lambda pair: pair[0]["received_at"])
    latest_by_id = {
        employee_id: (name, department, hire_date)
        for _, (_, employee_id, name, _, department, hire_date) in sorted_records
    }
    existing_rows = [tuple(row.values()) for row in read_rows(data_dir, "employees")]
    expected = [(*row, "kept") for row in existing_rows if row[0] not in latest_by_id]
    for employee_id, (name, department, hire_date) in latest_by_id.items():
        matched_rows = [row for row in existing_rows if row[0] == employee_id]
        updated_rows = [
            (
                employee_id,
                name,
                department or r[2],
                hire_date or r[3],
                *r[4:],
                "updated",
            )
            for r in matched_rows
        ]
        expected += updated_rows or [
            (employee_id, name, department, hire_date, None, None, "inserted")
        ]
    assert bag(feeds.xml_employee_upsert(spark, data_dir)) == bag(expected)


def test_wide_table(spark, data_dir):
    lengths_by_field = {}
    for _, _, record in read_all_records(data_dir):
        for name, value in record.items():
            lengths_by_field.setdefault(name, []).append(len(value.strip()))
    assert bag(feeds.xml_wide_table(spark, data_dir)) == bag(
        (name, position, len(lengths), lengths.count(0), max(lengths))
        for position, (name, lengths) in enumerate(lengths_by_field.items())
    )


def test_folder_load_matches_landing_table_load(
    spark, warehouse, awkward_dir, tmp_path
):
    files = [
        file
        for file in read_rows(awkward_dir, "xml_files")
        if file["xml_text"] is not None
    ]
    for file in files:
        (tmp_path / f"{file['doc_id']}.xml").write_bytes(file["xml_text"].encode())
    with warehouse.transaction() as txn:
        load_feeds(txn, read_xml_folder(spark, str(tmp_path)))

    valid = [(file["doc_id"], *row) for file, row in loaded(awkward_dir)]
    malformed = [
        (file["doc_id"], None, "malformed")
        for file in files
        if parse_records(file) is None
    ]
    invalid = [
        (file["doc_id"], position, ",".join(get_failed_checks(record)))
        for file, position, record in read_all_records(awkward_dir)
        if get_failed_checks(record)
    ]
    assert bag(warehouse.read(RECORDS_TABLE)) == bag(valid)
    assert bag(warehouse.read(REJECTS_TABLE)) == bag(malformed + invalid)


def test_parse_xml_handles_malicious_and_non_utf8_documents(spark, tmp_path):
    # Synthetic attacks: an external entity (XXE) for a local file, and a billion laughs expansion.
    private_file = tmp_path / "private.txt"
    private_file.write_text("not for export")
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9))
    documents = {
        "external": f'<!DOCTYPE r [<!ENTITY e SYSTEM "{private_file.as_uri()}">]><r><p>&e;</p></r>',
        "expanding": f'<!DOCTYPE r [<!ENTITY e0 "x">{entities}]><r><p>&e9;</p></r>',
        "unknown encoding": '<?xml version="1.0" encoding="nope"?><r><p>x</p></r>',
        "latin": '<?xml version="1.0" encoding="ISO-8859-1"?><r><p>é</p></r>',
        "deep": "<r>" + "<p>" * 5_000 + "x" + "</p>" * 5_000 + "</r>",
    }
    rows = [(name, text.encode("latin-1")) for name, text in documents.items()]
    parsed_df = parse_xml(
        create_small_df(spark, rows, "name string, xml binary"), "xml", "p"
    )
    assert bag(xml_records(parsed_df, ["p"])) == bag(
        [("latin", 0, "é"), ("deep", 0, "x")]
    )


def test_document_exceeding_batch_size_keeps_all_records(spark):
    text = "<r>" + "".join(f'<p n="{n}" f{n % 5}=""/>' for n in range(25_000)) + "</r>"
    parsed_df = parse_xml(
        create_small_df(spark, [(1, text)], "id int, xml string"), "xml", "./p"
    )
    assert bag(xml_records(parsed_df, ["n"])) == bag(
        (1, n, str(n)) for n in range(25_000)
    )
    assert discover_columns(parsed_df, "id").count() == 6


def test_xml_encode_omits_falsy_values_by_default(spark):
    schema = "`a&b` string, n int, x double, flag boolean, blank string, absent string"
    df = create_small_df(spark, [("<\r>", 0, float("nan"), False, "", None)], schema)
    expected_xml = (
        '  <record>\n    <var var_name="a&amp;b">&lt;&#13;&gt;</var>\n  </record>'
    )
    assert xml_encode(df).first().record_xml == expected_xml
    assert xml_encode(df, keep_falsy=True).first().field_count == 5


def test_publish_export_replaces_previous_and_writes_well_formed_files(
    spark, warehouse
):
    publish_export(warehouse, "numbers", spark.range(100))
    mostly_empty_partitions_df = spark.range(0, 8, numPartitions=4).where("id > 5")
    folder = publish_export(warehouse, "numbers", mostly_empty_partitions_df)
    assert bag(read_export(warehouse.latest(), "numbers")) == bag([("6",), ("7",)])
    files = list(Path(folder.removeprefix("file:")).glob("*.xml"))
    assert len(files) == 2
    for file in files:
        assert file.read_text().startswith('<?xml version="1.0" encoding="UTF-8"?>')
        assert minidom.parse(str(file)).documentElement.tagName == "records"
    with pytest.raises(FileExistsError):
        xml_write(spark.range(1), folder)


def test_read_export_parses_in_bounded_chunks(spark, warehouse, monkeypatch):
    def spy_parse_xml(documents, xml_column, *args, **kwargs):
        chunk_sizes.extend(len(row[xml_column]) for row in documents.collect())
        return parse_xml(documents, xml_column, *args, **kwargs)

    chunk_sizes = []
    rows = [(text,) for text in ["</record>", None, " é🙂 ", "<records>", None]] * 400
    publish_export(
        warehouse, "notes", create_small_df(spark, rows, "note string").coalesce(1)
    )
    monkeypatch.setattr(xml_files, "parse_xml", spy_parse_xml)
    assert bag(read_export(warehouse.latest(), "notes")) == bag(rows)
    assert max(chunk_sizes) < 300


@pytest.mark.parametrize(
    ("whole", "broken"),
    [(b"</records>", b""), (b"</record>", b""), (b">2<", b">\xff<")],
)
def test_read_export_raises_on_corrupt_file(spark, warehouse, whole, broken):
    # The corruption is synthetic.
    folder = publish_export(warehouse, "numbers", spark.range(1, 4, numPartitions=1))
    (file,) = Path(folder.removeprefix("file:")).glob("*.xml")
    file.with_name("part-damaged.xml").write_bytes(
        file.read_bytes().replace(whole, broken, 1)
    )
    with pytest.raises(Exception, match="malformed export file .*part-damaged"):
        read_export(warehouse.latest(), "numbers").collect()


def test_wide_table_supports_arbitrary_field_count(spark, warehouse):
    attributes = " ".join(f'a{n}="{n}"' for n in range(10_001))
    rows = [(1, f"<staff><person {attributes}/><person/><person a10000=' '/></staff>")]
    with warehouse.transaction() as txn:
        write_wide_table(
            txn, create_small_df(spark, rows, "doc_id long, xml_text string"), "wide"
        )
    expected = [(f"a{n}", n, 1, 0, len(str(n))) for n in range(10_000)] + [
        ("a10000", 10_000, 2, 1, 5)
    ]
    assert bag(describe_wide_table(warehouse.latest(), "wide")) == bag(expected)
    assert warehouse.read("wide").count() == 3
    assert bag(warehouse.read("wide_20")) == bag([(1, 0, "10000"), (1, 2, "")])


def test_read_xml_folder_assigns_unique_ids_to_duplicate_file_names(spark, tmp_path):
    folder = tmp_path / "in box"
    contents = {
        "1.xml": "<a/>",
        "01.xml": "",
        "hr/1.xml": "<b/>",
        "i t/1.xml": "<c/>",
        "i t/é/2.xml": "",
    }
    for name, content in (contents | {"hr/notes.txt": ""}).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    xml_by_doc_id = {
        row.doc_id: row.xml_text.decode()
        for row in read_xml_folder(spark, str(folder)).collect()
    }
    assert xml_by_doc_id[1] == "<a/>" and sorted(xml_by_doc_id.values()) == sorted(
        contents.values()
    )


def test_replace_export_replaces_previous_at_fixed_path(spark, tmp_path):
    def read_exported_values(folder):
        return sorted(
            n
            for path in Path(folder).glob("*.xml")
            for n in re.findall(r">(\d)<", path.read_text())
        )

    folder = str(tmp_path / "export")
    assert replace_export(spark.range(1, 4), folder) is None
    backup_folder = replace_export(spark.range(8, 10), folder).removeprefix("file:")
    assert (read_exported_values(folder), read_exported_values(backup_folder)) == (
        ["8", "9"],
        ["1", "2", "3"],
    )
    with pytest.raises(FileExistsError):
        replace_export(spark.range(1), str(tmp_path))
