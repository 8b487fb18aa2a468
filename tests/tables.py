"""Small input tables with key collisions, nulls and edge-case strings.

All people, secrets and keys here are synthetic test data, and the invalid XML and JSON are
intentionally malformed.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DATE = pa.date32()
TIMESTAMP = pa.timestamp("us", "UTC")


def texts(names, prefix=""):
    return {prefix + name: TEXT for name in names.split()}


MEMBER_COLUMNS = "email first_name display_name last_name phone"
STORED_CONTACT_COLUMNS = "email first_name maiden_name last_name phone"
TABLE_SCHEMAS = {
    "address_book": {
        "page_no": LONG,
        **texts("entry_type entry_name"),
        "members": pa.list_(pa.struct(texts(MEMBER_COLUMNS))),
        "sublists": pa.list_(TEXT),
    },
    "list_snapshots": {
        **texts("entry_name entry_type"),
        "snapshot_date": DATE,
        "received_at": TIMESTAMP,
        **texts(MEMBER_COLUMNS),
    },
    "roster": {
        "active": INT,
        **texts(STORED_CONTACT_COLUMNS),
        "employee_id": LONG,
        "notes": TEXT,
    },
    "team": {
        "member_id": LONG,
        **texts("team position full_name initials status phone email"),
    },
    "employees": {
        "employee_id": LONG,
        **texts("name department"),
        "hired_on": DATE,
        "weekly_hours": INT,
        "contractor": pa.bool_(),
    },
    "match_reviews": {
        "review_id": LONG,
        **texts(MEMBER_COLUMNS, "c_"),
        **texts(STORED_CONTACT_COLUMNS, "r_"),
        "same_person": INT,
    },
    "xml_files": {
        "doc_id": LONG,
        "feed": TEXT,
        "received_at": TIMESTAMP,
        "xml_text": TEXT,
    },
    "setting_store": {"store_id": LONG, **texts("setting_key setting_value")},
    "setting_changes": {
        "seq": LONG,
        "store_id": LONG,
        "changed_at": TIMESTAMP,
        **texts("op setting_key setting_value"),
        "is_secret": pa.bool_(),
    },
    "error_store": {"bucket": TEXT, "batch_id": LONG, "item_pos": LONG, "item": TEXT},
    "sealed_fields": {
        "value_id": LONG,
        "employee_id": LONG,
        "field_name": TEXT,
        "key_id": LONG,
        "sealed": pa.binary(),
        "prior_key_id": LONG,
        "prior_sealed": pa.binary(),
    },
    "key_ring": {"key_id": LONG, "key_bytes": pa.binary(), "issued_on": DATE},
}

FIRST_NAMES = [
    "Ann",
    "ANN",
    "ann ",
    " Ann",
    "Bo",
    "Éva",
    "E\u0301va",
    "İda",
    "𝒜l",
    "A B",
    "",
    None,
]
LAST_NAMES = [
    "Lee",
    "LEE  ",
    "Le",
    "Cole",
    "Ruiz",
    "Groß",
    "Ng\t",
    "Wu",
    "Ito",
    "😀",
    " ",
    "",
    None,
]
EDGE_CASE_EMAILS = ["ß@x", "none", "", None]
PHONES = [
    "555-0101",
    " 555-0101\r\n",
    "-\u00a0(555) 0102 x7\x1f",
    "None",
    "-",
    "",
    None,
]
NOTES = ["a & <b>\r\n", " ", "\u2003padded\u200b ", "bell\x07", "\x07", "0", "", None]
LIST_NAMES = (
    ["strategic"] * 3
    + ["CostAssurance"] * 3
    + ["Strategic", "a", "b", "c", "d", "", None]
)
TEAMS = ["CAT", "cat ", "Audit", "DART/CARP", " CAT", "Sales", "(none)", None]
PEOPLE_XML = [
    '<person id="1" action="hire"><name> Ann </name><hired>2020-02-29</hired></person>',
    "<person><id>002</id><name>Bo</name><unit code='U'><department/></unit></person>",
    '<person id="3" name="">text<name>Late</name></person>',
    '<person id="4"><name>A<!-- c -->l<![CDATA[<&>]]>&#233;</name>tail<Email>x</Email></person>',
    '<person id="5"><name>Eve</name><hired>2021-02-29</hired></person>',
    '<person id="5"><name>Eve</name><hired>2021-2-3</hired></person>',
    '<person id="6"><name>Old</name><hired>1500-01-01</hired><department> </department></person>',
    '<person id="6"><name>Zero</name><hired>0000-01-01</hired></person>',
    '<person id="٣"><name>\u00a0</name><hired/></person>',
    '<person id="1234567890123456789"><name>Long</name></person>',
    '<person id=" 77&#10;">\r\n <lead><person id="8"><name>Boss</name></person></lead></person>',
    '<person xmlns:s="urn:s" s:id="9" id="99" department="D" name="M"><s:name>N</s:name></person>',
    '<person xmlns="urn:s" id="10"><name>Hidden</name></person>',
    "<person/>",
    "<header><name>Not a person</name></header>",
]
MALFORMED_XML = [
    None,
    "",
    " \n",
    "transfer failed",
    "<staff><person id='1'>",
    "<a>&nope;</a>",
]
MALFORMED_JSON = [
    None,
    "",
    "line 7",
    "[]",
    "null",
    '"a"',
    '{"email": "a@x", ',
    '{"email": "a@x"} 1',
]
START_TIME = datetime(2024, 3, 4, tzinfo=UTC)


def generate_edge_case_tables(seed):
    """Return each input table as a list of tuples, using low-cardinality values to force collisions."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_email():
        address = f"p{rng.randrange(40)}@x.test"
        return choice(
            [
                address,
                address,
                address.upper(),
                f"{address} ",
                f" {address}",
                *EDGE_CASE_EMAILS,
            ]
        )

    def make_name():
        return (
            f"{choice(FIRST_NAMES) or ''} {choice(LAST_NAMES) or ''}"
            if rng.random() < 0.9
            else None
        )

    def make_member():
        display_name = choice(
            [
                make_name(),
                f"X ({choice(LAST_NAMES)}) Y",
                f"X {choice(LAST_NAMES)} Y",
                "X  Y",
            ]
        )
        return (
            make_email(),
            choice(FIRST_NAMES),
            display_name,
            choice(LAST_NAMES),
            choice(PHONES),
        )

    def make_stored_contact():
        address = make_email()
        names = (
            choice(FIRST_NAMES),
            choice([None, choice(LAST_NAMES)]),
            choice(LAST_NAMES),
        )
        return address, *names, choice(PHONES)

    def make_rows_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rows[: count // 5]

    def make_id():
        return choice([None, *range(9)])

    def make_entry_type():
        return choice(["EX"] * 8 + ["ex", "SMTP", None])

    def make_snapshot():
        day = START_TIME + timedelta(days=choice([0, 1, 7, 15]))
        delay = timedelta(
            hours=choice([-1, 0, 5, 24, 48, 100]), microseconds=choice([-1, 0])
        )
        return (
            choice(LIST_NAMES),
            make_entry_type(),
            day.date(),
            day + delay,
            *choice(member_pool),
        )

    def make_page(page_no):
        members = make_rows_with_duplicates(
            lambda: choice([make_member(), make_member(), choice(member_pool), None]),
            rng.randrange(9),
        )
        sublists = choice(
            [None, [], [choice(LIST_NAMES)], [choice(LIST_NAMES), "unknown"]]
        )
        entry = make_entry_type(), choice(LIST_NAMES)
        return page_no, *entry, choice([members] * 5 + [None, [(None,) * 5]]), sublists

    def make_team_row():
        status = choice(["Active", "Active", "ACTIVE ", "InActive", None])
        initials = choice(["AL", "al ", "BC", "ALe", "A", "", None])
        return (
            choice(TEAMS),
            choice(["Lead", None]),
            make_name(),
            initials,
            status,
            choice(PHONES),
            make_email(),
        )

    def make_employee():
        details = (
            choice([date(2020, 1, 2), None]),
            choice([0, 40, None]),
            choice([True, False, None]),
        )
        return make_id(), make_name(), choice(NOTES), *details

    def make_setting_change(seq):
        op = choice(["put"] * 12 + ["delete"] * 3 + ["clear", "PUT", None])
        changed_at = choice([None, START_TIME + timedelta(hours=rng.randrange(99))])
        key = choice(["a", "A", "a ", "b", "", None])
        store_id = choice([1, 1, 1, 2, 3, 4, 9])
        return (
            seq,
            store_id,
            changed_at,
            op,
            key,
            choice(NOTES),
            choice([True, False, None]),
        )

    def make_xml_document():
        return f"<staff>{''.join(rng.choices(PEOPLE_XML, k=choice(range(6))))}</staff>"

    def make_error_item():
        values = [choice([value, value, value, 7, ["x"]]) for value in make_member()]
        return choice(
            [json.dumps(dict(zip(MEMBER_COLUMNS.split(), values)))] * 3
            + [choice(MALFORMED_JSON)]
        )

    member_pool = [make_member() for _ in range(40)] + [(None,) * 5]
    documents = make_rows_with_duplicates(make_xml_document, 30)
    changes = [make_setting_change(seq) for seq in rng.sample(range(-20, 10**6), 120)]
    buckets = ["contacts"] * 5 + ["Contacts", "default", "a/b c", ""]
    return {
        "address_book": [
            make_page(page_no) for page_no in rng.sample(range(-9, 999), 60)
        ],
        "list_snapshots": make_rows_with_duplicates(make_snapshot, 500),
        "roster": make_rows_with_duplicates(
            lambda: (
                choice([1, 1, 0, 0, 2, None]),
                *make_stored_contact(),
                make_id(),
                choice(NOTES),
            ),
            50,
        ),
        "team": [
            (3 * n, *row)
            for n, row in enumerate(make_rows_with_duplicates(make_team_row, 40))
        ],
        "employees": make_rows_with_duplicates(make_employee, 40),
        "match_reviews": [
            (n, *make_member(), *make_stored_contact(), choice([0, 1, 2, None]))
            for n in range(60)
        ],
        "xml_files": [
            (
                doc_id,
                choice(["hr", "", None]),
                START_TIME + timedelta(days=choice(range(5))),
                text,
            )
            for doc_id, text in enumerate(documents + MALFORMED_XML * 2)
        ],
        "setting_store": [
            (n, key, choice(NOTES)) for n in range(6) for key in ("a", "c", "")
        ],
        "setting_changes": changes + changes[:20],
        "error_store": [
            (choice(buckets), n // 5, n % 5, make_error_item()) for n in range(100)
        ],
        "sealed_fields": [
            (n, make_id(), "email", make_id(), b"x" * n, None, None) for n in range(40)
        ],
        "key_ring": [
            (key_id, bytes([key_id]) * 32, date(2024, 1, key_id))
            for key_id in (2, 3, 1)
        ],
    }


def write_tables(data_dir, tables):
    """Write each table's rows to a Parquet file and return the directory path as a string."""
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)
