import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.functions import people, text
from rollcall.functions.json_values import parse_json_strings
from rollcall.operators.frames import create_small_df


def apply_column_function(spark, function, values):
    df = create_small_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            people.maiden_name,
            {"Bea (Cole) Ruiz": "Cole", "Fay Jo Kim": "Jo", "Ann  Lee": ""},
        ),
        (
            people.maiden_name,
            {"Ann Lee ": "Lee", "Ann Lee": None, "A B C D": None, None: None},
        ),
        (
            people.clean_email,
            {" a@x.test": " A@X.TEST", "straße@ﬁ": "STRASSE@FI", None: "NONE"},
        ),
        (
            people.clean_phone,
            {" (555) 555-0100 ": "(555) 5550100", "- 1\n": "1", None: "None"},
        ),
        (people.address, {" A@X ": " a@x", "NONE": None, None: None}),
        (people.phone_digits, {"(555) 01-٣ x2": "555012", "None": None}),
        (text.fold, {" ÉVA  ": " éva", "A\t": "a\t", "İ": "i\u0307", "ΟΔΟΣ": "οδος"}),
    ],
)
def test_cleaning_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_name_functions_treat_null_parts_as_empty(spark):
    names = [
        ("Lou", None, None),
        ("Bea", "Cole", "Ruiz"),
        ("Al", "", "Ng"),
        (None, None, "𝒜bc"),
    ]
    df = create_small_df(
        spark, names, "first string, maiden string, last string"
    ).select(
        people.full_name("first", "last"),
        people.lookup_name("first", "maiden", "last"),
        people.initials("first", "last", 2),
    )
    assert df.collect() == [
        ("Lou ", "Lou ", "L"),
        ("Bea Ruiz", "Bea Cole", "BRu"),
        ("Al Ng", "Al ", "ANg"),
        (" 𝒜bc", " 𝒜bc", "𝒜b"),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(text.WHITESPACE + "a\u200b\ufeffà😀"), min_size=20))
def test_strip_matches_python_strip(spark, values):
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]


def test_json_parsing_is_as_strict_as_python(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid_json = '{"a": "x\\u00e9\\n", "c": {"a": "inner"}, "b": "y"}'
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)] + [
        ' {"a": "1", "a": "2", "b": "3", "b": null}\n',
        '{"a": 1, "b": ["x"], "A": "other case"}',
        '{"a": {"k": 1, "k": 2}, "b": "kept"}',
        '{"a": 1e999, "b": ""}',
        '{"a": true, "b": "2020-01-01"}',
        '{"a": "x"} trailing',
        '{"a": "x"}]',
        '{"a": "x"}, {"a": "y"}',
        '{"a": "x"}{"a": "y"}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{a: "x"}',
        '{"a": "x",}',
        '{"a": "tab\there"}',
        '{"a": "x", "c": "\\q"}',
        '{"a": 01}',
        '{"a": [}]}',
        '{"b": "\t}',
        '{"a": "x", "a": {"b": {"b": [], "b": "y"}}}',
        '{"a": NaN}',
        "{}",
        "null",
        "7",
    ]

    def parse_with_python(payload):
        try:
            value = json.loads(payload, parse_constant=int)
        except ValueError:
            return None
        if isinstance(value, dict):
            return tuple(
                value[key] if isinstance(value.get(key), str) else None for key in "ab"
            )

    parsed = apply_column_function(
        spark, lambda column: parse_json_strings(column, ["a", "b"]), payloads
    )
    assert dict(zip(payloads, parsed)) == {
        payload: parse_with_python(payload) for payload in payloads
    }


def test_json_parsing_tolerates_lone_surrogates_and_deep_nesting(spark):
    payloads = ['{"a": "x\\ud800"}', "[" * 100_000, None]
    assert apply_column_function(
        spark, lambda column: parse_json_strings(column, ["a"]), payloads
    ) == [("x?",), None, None]
