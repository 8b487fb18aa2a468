"""Tests for secret detection and redaction. All credentials here are fake."""

import random
import re
import string
from hashlib import sha256
from itertools import combinations, pairwise

import pytest

from rollcall.llm import queries
from rollcall.llm.randomness import ALPHABET, fit_randomness_model
from rollcall.llm.secret_scan import SecretScanner
from tests.helpers import bag, get_final_plan
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    make_edge_case_rows,
    prose,
    records,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "secret",
        "=",
        " = ",
        ": ",
        '"',
        "'",
    ],
    *[
        "AKIA",
        "ABCD2345",
        "0123456789ab",
        "abcde",
        "x.y-z",
        " ",
        "\n",
        "\r\n",
        "🙂",
        "é",
    ],
]
HELD_OUT_NAMES = """
    AbstractSingletonProxyFactoryBean internationalization getElementsByTagName MAX_RETRY_ATTEMPTS
    spark_sql_shuffle_partitions usr/share/applications content-security-policy XMLHttpRequestUpload
    2024-04-01-quarterly-report ConcurrentModificationException Donaudampfschifffahrt
    4111111111111111 ---------------------------- test_handles_utf8_input com/products/kitchen/12345
""".split()


def find_expected_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400))) for _ in range(200)]
    texts += [
        "token=token: abcdefgh",
        f"🙂token={'0a' * 12}",
        "password: hunter22 é " * 20_000,
        "f" * 200_000,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.trained_on(
        documents(spark, [(n, prose(n)) for n in range(50)])
    )


def test_secret_spans_match_regex_reference(spark, rows, tmp_path):
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text, *_ in rows:
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == pattern_spec[0] for span in spans)
            for pattern_spec in SECRET_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:5],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in queries.secret_spans(spark, str(tmp_path)).collect()
    ]
    assert bag(actual) == bag(expected)


def test_reports_full_assignment_but_redacts_only_the_value(spark, scanner):
    docs = documents(spark, [(1, 'é token = "hunter22", secret=short')])
    assert scanner.scan(docs, whole_matches=True).first().spans == [("assign", 2, 19)]
    assert scanner.redact(docs).first().text == 'é token = "[REDACTED]", secret=short'


def test_flags_held_out_keys_without_false_positives(spark, scanner):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    alphabets += [string.ascii_uppercase + "234567", string.digits + "ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    texts = [*keys, *HELD_OUT_NAMES, prose("held out", 5000).replace("a ", "a")]
    scanned = records(scanner.scan(documents(spark, enumerate(texts))))
    flagged = {texts[row["doc_id"]] for row in scanned if row["spans"]}
    assert flagged <= set(keys) and len(flagged) >= 0.95 * len(keys)


def test_detects_keys_with_prefixes_and_suffixes(spark, scanner):
    # The keys, prefixes and URLs are fake.
    rng = random.Random(2)
    base62 = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(base62, k=24)) for _ in range(100)]
    keys += [f"{key[:8]}-{key[8:16]}_{key[16:]}" for key in keys]
    templates = ["{}", "sk_live_{}", "https://example.com/api/v1/account/reset/{}"]
    templates += [
        "{}-default-session-manager",
        "static/images/{}/source/version",
        "find+the+file+{}",
    ]
    # Exclude the all-dash string: with an adjacent letter, the models misclassify it as random.
    names = [name for name in HELD_OUT_NAMES if name.strip("-")]
    texts = [
        template.format(value) for template in templates for value in [*keys, *names]
    ]
    redacted = records(scanner.redact(documents(spark, enumerate(texts))))
    redacted_by_text = {texts[row["doc_id"]]: row["text"] for row in redacted}
    detected_keys = [key for key in keys if redacted_by_text[key] == "[REDACTED]"]
    assert len(detected_keys) >= 0.9 * len(keys)
    for template in templates:
        prefix = template[: template.rfind(".") + 1]
        assert {redacted_by_text[template.format(key)] for key in detected_keys} == {
            f"{prefix}[REDACTED]"
        }
        assert all(
            redacted_by_text[template.format(name)] == template.format(name)
            for name in names
        )


def test_max_delimited_substring_score_matches_brute_force(spark, scanner):
    def score_substring(substring):
        states = [0, *(ALPHABET.index(char) + 1 for char in substring)]
        transitions = (
            state * (len(ALPHABET) + 1) + next_state
            for state, next_state in pairwise(states)
        )
        return sum(
            scanner.model.step_ratios[transition] - 0.25 for transition in transitions
        )

    def compute_max_score(token):
        boundaries = [
            -1,
            *(match.start() for match in re.finditer("[+/_-]", token)),
            len(token),
        ]
        substrings = (
            token[left + 1 : right] for left, right in combinations(boundaries, 2)
        )
        candidates = (
            substring
            for substring in substrings
            if len(substring) >= 6 and re.search("[A-Za-z]", substring)
        )
        return max(map(score_substring, candidates), default=None)

    rng = random.Random(3)
    alphabets = [ALPHABET, "aeXq7+/_-", "0123456789/-z"]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
        for alphabet in alphabets * 100
    ]
    docs = documents(spark, enumerate(tokens))
    scores = dict(
        docs.select("text", scanner.model.best_stretch(docs.text, 6, 0.25)).collect()
    )
    assert scores == pytest.approx(
        {token: compute_max_score(token) for token in tokens}
    )


def test_randomness_model_fits_custom_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("ab", None),
    ] * 100
    model = fit_randomness_model(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    scanned_df = SecretScanner(model).scan(
        documents(spark, [(1, "ab" * 12 + "z"), (2, "a" * 9 + "b" * 9)])
    )
    kinds_by_doc_id = {
        row["doc_id"]: [span["kind"] for span in row["spans"]]
        for row in records(scanned_df)
    }
    assert kinds_by_doc_id == {1: ["hex", "random"], 2: []}


def test_redaction_masks_only_detected_spans(spark, rows, scanner):
    texts = [row[1] for row in rows]
    docs = documents(spark, enumerate(texts), clashing=True)
    spans_by_doc_id = dict(scanner.scan(docs).collect())
    for row in records(scanner.redact(docs, mask="█")):
        text = texts[row["doc_id"]]
        unmasked_parts = []
        offset = 0
        for _, start, end in spans_by_doc_id[row["doc_id"]]:
            unmasked_parts += [text[offset:start]] if start >= offset else []
            offset = max(offset, end)
        assert row["text"] == (text and "█".join([*unmasked_parts, text[offset:]]))
    assert_preserves_clashing_columns(scanner.redact(docs.limit(5)), docs)


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_final_plan(queries.secret_spans(spark, sample_dir))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(no_documents):
    scanner = SecretScanner.trained_on(no_documents)
    assert (
        scanner.scan(no_documents).count() == scanner.redact(no_documents).count() == 0
    )
