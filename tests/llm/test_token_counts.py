import numpy as np
import pytest

from rollcall.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose

ROWS = [(n, prose(n, 1 + n % 40)) for n in range(200)] + make_edge_case_rows()


@pytest.fixture(scope="module")
def lengths(tokenizer):
    return np.array(
        [len(tokenizer.encoding.encode_ordinary(row[1] or "")) for row in ROWS]
    )


@pytest.fixture(scope="module")
def histogram(spark, tokenizer):
    return compute_length_histogram(documents(spark, ROWS, clashing=True), tokenizer)


def test_histogram_matches_numpy_reference(histogram, lengths):
    assert sorted(histogram.collect()) == [
        (
            length,
            (lengths == length).sum(),
            (lengths > length).sum(),
            lengths[lengths > length].sum(),
            (lengths <= length).mean(),
            np.minimum(lengths, length).sum(),
            len(lengths),
            lengths.sum(),
        )
        for length in np.unique(lengths)
    ]


def test_quantiles_are_exact(histogram, lengths):
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert dict(compute_length_quantiles(histogram, probabilities).collect()) == dict(
        zip(probabilities, expected)
    )


def test_truncated_totals_support_arbitrary_limits(histogram, lengths):
    limits = [*range(150), 2048, 10**9]
    expected = [(n, np.minimum(lengths, n).sum(), (lengths > n).sum()) for n in limits]
    assert sorted(compute_truncated_totals(histogram, limits).collect()) == expected


def test_limit_below_min_length_truncates_all_documents(spark, tokenizer):
    histogram = compute_length_histogram(
        documents(spark, [(1, prose(1)), (2, prose(2))]), tokenizer
    )
    assert compute_truncated_totals(histogram, [3]).collect() == [(3, 6, 2)]


def test_empty_input_returns_no_rows(no_documents, tokenizer):
    assert compute_length_histogram(no_documents, tokenizer).count() == 0
