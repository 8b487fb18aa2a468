from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import near_duplicates
from rollcall.llm.bag_minhash import build_shingle_bags, compute_signatures
from rollcall.llm.buckets import tiles
from rollcall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.helpers import bag
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.llm.graphs import compute_connected_components


def shingles(text, width=5):
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def multiset_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def sign(texts, width, size):
    return compute_signatures(build_shingle_bags(pa.array(texts), width), size)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a b c d", "c d e f"),
        ("a " * 3, "a " * 7),
        ("a " * 100 + "b " * 5 + "c", "a " * 33 + "b " * 70 + "d"),
        (prose(1, 3000), make_near_duplicate(prose(1, 3000), 0, 500)),
    ],
    ids=["sets", "one weight", "mixed weights", "prose"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    left_signature, right_signature = sign([left, right], width=1, size=20_000)
    expected = multiset_jaccard(shingles(left, 1), shingles(right, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", "a b " * 900, *(prose(n, 40 * n) for n in range(40))]
    unbatched_signatures = np.vstack([sign([text], 5, 125) for text in texts])
    assert (sign(texts, 5, 125) == unbatched_signatures).all()


@pytest.mark.parametrize("block_shingles", [500_000, 3_000])
def test_duplicate_groups_match_brute_force(spark, block_shingles):
    texts = [prose(n) for n in range(15)]
    texts += [make_near_duplicate(prose("family", 200), n, n % 7) for n in range(40)]
    texts += [
        make_near_duplicate(prose("no original", 200), n, 2 + n % 2) for n in range(25)
    ]
    texts += [f"{prose('template', 150)} {prose(n, 8 + n)}" for n in range(30)]
    texts += [
        " ".join([prose("refrain", 30)] * repeats) for repeats in (1, 2, 9, 10, 20)
    ]
    texts.append(prose("chain", 200))
    for step in range(15):
        texts.append(make_near_duplicate(texts[-1], step, 3))
    shingle_bags = [shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if multiset_jaccard(shingle_bags[a], shingle_bags[b]) >= 0.8
    ]
    components = compute_connected_components(range(len(texts)), edges)
    group_sizes = Counter(components.values())
    result_df = find_duplicate_groups(
        documents(spark, enumerate(texts)),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert bag(result_df) == bag(
        (n, root, group_sizes[root], n == root) for n, root in components.items()
    )


def test_templates_and_near_copies_skip_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "tiles",
        lambda df, cost: compared_row_counts.append(df.count()) or tiles(df, cost),
    )
    texts = [f"{prose('template', 170)} {prose(n, 30)}" for n in range(1500)]
    texts += [make_near_duplicate(prose("family", 200), n, 1) for n in range(1500)]
    result_df = find_duplicate_groups(documents(spark, enumerate(texts)))
    assert bag(result_df.select("class_size")) == {(1,): 1500, (1500,): 1500}
    assert compared_row_counts == [0]


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, "ONE"),
        (4, prose("unnamed")),
    ]
    assert bag(find_duplicate_groups(documents(spark, rows, clashing=True))) == bag(
        [
            *[(n, n, 1, True) for n in (900, None, 903, 904, 905)],
            *[(n, n, 2, True) for n in (901, 903, 1, -(2**63), 4)],
            *[
                (n, root, 2, False)
                for n, root in [
                    (902, 901),
                    (903, 903),
                    (2, 1),
                    (3, -(2**63)),
                    (None, 4),
                ]
            ],
        ]
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), (7, make_near_duplicate(prose("same id"), 0, 1))],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert bag(deduplicated_df.select("doc_id")) == bag(
        (n,) for n in (7, 900, 901, None, None, 903, 904, 905, -(2**63))
    )
    assert_preserves_clashing_columns(deduplicated_df, docs_df)


def test_empty_input_returns_no_rows(no_documents):
    assert find_duplicate_groups(no_documents).count() == 0
