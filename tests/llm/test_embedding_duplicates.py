from math import acos, inf, nan, pi

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.llm import queries, queries_sql
from rollcall.llm.embedding_duplicates import Hyperplanes, find_embedding_duplicates
from tests.helpers import assert_matches_sql, bag
from tests.llm.graphs import compute_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def rows():
    """Unrelated vectors, a chain, and identical, tight, loose and borderline clusters; two labels."""
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=(150, 32)),
        rng.normal(size=32) + rng.normal(0, 0.2, (25, 32)).cumsum(0),
    ]
    groups += [
        rng.normal(size=32) + rng.normal(0, noise, (60, 32))
        for noise in (0, 0.03, 0.14, 0.27)
    ]
    return [
        (n, vector.tolist(), n % 3 // 2)
        for n, vector in enumerate(rng.permutation(np.vstack(groups)))
    ]


def test_link_counts_and_components_match_brute_force(spark, rows):
    unit_vectors = np.array([row[1] for row in rows])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    labels = [row[2] for row in rows]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    components = compute_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, SCHEMA), miss=1e-7, block_vectors=12
    )
    assert bag(result_df) == bag(
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    )


def test_query_matches_reference_sql(spark, rows, tmp_path):
    table = pa.table(list(zip(*rows)), names=["vec_id", "embedding", "label"])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.similar_embeddings(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, queries_sql.SIMILAR_EMBEDDINGS)


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair < 700 else -1e-9)
        second = cosine * first + (1 - cosine**2) ** 0.5 * orthogonal
        rows += [(2 * pair, first.tolist(), 0), (2 * pair + 1, second.tolist(), 0)]
    result_df = find_embedding_duplicates(spark.createDataFrame(rows, SCHEMA))
    matched_rows = result_df.where("n_links > 0").collect()
    assert len(matched_rows) >= 0.99 * 1400 and max(matched_rows)["vec_id"] < 1400


@pytest.mark.parametrize("vectors", [1, 10**4, 10**10])
def test_false_negative_rate_is_bounded_at_any_table_size(vectors):
    planes = Hyperplanes.sized_for(vectors, 0.93, 0.001, seed=0)
    assert (1 - (1 - acos(0.93) / pi) ** planes.bits) ** planes.tables <= 0.001


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [5.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS digest", "3 AS kept"
    )
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert bag(find_embedding_duplicates(df)) == bag(
        expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
