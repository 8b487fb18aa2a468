import random
import zlib
from collections import Counter, defaultdict

import pytest

from rollcall.llm import queries
from rollcall.llm.label_propagation import propagate_labels
from rollcall.llm.sharding import shard_documents
from tests.helpers import bag
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
    records,
)

ROWS = [(n, make_near_duplicate(prose(n // 3, 150), n, 1)) for n in range(900)]
ROWS += [(1000 + n, prose(f"copied {n % 50}")) for n in range(300)]
ROWS += [(2000 + n, prose("a third of all")) for n in range(800)]
ROWS += [(3000 + n, prose("half a shard")) for n in range(150)]
ROWS += make_edge_case_rows()


@pytest.fixture(scope="module")
def placed(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sharding")
    documents(spark, ROWS, clashing=True).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return records(queries.linked_shards(spark, str(data_dir)))


def test_rows_have_expected_size_and_checksum(placed):
    encoded = [(row[0], (row[1] or "").encode()) for row in ROWS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert bag(list(row.values())[:4] for row in placed) == bag(expected)


def test_shards_are_balanced_with_contiguous_slots(placed):
    mean_shard_size = sum(row["size"] for row in placed) / 8
    for shard in range(8):
        shard_rows = [row for row in placed if row["shard"] == shard]
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            mean_shard_size, rel=0.02
        )
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_exact_duplicates_are_split_only_when_exceeding_shard_capacity(placed):
    shards_by_checksum = defaultdict(set)
    for row in placed:
        shards_by_checksum[row["text_crc32"]].add(row["shard"])
    split_counts = {
        checksum: len(shards)
        for checksum, shards in shards_by_checksum.items()
        if len(shards) > 1
    }
    assert split_counts == {zlib.crc32(prose("a third of all").encode()): 3}


def test_most_near_duplicates_are_colocated(placed):
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in placed}
    colocated = [
        shard_by_doc_id[n] == shard_by_doc_id[n + 1] == shard_by_doc_id[n + 2]
        for n in range(0, 900, 3)
    ]
    assert sum(colocated) > 0.6 * len(colocated)


def test_long_documents_sharing_a_passage_are_colocated(spark):
    rows = [
        (n, f"{prose(n, 1500)}\n{prose(f'passage {n // 2}', 30)}") for n in range(600)
    ]
    shard_by_doc_id = dict(
        shard_documents(documents(spark, rows), 4).select("doc_id", "shard").collect()
    )
    colocated = [shard_by_doc_id[n] == shard_by_doc_id[n + 1] for n in range(0, 600, 2)]
    assert sum(colocated) > 0.8 * len(colocated)


def test_sharding_is_independent_of_input_partitioning(spark, placed):
    resharded_df = shard_documents(
        documents(spark, ROWS[::-1]).repartition(3), shards=8
    )
    assert bag(resharded_df) == bag(
        [row[name] for name in resharded_df.columns] for row in placed
    )


def test_label_propagation_respects_capacity_and_fixed_nodes_on_skewed_graph(spark):
    rng = random.Random(0)
    nodes = [(n, 10, n % 4, n % 50 == 1) for n in range(2000)]
    edges = [(n, 0, 1) for n in range(1, 1000)]
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000), 2) for _ in range(700)
    ]
    assignments_df = propagate_labels(
        spark.createDataFrame(nodes, "node long, size long, shard int, fixed boolean"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
        shards=4,
        slack=0.05,
    )
    shard_by_node = dict(assignments_df.select("node", "shard").collect())
    assert all(
        475 <= count <= 525 for count in Counter(shard_by_node.values()).values()
    )
    assert all(
        shard_by_node[node] == initial_shard
        for node, _, initial_shard, fixed in nodes
        if fixed
    )
    initial_edge_cut = sum(weight for src, dst, weight in edges if src % 4 != dst % 4)
    assert (
        sum(
            weight
            for src, dst, weight in edges
            if shard_by_node[src] != shard_by_node[dst]
        )
        < 0.7 * initial_edge_cut
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_fewer_documents_than_shards(spark, rows):
    sharded_df = shard_documents(documents(spark, rows), shards=8, passes=1)
    assert [(row["size"], row["slot"]) for row in records(sharded_df)] == [
        (1, 0)
    ] * len(rows)
