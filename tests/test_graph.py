import random
from collections import defaultdict

import pyarrow.dataset
import pytest
from pyspark.sql.functions import spark_partition_id

from rollcall.operators import graph
from rollcall.operators.frames import create_small_df
from rollcall.operators.lookup import skewed_many_to_many_join
from rollcall.sources.files import OwnFolder
from tests.helpers import bag

EDGE_SCHEMA = "src int, dst int"


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def ring(start, size):
    return [(start + offset, start + (offset + 1) % size) for offset in range(size)]


def compute_shortest_distances(edges):
    successors, distances = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    for start in list(successors):
        frontier, depth = {start}, 0
        while frontier:
            depth += 1
            frontier = {
                n
                for node in frontier
                for n in successors[node]
                if (start, n) not in distances
            }
            distances |= {(start, node): depth for node in frontier}
    return distances


def collect_components(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


@pytest.mark.parametrize(
    "edges",
    [
        ring(0, 70),
        generate_random_edges(1, 60, 75),
        generate_random_edges(2, 300, 1200) + ring(299, 20),
    ],
)
def test_shortest_paths_match_breadth_first_search(spark, edges):
    paths_df = graph.shortest_paths(create_small_df(spark, edges, EDGE_SCHEMA))
    assert bag(paths_df) == bag(
        (*pair, distance)
        for pair, distance in compute_shortest_distances(edges).items()
    )


@pytest.mark.parametrize("hub_paths", [1_000, 3])
def test_cycle_detection_is_independent_of_hub_threshold(spark, hub_paths):
    edges = (
        generate_random_edges(3, 25, 45)
        + ring(100, 9)
        + [(200, 200), (200, 100), (100, 0)]
    )
    distances = compute_shortest_distances(edges)
    cycle_rows = graph.find_cycles(
        create_small_df(spark, edges, EDGE_SCHEMA), hub_paths
    ).collect()
    cycle_lengths = {
        src: distance for (src, dst), distance in distances.items() if src == dst
    }
    assert {row.node: row.shortest_loop for row in cycle_rows} == cycle_lengths
    assert collect_components((row.node, row.loop_id) for row in cycle_rows) == {
        frozenset(
            b for b in cycle_lengths if (a, b) in distances and (b, a) in distances
        )
        for a in cycle_lengths
    }


def test_connected_components_of_path_star_and_sparse_graphs(spark):
    path = [(node, node + 1) for node in range(1_000, 1_300)]
    star = [(node, 2_500) for node in range(2_000, 2_200)]
    edges = (
        path + star + [(a, b) for a, b in generate_random_edges(4, 200, 110) if a != b]
    )
    distances = compute_shortest_distances(edges + [(b, a) for a, b in edges])
    components_df = graph.connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA)
    )
    assert collect_components(components_df.collect()) == collect_components(distances)


def test_find_chain_ends_excludes_chains_leading_into_cycles(spark):
    chain = [(node, node + 1) for node in range(37)]
    edges = (
        chain + [(50, 30), (60, 61)] + ring(100, 3) + [(99, 100), (98, 99), (200, 200)]
    )
    expected = [(node, 37, 37 - node) for node in range(37)] + [
        (50, 37, 8),
        (60, 61, 1),
    ]
    assert bag(
        graph.find_chain_ends(create_small_df(spark, edges, EDGE_SCHEMA))
    ) == bag(expected)


def test_find_cycle_edges_prunes_chain_between_two_cycles(spark):
    cycle_edges = ring(0, 3) + ring(60, 2)
    edges = cycle_edges + [(node, node + 1) for node in range(2, 60)]
    assert bag(
        graph.find_cycle_edges(create_small_df(spark, edges, EDGE_SCHEMA)).drop(
            "loop_id"
        )
    ) == bag(cycle_edges)


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(2003).selectExpr("id DIV 2000 AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_counts_df = (
        skewed_many_to_many_join(left_df, right_df, "key")
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 2000**2 + 3**2 and max(sizes) < sum(sizes) / 4


def test_find_cycles_on_acyclic_chain_materializes_about_n_log_n_rows(
    spark, monkeypatch, scratch_folders
):
    monkeypatch.setattr(OwnFolder, "remove", lambda folder: None)
    assert graph.find_cycles(
        spark.range(256).selectExpr("id AS src", "id + 1 AS dst")
    ).isEmpty()
    rows_written = sum(
        pyarrow.dataset.dataset(folder).count_rows() for folder in scratch_folders
    )
    assert rows_written < 2 * 256 * 8
