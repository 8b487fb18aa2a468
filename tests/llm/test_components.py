import random

from rollcall.llm.components import find_connected_components
from tests.llm.graphs import compute_connected_components


def test_finds_components_when_graph_exceeds_per_task_limit(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(1, 300)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    result = find_connected_components(edges_df, links_per_task=250).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(result) == len(nodes)
    assert compute_connected_components(nodes, result) == compute_connected_components(
        nodes, edges
    )
    assert len({component for _, component in result}) == len(
        set(compute_connected_components(nodes, edges).values())
    )
