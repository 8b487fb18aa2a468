"""Connected components of a similarity graph, computed by per-partition graph contraction.

Each task reduces its edges to one root per node. Nodes that appear in several partitions connect
their roots in a much smaller graph, which is then contracted in the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from rollcall.llm.hashing import mix64
from rollcall.llm.tables import stage
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each node in an integer ``(src, dst)`` edge list.

    A component's id is one of its node ids. ``edges`` is read twice, so pass a staged table.
    """
    with Scope() as scope:
        layers: list[DataFrame] = []
        while (num_partitions := -(-edges.count() // links_per_task)) > 1:
            seed = len(layers)
            roots = _find_partition_roots(edges.repartition(num_partitions), seed)
            min_hash_root = min_by("component", xxhash64(lit(seed), "component"))
            layers.append(
                stage(roots.groupBy("node").agg(min_hash_root.alias("parent")))
            )
            conflicting_roots = lookup(roots, layers[-1], ["node"]).where(
                "component != parent"
            )
            edges = stage(
                conflicting_roots.selectExpr(
                    "component AS src", "parent AS dst"
                ).distinct()
            )
        labels = _find_partition_roots(edges.coalesce(1), len(layers))
        for layer in reversed(layers):
            labels = stage(with_component(layer, labels, "parent").drop("parent"))
        return scope.keep(labels)


def with_component(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labelled = lookup(df, labels, {"node": node_col})
    return labelled.withColumn("component", coalesce("component", node_col))


def find_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots. A root has its component's lowest seeded hash."""
    endpoints = np.concatenate([src, dst])
    hashes = mix64(mix64(endpoints.astype(np.uint64)) + np.uint64(seed))
    _, first_indices, codes = np.unique(hashes, return_index=True, return_inverse=True)
    left, right = np.split(codes, 2)
    parent = np.arange(len(first_indices))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return endpoints[first_indices], endpoints[first_indices[parent]]


def _find_partition_roots(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            src, dst = (
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
            yield pa.record_batch(
                list(find_roots(src, dst, seed)), ["node", "component"]
            )

    endpoints = edges.select(col("src").cast("long"), col("dst").cast("long"))
    return stage(endpoints.mapInArrow(contract_partition, "node long, component long"))
