"""Plan comparisons from LSH buckets without enumerating pairs or capping bucket size.

Each bucket has a *leader*, and the union of a leader's buckets is its *star*. Any two nodes that
share a bucket also share a star, but a group of duplicates is compared once per star rather than
once per hash table. Comparing members with their leader assigns most of a star to one ``cluster``,
whose internal pairs need no comparison. The remaining pairs are split into *tiles* of bounded size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.tables import stage
from rollcall.operators.lookup import lookup

_ELEMENTS_PER_MATMUL = 4096


def select_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Map ``(node, buckets)`` to ``(node, leaders)`` for nodes sharing a bucket, best leader first.

    A bucket's leader is the member whose shared buckets have the largest total size. Among
    near-duplicates, that is the node closest to the others.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    colliding_nodes = lookup(members, shared_buckets, ["bucket"], "inner").groupBy(
        "node"
    )
    colliding_nodes = stage(
        colliding_nodes.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
        )
    )
    members = colliding_nodes.select(
        "node", "company", explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("leader")
    )
    ranked_leaders = sort_array(collect_set("leader"), asc=False)["node"]
    return (
        lookup(members, leaders, ["bucket"])
        .groupBy("node")
        .agg(ranked_leaders.alias("leaders"))
    )


def filter_multi_cluster_stars(members: DataFrame) -> DataFrame:
    """Keep the ``(leader, cluster, cost, ...)`` rows whose star contains more than one cluster.

    Adds the star's highest-cost cluster as ``core``, its ``core_cost`` and the total ``star_cost``.
    """
    cluster_costs = members.groupBy("leader", "cluster").agg(
        F.sum("cost").alias("cost")
    )
    stars = cluster_costs.groupBy("leader").agg(
        max_by("cluster", struct("cost", "cluster")).alias("core"),
        F.max("cost").alias("core_cost"),
        F.sum("cost").alias("star_cost"),
    )
    return lookup(
        members, stage(stars.where("core_cost < star_cost")), ["leader"], "inner"
    )


def tiles(members: DataFrame, block_cost: int) -> GroupedData:
    """Group ``(leader, node, cluster, cost, ...)`` rows into tiles to unpack with ``split_tile``.

    Two members of a star in different clusters are compared in exactly one tile. Each block costs
    about ``block_cost``, and blocks of the core cluster are never paired with each other.
    """
    num_non_core_blocks = ceil((col("star_cost") - col("core_cost")) / block_cost)
    num_core_blocks = ceil(col("core_cost") / block_cost)
    in_core = col("cluster") == col("core")
    node_hash = xxhash64("node")
    block = when(
        in_core, num_non_core_blocks + pmod(node_hash, num_core_blocks)
    ).otherwise(pmod(node_hash, num_non_core_blocks))
    partner_blocks = sequence(
        lit(0),
        when(in_core, num_non_core_blocks).otherwise(
            num_non_core_blocks + num_core_blocks
        )
        - 1,
    )
    return (
        filter_multi_cluster_stars(members)
        .select(
            *members.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner")
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .groupBy("leader", "left", "right")
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a tile's left and right blocks, which are identical for a self-comparison."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    )
    return left, right


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements and their parent list indices."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), sizes)


def compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray, vocabulary: np.ndarray
) -> np.ndarray:
    """Count the ``vocabulary`` elements shared by each pair of a left and a right set."""
    counts = np.zeros((len(left), len(right)))
    incidence_indices = [
        _build_incidence_indices(sets, vocabulary) for sets in (left, right)
    ]
    for start in range(0, len(vocabulary), _ELEMENTS_PER_MATMUL):
        width = min(_ELEMENTS_PER_MATMUL, len(vocabulary) - start)
        matrices = [np.zeros((height, width), np.float32) for height in counts.shape]
        for matrix, (rows, columns) in zip(matrices, incidence_indices):
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            matrix[rows[chunk], columns[chunk] - start] = 1
        counts += matrices[0] @ matrices[1].T
    return counts


def _build_incidence_indices(
    sets: pa.ChunkedArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's set index and vocabulary index (-1 if absent), sorted by the latter."""
    elements, rows = flatten(sets)
    columns = pc.index_in(elements, pa.array(vocabulary)).fill_null(-1).to_numpy()
    order = np.argsort(columns)
    return rows[order], columns[order]
