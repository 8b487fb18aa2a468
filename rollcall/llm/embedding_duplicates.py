"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002) and exact cosines.

1. Identical vectors are deduplicated into one node. Each hash table buckets nodes by the signs of
   their projections, and nodes that share a bucket form stars. This step shuffles only ids.
2. Nodes within half the threshold angle of one leader form a cluster. By the triangle inequality
   they are all linked, so edges in a dense group are counted without enumerating its pairs.
3. Cross-cluster pairs are compared in tiles. Each tile returns edge counts and a spanning forest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import acos, ceil, cos, log, log1p, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.batches import to_list_array
from rollcall.llm.buckets import (
    select_bucket_leaders,
    flatten,
    compute_intersection_sizes,
    split_tile,
    tiles,
)
from rollcall.llm.components import (
    find_connected_components,
    find_roots,
    with_component,
)
from rollcall.llm.hashing import GOLDEN_GAMMA, mix64
from rollcall.llm.tables import stage, stage_with_row_ids
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope

# Use 2 ** _SPARE_BITS buckets per vector of the largest label, so unrelated vectors rarely collide.
_SPARE_BITS = 9
_PROJECTIONS_PER_CHUNK = 1 << 21
_ROUNDING_TOLERANCE = 1e-9
_TILE_RESULT_SCHEMA = "node long, links long, src long, dst long"


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with ``tables`` hash tables of ``bits`` sign bits each."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss: float, seed: int
    ) -> "Hyperplanes":
        """Scale bits with ``num_vectors`` and add tables to keep the false negative rate fixed."""
        bits = num_vectors.bit_length() + _SPARE_BITS
        collision_prob = (1 - acos(threshold) / pi) ** bits
        return cls(
            ceil(log(miss) / log1p(-collision_prob)) if collision_prob < 1 else 1,
            bits,
            seed,
        )

    def buckets(self, vector: Column, namespace: Column) -> Column:
        """Return one bucket key per table. Each integer ``namespace`` has its own buckets."""
        chunk_size = max(_PROJECTIONS_PER_CHUNK // (self.tables * self.bits), 1)

        @arrow_udf("array<long>")
        def hash_signs(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            get_normals = lru_cache(maxsize=4)(self._normals)
            for vectors, namespaces in batches:
                for start in range(0, len(vectors), chunk_size):
                    yield self._keys(
                        vectors.slice(start, chunk_size),
                        namespaces.slice(start, chunk_size),
                        get_normals,
                    )

        return hash_signs(vector, namespace)

    def _normals(self, dimension: int) -> np.ndarray:
        return np.random.RandomState(self.seed).randn(
            dimension, self.tables * self.bits
        )

    def _keys(
        self, vectors: pa.Array, namespaces: pa.Array, get_normals: Callable
    ) -> pa.Array:
        codes = np.empty((len(vectors), self.tables), np.uint64)
        for rows in _group_by_dimension(vectors):
            unit_vectors = _l2_normalise(vectors.take(rows))
            signs = (unit_vectors @ get_normals(unit_vectors.shape[1]) > 0).reshape(
                -1, self.tables, self.bits
            )
            codes[rows] = signs @ (1 << np.arange(self.bits))
        table_salts = np.arange(self.tables, dtype=np.uint64) * GOLDEN_GAMMA
        keys = (
            mix64(namespaces.to_numpy().view(np.uint64)[:, None] + table_salts) ^ codes
        )
        return to_list_array(
            keys.ravel().view(np.int64), np.arange(len(vectors) + 1) * self.tables
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss: float = 0.001,
    seed: int = 0,
    block_vectors: int = 1000,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label are linked if their double-precision cosine similarity is at least
    ``threshold``. ``miss`` is the false negative rate for a pair exactly at the threshold,
    regardless of input size; it is far lower for more similar pairs. A component's id is its
    minimum ``vec_id``, and rows with that id are ``kept``. ``block_vectors`` only sets task size.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, have no links. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other. A null id is never the id of a component that has a non-null one. Empty
    input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss < 1):
        raise ValueError("threshold must be in (0, 1] and miss in (0, 1)")
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest_parts = (
        xxhash64(lit(part), "label", vector).alias(part) for part in ("high", "low")
    )
    keyed_df = embeddings.select(
        "vec_id",
        "embedding",
        xxhash64("label", size(vector)).alias("space"),
        when(is_valid, struct(*digest_parts)).alias("digest"),
    )
    with Scope() as scope:
        nodes = keyed_df.dropna(subset=["digest"]).groupBy(
            "digest", "space", "embedding"
        )
        nodes = nodes.agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        nodes = stage_with_row_ids(nodes).withColumnRenamed("row", "node")
        max_namespace_size = (
            nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
        )
        hyperplanes = Hyperplanes.sized_for(max_namespace_size, threshold, miss, seed)
        node_buckets = nodes.select(
            "node", hyperplanes.buckets(vector, col("space")).alias("buckets")
        )
        leaders = select_bucket_leaders(stage(node_buckets))
        candidates = stage(
            nodes.select("node", "space", "copies", "embedding").join(leaders, "node")
        )

        members = _assign_clusters(candidates, threshold)
        tile_edges = tiles(members.withColumn("cost", lit(1)), block_vectors)
        tile_edges = stage(
            tile_edges.applyInArrow(
                lambda tile: _find_tile_edges(tile, threshold), _TILE_RESULT_SCHEMA
            )
        )
        summary = scope.keep(_summarise_components(nodes, members, tile_edges))
    component_id = coalesce("component_id", "vec_id")
    return lookup(keyed_df.select("vec_id", "digest"), summary, ["digest"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_clusters(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per node and star, with the node's ``cluster``.

    The cluster is the best-ranked leader within half the threshold angle. Nodes without one form
    singleton clusters. These get negative ids, since such a node may itself lead another cluster.
    """

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for rows in _group_by_dimension(left):
            similarities[rows] = np.vecdot(
                _l2_normalise(left.take(rows)), _l2_normalise(right.take(rows))
            )
        return pa.array(similarities)

    leader_vectors = candidates.selectExpr(
        "node AS leader", "space", "embedding AS centre"
    )
    members = candidates.select("*", posexplode("leaders").alias("rank", "leader"))
    members = lookup(members, leader_vectors, ["leader", "space"], "inner")
    is_close = (
        cosine_similarity("embedding", "centre")
        >= cos(acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    members = members.withColumn("close", is_close).drop("centre", "space")
    # A node has at most one leader per hash table, which bounds the window partition size.
    best_leader = min_by("leader", when(col("close"), col("rank"))).over(
        Window.partitionBy("node")
    )
    return stage(members.withColumn("cluster", coalesce(best_leader, -1 - col("node"))))


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each node's cross-cluster edge count and an edge from its cluster to its root's.

    A pair may appear in several stars. It is counted only in the one with the lowest leader id.
    """
    left, right = split_tile(tile)
    adjacency = np.zeros((len(left), len(right)), bool)
    clusters = left["cluster"].to_numpy(), right["cluster"].to_numpy()
    if adjacency.size:
        adjacency = (
            _l2_normalise(left["embedding"]) @ _l2_normalise(right["embedding"]).T
            >= threshold
        )
        adjacency &= np.not_equal.outer(*clusters)
        if tile["left"][0] == tile["right"][0]:
            adjacency = np.triu(adjacency)
    if adjacency.any():
        leaders = np.unique(flatten(left["leaders"])[0])
        lower_leaders = leaders[leaders < tile["leader"][0].as_py()]
        adjacency &= (
            compute_intersection_sizes(left["leaders"], right["leaders"], lower_leaders)
            == 0
        )

    edge_counts = np.concatenate(
        [adjacency @ right["copies"].to_numpy(), left["copies"].to_numpy() @ adjacency]
    )
    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    rows, columns = np.nonzero(adjacency)
    endpoints, roots = find_roots(rows, columns + len(left))
    cluster_ids = np.concatenate(clusters)
    return pa.table(
        {
            "node": nodes[endpoints],
            "links": edge_counts[endpoints],
            "src": cluster_ids[endpoints],
            "dst": cluster_ids[roots],
        }
    )


def _summarise_components(
    nodes: DataFrame, members: DataFrame, tile_edges: DataFrame
) -> DataFrame:
    """Return ``(digest, n_links, component_id)`` for each distinct vector."""
    clusters = members.select("node", "cluster").distinct()
    cross_cluster_counts = tile_edges.groupBy("node").agg(
        F.sum("links").alias("outside")
    )
    nodes = (
        nodes.drop("embedding")
        .join(clusters, "node", "left")
        .join(cross_cluster_counts, "node", "left")
    )
    nodes = nodes.withColumn("cluster", coalesce("cluster", -1 - col("node")))
    nodes = stage(
        with_component(
            nodes, find_connected_components(tile_edges.where("src != dst")), "cluster"
        )
    )
    cluster_sizes = nodes.groupBy("cluster").agg(F.sum("copies").alias("inside"))
    component_ids = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    n_links = col("inside") - 1 + zeroifnull("outside")
    summary = lookup(
        lookup(nodes, cluster_sizes, ["cluster"]), component_ids, ["component"]
    )
    return stage(summary.select("digest", n_links.alias("n_links"), "component_id"))


def _group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    lengths = pc.list_value_length(vectors).to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalise same-dimension vectors to unit length, rescaling first to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
