"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

1. Identical texts are collapsed into one node. Nodes that share a signature band form a star (an
   LSH bucket identified by its leader node).
2. Each node is compared with its best leader, which connects a group of n duplicates in about n
   comparisons.
3. In stars that still span several clusters, members with too many unshared shingles are pruned by
   a count filter. This eliminates documents that only share a template or a passage.
4. The remaining candidates are compared across clusters in tiles, so no bucket is ever truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
)

from rollcall.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from rollcall.llm.batches import map_texts
from rollcall.llm.bloom import might_contain
from rollcall.llm.buckets import (
    select_bucket_leaders,
    flatten,
    filter_multi_cluster_stars,
    compute_intersection_sizes,
    split_tile,
    tiles,
)
from rollcall.llm.components import (
    find_connected_components,
    find_roots,
    with_component,
)
from rollcall.llm.tables import digest, stage, stage_with_row_ids, row_as_struct
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope

# Fixed cost per tile member, added to its shingle count to bound the size of the overlap matrix.
_MEMBER_COST = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A pair with similarity s is missed with probability ``(1 - s ** band_size) ** bands``: by
    default 5 in 100,000 at 0.8, and 2 in 10 billion at 0.9. ``block_shingles`` only affects task
    size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    block_shingles: int = 500_000

    def __post_init__(self):
        sizes = self.shingle_words, self.bands, self.band_size, self.block_shingles
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and all sizes positive: {self}"
            )

    def buckets(self, text: Column) -> Column:
        def hash_bands(texts: pa.Array) -> pa.Array:
            bags = build_shingle_bags(texts, self.shingle_words)
            return compute_band_keys(
                compute_signatures(bags, self.bands * self.band_size, self.seed),
                self.bands,
            )

        return map_texts(text, hash_bands, "array<long>")

    def bag(self, text: Column) -> Column:
        shingle_words = self.shingle_words
        return map_texts(
            text,
            lambda texts: build_shingle_bags(texts, shingle_words).as_sets(),
            "array<long>",
        )


def find_duplicate_groups(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A duplicate group is a connected component of the similarity graph. Its ``class_id`` is its
    smallest ``doc_id``, and exactly one row with that id is marked ``kept``.

    Case and whitespace are normalised, so empty and blank texts form one group. A text shorter than
    a shingle only matches texts with the same words, and a null text matches nothing. Long texts
    are not truncated. Repeated rows are treated as regular duplicates, and null ids sort last.
    Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs_df, config).drop("digest")


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as ``kept``, unchanged."""
    assignments_df = _assign_duplicate_groups(docs_df, config)
    keyed_df = docs_df.select(
        "doc_id",
        digest(col("text")).alias("digest"),
        row_as_struct(docs_df).alias("doc"),
    )
    maybe_duplicate = might_contain(
        assignments_df.where("NOT kept"), "digest"
    ) & isnotnull("digest")
    join_key = struct("doc_id", "digest").alias("key")
    candidates_df = (
        keyed_df.where(maybe_duplicate).select(join_key, "doc").dropDuplicates(["key"])
    )
    retained_df = candidates_df.join(
        assignments_df.where("kept").select(join_key), "key", "left_semi"
    )
    return (
        keyed_df.where(~maybe_duplicate)
        .select("doc.*")
        .union(retained_df.select("doc.*"))
    )


def _assign_duplicate_groups(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    text = col("text")
    docs_df = docs_df.select("doc_id", "text", digest(text).alias("digest"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row")
    with Scope() as scope:
        rows_df = stage_with_row_ids(
            docs_df.withColumn("buckets", config.buckets(text)).drop("text")
        )
        distinct_texts_df = stage(
            rows_df.dropna(subset=["digest"])
            .groupBy("digest")
            .agg(
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
                any_value("buckets").alias("buckets"),
            )
            .withColumn("node", col("first.row"))
        )
        candidate_keys_df = distinct_texts_df.select(
            "node", "first.doc_id", "digest"
        ).join(select_bucket_leaders(distinct_texts_df), "node")
        candidate_keys_df = stage(candidate_keys_df)
        candidate_docs_df = docs_df.where(might_contain(candidate_keys_df, "doc_id"))
        candidate_docs_df = lookup(
            candidate_docs_df,
            candidate_keys_df,
            ["doc_id", "digest"],
            "inner",
            nulls_match=True,
        )
        bags_df = candidate_docs_df.dropDuplicates(["node"]).withColumn(
            "bag", config.bag(text)
        )
        bags_df = stage(
            bags_df.select("node", "leaders", "bag", size("bag").alias("size"))
        )

        nodes_df = distinct_texts_df.select("node", "digest", "first", "copies")
        nodes_df = stage(
            with_component(
                nodes_df, _find_similarity_components(bags_df, config), "node"
            )
        )
        groups_df = nodes_df.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        groups_by_digest_df = lookup(
            nodes_df.select("digest", "component"), groups_df, ["component"]
        )
        representative = coalesce("keeper", sort_key)
        assignments_df = lookup(rows_df, groups_by_digest_df, ["digest"]).select(
            "doc_id",
            representative["doc_id"].alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (representative["row"] == col("row")).alias("kept"),
            "digest",
        )
        return scope.keep(stage(assignments_df))


def _find_similarity_components(
    bags_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by all matching pairs within stars."""
    followers_df = bags_df.withColumn("leader", col("leaders")[0]).where(
        "leader != node"
    )
    leaders_df = bags_df.where(array_contains("leaders", col("node")))
    leaders_df = leaders_df.selectExpr("node AS leader", "bag AS leader_bag")
    union_size = size(array_union("bag", "leader_bag"))
    jaccard = (col("size") + size("leader_bag") - union_size) / union_size
    matches_df = lookup(followers_df, leaders_df, ["leader"], "inner").where(
        jaccard >= config.threshold
    )
    leader_edges_df = stage(matches_df.selectExpr("node AS src", "leader AS dst"))

    candidates_df = _filter_candidates(
        with_component(bags_df, find_connected_components(leader_edges_df), "node"),
        config.threshold,
    )
    cross_cluster_edges_df = tiles(candidates_df, config.block_shingles).applyInArrow(
        lambda tile: _find_tile_edges(tile, config.threshold), "src long, dst long"
    )
    return find_connected_components(
        leader_edges_df.unionByName(stage(cross_cluster_edges_df))
    )


def _filter_candidates(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per node and star in which the node could still match another cluster.

    A match at threshold ``t`` requires an overlap of at least ``t`` times a bag's size, and at
    least ``t / (1 + t)`` times the sum of both sizes. The number of a bag's shingles that also
    occur in other clusters is an upper bound on that overlap.
    """
    nodes_df = nodes_df.withColumnRenamed("component", "cluster")
    cost = (col("size") + _MEMBER_COST).alias("cost")
    members = nodes_df.select(
        explode("leaders").alias("leader"), "node", "cluster", "size", cost
    )
    members = stage(filter_multi_cluster_stars(members).select(*members.columns))
    bags_df = stage(
        nodes_df.select("node", "cluster", "bag").join(members, "node", "left_semi")
    )

    shingles_df = bags_df.select("node", "cluster", explode("bag").alias("shingle"))
    shingle_flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("cluster") < F.max("cluster")).alias("crosses")
    )
    shared_counts_df = (
        lookup(shingles_df, shingle_flags_df.where("crosses"), ["shingle"], "inner")
        .groupBy("node")
        .count()
    )
    # Add half a shingle of tolerance so rounding cannot prune a pair exactly at the threshold.
    max_overlap = col("count") + 0.5
    candidates_df = stage(
        members.join(shared_counts_df, "node").where(
            max_overlap >= threshold * col("size")
        )
    )
    min_sizes_df = candidates_df.groupBy("leader").agg(F.min("size").alias("smallest"))
    candidates_df = lookup(candidates_df, min_sizes_df, ["leader"]).where(
        max_overlap >= threshold / (1 + threshold) * expr("size + smallest")
    )
    return stage(
        candidates_df.select(*members.columns).join(bags_df.drop("cluster"), "node")
    )


def _find_cross_cluster_elements(members: pa.Table) -> np.ndarray:
    elements, row_indices = flatten(members["bag"])
    sort_order = np.argsort(elements)
    elements = elements[sort_order]
    clusters = members["cluster"].to_numpy()[row_indices[sort_order]]
    is_cross_cluster = (elements[1:] == elements[:-1]) & (clusters[1:] != clusters[:-1])
    return np.unique(elements[1:][is_cross_cluster])


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the clusters connected by the tile's matching pairs."""
    left, right = split_tile(tile)
    intersection_sizes = compute_intersection_sizes(
        left["bag"], right["bag"], _find_cross_cluster_elements(tile)
    )
    union_sizes = (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        - intersection_sizes
    )
    left_indices, right_indices = np.nonzero(
        intersection_sizes / union_sizes >= threshold
    )
    src, dst = find_roots(
        left["cluster"].to_numpy()[left_indices],
        right["cluster"].to_numpy()[right_indices],
    )
    return pa.table({"src": src[src != dst], "dst": dst[src != dst]})
