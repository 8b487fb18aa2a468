"""Near-duplicate set detection using MinHash LSH and prefix filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from rollcall.operators.frames import repartition_evenly
from rollcall.operators.lookup import semi_join, lookup
from rollcall.operators.similarity.signatures import join_signatures
from rollcall.sources.scratch import Scope, materialize

# Sets with Jaccard similarity 0.8 collide in at least one LSH band with probability 0.999.
_NUM_BANDS = 18
_HASHES_PER_BAND = 5
# Elements of similar frequency are ranked in this many buckets, so no window spans a whole set.
_NUM_BUCKETS = 256


def find_similar_sets(members: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``(left, right, similarity)`` for set pairs with Jaccard similarity >= ``threshold``.

    ``members`` has the columns ``set_id`` and ``element``. Similarities are exact, and identical
    sets are always found. Other pairs are found by MinHash, which is tuned for thresholds of 0.8
    and above. No set is ever collected into one task: sketches and intersection sizes are computed
    by partial aggregation.
    """
    # A set too small to stay above the threshold with one more element only matches identical sets.
    can_near_match = col("size") / (col("size") + 1) >= threshold
    with Scope() as scope:
        members = materialize(members.select("set_id", "element").distinct())
        sketches = scope.keep(materialize(_build_minhash_sketches(members)))
        by_content = sketches.where(can_near_match).groupBy("content", "size", "bands")
        distinct_sets = materialize(by_content.agg(F.min("set_id").alias("set_id")))
        scored = _compute_jaccard_similarity(
            materialize(_find_candidate_pairs(distinct_sets, members, threshold)),
            members,
        )
        near_matches = scope.keep(
            materialize(scored.where(col("similarity") >= threshold))
        )
    duplicate_digests = sketches.groupBy("content").count().where(col("count") > 1)
    exact_matches = duplicate_digests.select(
        col("content").alias("a"),
        col("content").alias("b"),
        lit(1.0).alias("similarity"),
    )

    set_digests = sketches.select("content", "set_id")
    return (
        repartition_evenly(
            near_matches.unionByName(exact_matches).join(
                set_digests.toDF("a", "one"), "a"
            )
        )
        .join(set_digests.toDF("b", "other"), "b")
        .where((col("a") != col("b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("left"),
            greatest("one", "other").alias("right"),
            "similarity",
        )
    )


def _build_minhash_sketches(members: DataFrame) -> DataFrame:
    """Compute each set's size, 128-bit content digest and LSH band keys."""
    hashed = members.withColumns(
        {"low": xxhash64("element"), "high": xxhash64(lit(1), "element")}
    )
    minhashes = [
        F.min(xxhash64("low", lit(seed)))
        for seed in range(_NUM_BANDS * _HASHES_PER_BAND)
    ]
    sketches = hashed.groupBy("set_id").agg(
        count("*").alias("size"),
        concat_ws(":", F.hex(bit_xor("low")), F.hex(bit_xor("high"))).alias("content"),
        array(*minhashes).alias("minima"),
    )
    return sketches.withColumn("bands", _compute_band_keys(col("minima"))).drop(
        "minima"
    )


def _compute_band_keys(minhashes: Column) -> Column:
    starts = range(1, _NUM_BANDS * _HASHES_PER_BAND, _HASHES_PER_BAND)
    return array(
        *[xxhash64(F.slice(minhashes, start, _HASHES_PER_BAND)) for start in starts]
    )


def _find_candidate_pairs(
    sets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(a, b)`` for sets that share both an LSH band and one of their rarest elements.

    With elements ordered rarest first, similar sets differ in too few elements to have disjoint
    prefixes (prefix filtering; Xiao et al., 2008), so this filter adds no false negatives. Sets
    that share only frequent elements, such as a few common mailboxes, are never compared.
    """
    members = semi_join(members, sets, ["set_id"])
    frequency_tier = floor(2 * log2(count("*")))
    rank = (
        frequency_tier * _NUM_BUCKETS + pmod(xxhash64("element"), _NUM_BUCKETS)
    ).alias("rank")
    ranked = materialize(
        lookup(members, members.groupBy("element").agg(rank), ["element"])
    )
    num_rarer = F.sum("count").over(Window.partitionBy("set_id").orderBy("rank")) - col(
        "count"
    )
    buckets = (
        ranked.groupBy("set_id", "rank")
        .count()
        .withColumn("rarer", num_rarer)
        .join(sets, "set_id")
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("size") - col("rarer") >= col("size") * min_overlap_ratio - 1e-6

    shared_elements = ranked.where(col("rank") >= _NUM_BUCKETS)
    prefixes = lookup(
        shared_elements,
        buckets.where(is_in_prefix(threshold)),
        ["set_id", "rank"],
        "inner",
    )
    banded = materialize(prefixes).withColumn("band", explode("bands"))
    signature_cols = struct("size", "set_id", "content"), xxhash64("band", "element")
    index_prefixes = banded.where(is_in_prefix(2 * threshold / (1 + threshold))).select(
        *signature_cols
    )
    return (
        join_signatures(index_prefixes, banded.select(*signature_cols))
        .toDF("a", "b")
        .where((col("a") < col("b")) & (col("a.size") / col("b.size") >= threshold))
        .distinct()
    )


def _compute_jaccard_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair, keyed by content digests."""
    elements = candidates.join(members, col("a.set_id") == col("set_id"))
    intersection = semi_join(
        elements, members, {"set_id": "b.set_id", "element": "element"}
    )
    union_size = col("a.size") + col("b.size") - col("count")
    return (
        intersection.groupBy("a", "b")
        .count()
        .select("a.content", "b.content", col("count") / union_size)
        .toDF("a", "b", "similarity")
    )
