"""Balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations.

In each iteration, nodes propose a move to the shard that holds most of their edge weight, and each
pair of shards accepts as many of the highest-gain moves in both directions as its quota allows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.arrays import numbers
from rollcall.llm.tables import stage
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope

# Moves are accepted in buckets (the "lot" column) so that no window grows with the node count.
_BUCKETS_PER_GAIN = 1024
_MOVE_GROUP_COLUMNS = ["shard", "to", "lot"]


def propagate_labels(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    shards: int,
    slack: float = 0.02,
    num_iterations: int = 4,
) -> DataFrame:
    """Refine the shards of ``(node, size, shard, fixed)`` using undirected ``(src, dst, weight)``.

    The edge cut weight never increases. No shard's size moves more than ``slack`` from the mean, or
    further out if it starts outside that range. Fixed nodes never move. The first iteration also
    freezes the ``dst`` nodes, so edges should point at hubs where there are any. Each later
    iteration freezes a random half of the nodes.
    """
    shard_sizes = [0] * shards
    for shard, shard_size in nodes_df.groupBy("shard").agg(F.sum("size")).collect():
        shard_sizes[shard] = shard_size
    with Scope() as scope:
        forward_edge = struct("src", "dst", lit(False).alias("hub"))
        reverse_edge = struct(
            col("dst").alias("src"), col("src").alias("dst"), lit(True).alias("hub")
        )
        symmetric_edges_df = stage(
            edges_df.where("src != dst").select(
                inline(array(forward_edge, reverse_edge)), "weight"
            )
        )
        connected_df = symmetric_edges_df.groupBy(col("src").alias("node")).agg(
            F.max("hub").alias("stays")
        )
        state_df = stage(
            nodes_df.select("node", "size", "shard", "fixed").join(connected_df, "node")
        )
        for iteration in range(num_iterations):
            proposals_df = stage(
                _propose_moves(state_df, symmetric_edges_df, iteration)
            )
            accepted_df = stage(
                _select_balanced_moves(proposals_df, shard_sizes, slack)
            )
            for shard, net_flow in _compute_net_flows(accepted_df).collect():
                shard_sizes[shard] += net_flow
            moves_df = proposals_df.join(
                accepted_df, _MOVE_GROUP_COLUMNS, "left_semi"
            ).select("node", "to")
            is_frozen = xxhash64(lit(iteration), "node") < 0
            state_df = state_df.join(moves_df, "node", "left").withColumn(
                "shard", coalesce("to", "shard")
            )
            state_df = stage(state_df.withColumn("stays", is_frozen).drop("to"))
        assignments_df = scope.keep(state_df).select(
            "node", col("shard").alias("_moved")
        )
    updated_df = nodes_df.join(assignments_df, "node", "left").withColumn(
        "shard", coalesce("_moved", "shard")
    )
    return updated_df.select(*nodes_df.columns)


def _propose_moves(
    state_df: DataFrame, edges_df: DataFrame, iteration: int
) -> DataFrame:
    """Return proposed moves as ``(node, size, shard, to, lot)``; a higher ``lot`` has higher gain.

    Only frozen neighbours count towards the target shard, while all neighbours count towards the
    current shard. The gain is therefore guaranteed regardless of how other nodes move.
    """
    state_df = state_df.withColumn("stays", col("stays") | col("fixed"))
    neighbours_df = state_df.select("node", col("shard").alias("to"), "stays")
    shard_weights_df = (
        lookup(edges_df, neighbours_df, {"node": "dst"}, "inner")
        .groupBy("src", "to")
        .agg(
            F.sum("weight").alias("hold"),
            F.sum(when(col("stays"), col("weight"))).alias("pull"),
        )
    )
    is_current_shard = col("to") == col("shard")
    candidate = struct("pull", xxhash64("node", "to").alias("draw"), "to")
    best_moves_df = (
        state_df.where(~col("stays"))
        .join(shard_weights_df.withColumnRenamed("src", "node"), "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.max(when(~is_current_shard, candidate)).alias("best"),
            zeroifnull(F.max(when(is_current_shard, col("hold")))).alias("hold"),
        )
    )
    gain = col("best.pull") - col("hold")
    salt = pmod(xxhash64("node", lit(iteration)), _BUCKETS_PER_GAIN)
    gain_bucket = floor(log2(gain)) * _BUCKETS_PER_GAIN + salt
    return best_moves_df.where(gain > 0).select(
        "node", "size", "shard", "best.to", gain_bucket.alias("lot")
    )


def _select_balanced_moves(
    proposals_df: DataFrame, shard_sizes: list[int], slack: float
) -> DataFrame:
    """Return ``(shard, to, lot, size)`` for the accepted buckets of moves.

    For each pair of shards, buckets in both directions are sorted by descending gain and
    interleaved by cumulative bytes. The longest prefix whose net flow fits the pair's share of the
    spare capacity in both shards is accepted.
    """
    mean_size = sum(shard_sizes) / len(shard_sizes)
    num_peers = max(len(shard_sizes) - 1, 1)
    max_inflow = numbers(
        max(mean_size * (1 + slack) - size, 0) / num_peers for size in shard_sizes
    )
    max_outflow = numbers(
        max(size - mean_size * (1 - slack), 0) / num_peers for size in shard_sizes
    )
    low = least("shard", "to")
    high = greatest("shard", "to")

    def get_quota(src_shard: Column, dst_shard: Column) -> Column:
        return least(max_outflow[src_shard], max_inflow[dst_shard])

    pair_window = Window.partitionBy("low", "high")
    cumulative_size = F.sum("size").over(
        Window.partitionBy("low", "high", "shard").orderBy(desc("lot"))
    )
    signed_size = when(col("shard") == low, col("size")).otherwise(-col("size"))
    within_quota = (
        F.sum(signed_size)
        .over(pair_window.orderBy("place"))
        .between(-get_quota(high, low), get_quota(low, high))
    )
    return (
        proposals_df.groupBy(_MOVE_GROUP_COLUMNS)
        .agg(F.sum("size").alias("size"))
        .withColumns({"low": low, "high": high})
        .withColumn("place", 2 * cumulative_size - col("size"))
        .withColumn("fitting", when(within_quota, col("place")))
        .withColumn("last", F.max("fitting").over(pair_window))
        .where("place <= last")
        .select(*_MOVE_GROUP_COLUMNS, "size")
    )


def _compute_net_flows(moves_df: DataFrame) -> DataFrame:
    size_deltas = explode(create_map("shard", -col("size"), "to", "size"))
    return moves_df.select(size_deltas).groupBy("key").agg(F.sum("value"))
