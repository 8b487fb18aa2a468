"""Shortest paths, cycles and connected components over ``(src, dst)`` edge DataFrames.

Every algorithm iterates until convergence, with no depth limit. Each iteration is materialized
to shared scratch storage, so query plans stay small and a lost executor costs at most one
iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from rollcall.operators.lookup import (
    flag_present,
    anti_join,
    semi_join,
    lookup,
    skewed_many_to_many_join,
)
from rollcall.sources.scratch import Scope, AppendOnlyTable, materialize

# Path doubling pays off while there are at most this many paths per edge and level of depth.
_STRIDE_GROWTH = 4


def shortest_paths(
    edges: DataFrame, sources: DataFrame | None = None, until_return: bool = False
) -> DataFrame:
    """Return ``(src, dst, steps)`` for every pair of nodes connected by one or more edges.

    ``sources`` has a ``src`` column and restricts the start nodes. Without it, the search uses path
    doubling: each iteration extends the frontier by all paths found so far, doubling the depth. If
    the graph branches too much for that to save work, the stride stops growing. With
    ``until_return``, the search from a node may stop as soon as it finds a cycle back to that node.
    """
    jumps = materialize(
        edges.select("src", "dst").distinct().withColumn("steps", lit(1))
    )
    edge_count = path_count = jumps.count()
    paths = AppendOnlyTable(
        jumps if sources is None else semi_join(jumps, sources, ["src"])
    )
    frontier = paths.read()
    depth = stride = 1
    doubling = sources is None
    while True:
        cycles = paths.read().where(col("src") == col("dst"))
        active = anti_join(frontier, cycles, ["src"]) if until_return else frontier
        if active.isEmpty():
            return paths.read()
        # Path doubling needs paths from every node, so no source is pruned until it stops.
        path_ends = (frontier if doubling else active).select(
            "src", col("dst").alias("via")
        )
        extended_paths = (
            skewed_many_to_many_join(
                path_ends, jumps.toDF("via", "dst", "steps"), "via"
            )
            .groupBy("src", "dst")
            .agg((F.min("steps") + depth).alias("steps"))
        )
        new_paths = paths.add(
            extended_paths.join(paths.read(), ["src", "dst"], "left_anti")
        )
        depth += stride
        frontier = new_paths.where(col("steps") == depth)
        path_count += new_paths.count()
        doubling = doubling and path_count <= _STRIDE_GROWTH * depth * edge_count
        if doubling:
            jumps, stride = paths.read(), depth


def find_cycles(edges: DataFrame, hub_threshold: int = 1_000) -> DataFrame:
    """Return ``(node, loop_id, shortest_loop)`` for every node that lies on a cycle.

    Nodes in the same strongly connected component share a ``loop_id``, and paths are searched only
    within a component. A *hub* is a node whose in-degree times out-degree exceeds
    ``hub_threshold``. Traversing it would cross join its predecessors with its successors, so
    cycles through hubs are found by searching from the hubs instead.
    """
    cycle_edges = find_cycle_edges(edges)
    edges = cycle_edges.select("src", "dst")
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        F.count("*").alias("incoming")
    )
    out_degrees = cycle_edges.groupBy(col("src").alias("node"), "loop_id").count()
    is_hub = (col("incoming").cast("double") * col("count") > hub_threshold).alias(
        "hub"
    )
    nodes = materialize(
        in_degrees.join(out_degrees, "node").select("node", "loop_id", is_hub)
    )

    paths = shortest_paths(
        _induced_subgraph(edges, nodes.where(~col("hub"))), until_return=True
    )
    cycles = paths.where(col("src") == col("dst")).select(
        col("src").alias("node"), "steps"
    )
    hubs = nodes.where("hub").select(col("node").alias("src"))
    if not hubs.isEmpty():
        outbound = shortest_paths(edges, hubs)
        inbound = shortest_paths(_reverse_edges(edges), hubs)
        cycles = cycles.unionByName(_compute_round_trip_lengths(outbound, inbound))
    shortest_cycles = cycles.groupBy("node").agg(F.min("steps").alias("shortest_loop"))
    return nodes.drop("hub").join(shortest_cycles, "node")


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, loop_id)`` for the distinct edges on a cycle, without enumerating paths.

    Each iteration first prunes dead-end chains and trees in both directions. It then ranks the
    nodes randomly and labels each with its lowest-ranked descendant and ancestor. If the two are
    the same node, that node identifies the strongly connected component. All nodes of a component
    share both labels, so edges whose endpoint labels differ are dropped, and the remaining
    subgraphs are processed again with a new seed.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    cycle_edges = AppendOnlyTable(edges.withColumn("loop_id", col("src")).limit(0))
    for seed in count():
        with Scope() as scope:
            edges = _reverse_edges(
                _prune_dead_ends(_reverse_edges(_prune_dead_ends(edges)))
            )
            if edges.isEmpty():
                return cycle_edges.read()
            labels = _find_min_reachable(edges, seed)
            for endpoint in ("src", "dst"):
                edges = lookup(
                    edges, labels.toDF("node", f"{endpoint}_firsts"), {"node": endpoint}
                )
            candidates = scope.keep(materialize(edges.where("src_firsts = dst_firsts")))
        min_descendant = col("src_firsts.ahead")
        min_ancestor = col("src_firsts.behind")
        cycle_edges.add(
            candidates.where(min_descendant == min_ancestor).select(
                "src", "dst", min_descendant.alias("loop_id")
            )
        )
        edges = candidates.where(min_descendant != min_ancestor).select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour, treating edges as undirected.

    The component ID is an arbitrary one of its nodes. Uses randomised contraction: each iteration
    ranks the nodes randomly and merges every node into the lowest-ranked one in its neighbourhood,
    so the graph shrinks by a constant factor whatever its shape (Bögeholz, Brand and Todor, 2020).
    """
    levels: list[DataFrame] = []
    edges = materialize(_to_undirected(edges))
    while not levels or not edges.isEmpty():
        min_rank = least(
            _random_rank("src", len(levels)), F.min(_random_rank("dst", len(levels)))
        )
        labels = materialize(
            edges.groupBy("src").agg(min_rank["node"]).toDF("node", "component")
        )
        for endpoint in ("src", "dst"):
            edges = lookup(edges, labels, {"node": endpoint})
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(edges.where(col("src") != col("dst")).distinct())
        levels.append(labels)

    components = levels.pop()
    while levels:
        joined = lookup(
            levels.pop(), components.toDF("key", "final"), {"key": "component"}
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, steps)`` from each node to the end of its chain; ``src`` must be unique.

    Nodes whose chain leads into a cycle are omitted. Uses pointer jumping: each iteration doubles
    the distance covered, and an iteration that resolves no chain proves that only cycles remain.
    """
    initial_paths = edges.select("src", "dst", lit(1).cast("long").alias("steps"))
    paths = AppendOnlyTable(flag_present(initial_paths, edges, {"src": "dst"}, "open"))
    latest = paths.read()
    while latest.select("open").distinct().count() == 2:
        unresolved = latest.where("open")
        known_paths = unresolved.unionByName(paths.read().where(~col("open")))
        next_hops = known_paths.toDF("via", "end", "further", "still_open")
        joined = lookup(unresolved, next_hops, {"via": "dst"})
        steps = col("steps") + col("further")
        latest = paths.add(
            joined.select("src", "end", steps, "still_open").toDF(*latest.columns)
        )
    return paths.read().where(~col("open")).drop("open")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def _to_undirected(edges: DataFrame) -> DataFrame:
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    non_self_edges = edges.where(col("src") != col("dst"))
    return non_self_edges.select(
        inline(array(struct("src", "dst"), reverse))
    ).distinct()


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return semi_join(semi_join(edges, nodes, {"node": "src"}), nodes, {"node": "dst"})


def _random_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges that point to a sink node or into a non-branching chain that ends in one."""
    out_degrees = edges.groupBy("src").agg(
        F.min("dst").alias("dst"), F.count("*").alias("exits")
    )
    out_degrees = materialize(out_degrees)
    dead_ends = anti_join(
        find_chain_ends(out_degrees.where("exits = 1")), out_degrees, {"src": "dst"}
    )
    return materialize(
        semi_join(edges, anti_join(out_degrees, dead_ends, ["src"]), {"src": "dst"})
    )


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-ranked descendant (``ahead``) and ancestor (``behind``).

    Ranks are random, and a node can be its own label. Labels propagate both from a node's
    neighbours and from the node it is currently labelled with, which shortcuts long chains.
    """
    hops = edges.select("src", "dst", lit(True)).union(
        edges.select("dst", "src", lit(False))
    )
    hops = hops.toDF("node", "first", "forward")
    labels = hops.select("node", "node", explode(lit([True, False]))).toDF(
        *hops.columns
    )
    labels = labels.distinct()
    while True:
        probes = hops.withColumn("own", lit(False)).union(
            labels.withColumn("own", lit(True))
        )
        messages = lookup(
            probes,
            labels.toDF("key", "told", "way"),
            {"key": "first", "way": "forward"},
        )
        new_label = F.min(_random_rank("told", seed))["node"].alias("first")
        old_label = F.max(when(col("own"), col("first"))).alias("before")
        updated = materialize(
            messages.groupBy("node", "forward").agg(new_label, old_label)
        )
        labels = updated.select(*hops.columns)
        if updated.where("first != before").isEmpty():
            min_descendant = max_by("first", "forward")
            min_ancestor = min_by("first", "forward")
            return labels.groupBy("node").agg(
                struct(min_descendant.alias("ahead"), min_ancestor.alias("behind"))
            )


def _compute_round_trip_lengths(outbound: DataFrame, inbound: DataFrame) -> DataFrame:
    """Return ``(node, steps)`` for the shortest round trip between each hub and each node."""
    from_hub = outbound.toDF("hub", "node", "there")
    to_hub = inbound.toDF("hub", "node", "back")
    return_steps = when(col("hub") == col("node"), 0).otherwise(col("back"))
    steps = (col("there") + return_steps).alias("steps")
    return from_hub.join(to_hub, ["hub", "node"]).select("node", steps)
