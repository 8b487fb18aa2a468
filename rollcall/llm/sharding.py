"""Partition documents into size-balanced shards that co-locate related documents.

Documents with identical text form one graph node, and nodes that share a long line are joined by
an edge. After a balanced initial assignment, balanced label propagation moves connected nodes into
the same shard. Only sizes and hashes are shuffled, and no Python runs on the executors.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    desc,
    element_at,
    explode,
    from_json,
    lit,
    log2,
    max_by,
    octet_length,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.llm.label_propagation import propagate_labels
from rollcall.llm.tables import add_start_offsets, stage, stage_with_row_ids
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope

_LONG_LINE_BYTES = 40

# Maps contiguous byte ranges to shards, as (start offset, shard) pairs.
ShardRanges = list[tuple[float, int]]
_SHARD_RANGES_SCHEMA = "array<array<double>>"


def shard_documents(
    docs_df: DataFrame, shards: int, slack: float = 0.02, passes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    A document's size is its UTF-8 byte length plus one for a separator. Each shard deviates from
    the mean shard size by at most ``slack`` times the mean, plus the largest document. Identical
    texts share a shard unless no shard has capacity for all of them. Slots are numbered from 0
    within each shard, in shuffled order.

    Null text is treated as empty, with size 1 and checksum 0. Long texts are never split. Rows with
    null or duplicate ids each get their own slot. Empty input returns no rows. The result is
    deterministic.
    """
    if shards < 1 or not 0 < slack < 1:
        raise ValueError("shards must be positive and slack between 0 and 1")
    text = coalesce(col("text").cast("string"), lit(""))
    with Scope() as scope:
        hashed_df = stage_with_row_ids(
            docs_df.select(
                "doc_id",
                (octet_length(text).cast("long") + 1).alias("size"),
                crc32(text.cast("binary")).alias("text_crc32"),
                xxhash64(text).alias("group"),
                _hash_long_lines(text).alias("lines"),
            )
        )
        agg_exprs = F.sum("size").alias("size"), F.min("lines").alias("lines")
        groups_df = stage(hashed_df.groupBy(col("group").alias("node")).agg(*agg_exprs))
        sort_keys = {"draw": xxhash64("doc_id", "group"), "row": xxhash64("row")}
        hashed_df = hashed_df.drop("lines").withColumns(sort_keys)
        nodes_df, pinned_df = _assign_initial_shards(
            hashed_df, groups_df, shards, slack
        )
        nodes_df = propagate_labels(
            nodes_df, _build_shared_line_edges(groups_df), shards, slack, passes
        )

        node_shards_df = nodes_df.where("NOT fixed").select("node", "shard")
        assigned_df = lookup(
            hashed_df, node_shards_df, {"node": "group"}, "inner"
        ).unionByName(pinned_df)
        slotted_df = _add_shuffled_offsets(
            stage(assigned_df).withColumn("one", lit(1)), "one", by="shard"
        )
        output_cols = (
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            col("start").alias("slot"),
        )
        return scope.keep(stage(slotted_df.select(*output_cols)))


def _assign_initial_shards(
    docs_df: DataFrame, groups_df: DataFrame, shards: int, slack: float
) -> tuple[DataFrame, DataFrame]:
    """Return balanced ``(node, size, shard, fixed)`` nodes, and large groups' rows with their shard.

    Groups larger than ``slack`` times the mean shard size are assigned first and pinned. There are
    fewer than ``shards / slack`` of them. The other groups fill the remaining capacity by
    cumulative byte offset.
    """
    mean_size = (groups_df.agg(F.sum("size")).first()[0] or 0) / shards
    sizes_df = groups_df.select("size", "node")
    is_large = col("size") > slack * mean_size
    large_ranges, capacity = _assign_large_groups(
        sizes_df.where(is_large).collect(), shards, mean_size
    )

    ranges_by_group = from_json(
        lit(json.dumps(large_ranges)), f"map<string, {_SHARD_RANGES_SCHEMA}>"
    )
    pinned_df = _add_shuffled_offsets(
        docs_df.where(col("group").isin(*large_ranges)), "size", by="group"
    )
    pinned_df = stage(
        _assign_shards_by_offset(
            pinned_df, ranges_by_group[col("group").cast("string")]
        )
    )

    free_ranges_json = json.dumps(
        list(zip(accumulate(capacity, initial=0.0), range(shards)))
    )
    small_df = add_start_offsets(sizes_df.where(~is_large), "size", ["node"])
    small_df = _assign_shards_by_offset(
        small_df, from_json(lit(free_ranges_json), _SHARD_RANGES_SCHEMA)
    ).withColumn("fixed", lit(False))
    return stage(small_df.unionByName(_build_pinned_nodes(pinned_df))), pinned_df


def _add_shuffled_offsets(df: DataFrame, size_col: str, by: str) -> DataFrame:
    return add_start_offsets(
        df, size_col, ["draw", "doc_id", "row"], [by], repeats=True
    )


def _hash_long_lines(text: Column) -> Column:
    """Return the distinct hashes of all long lines, since any of them may be shared."""
    long_lines = F.filter(
        split(text, "\n"), lambda line: octet_length(line) >= _LONG_LINE_BYTES
    )
    return array_distinct(transform(long_lines, lambda line: xxhash64(line)))


def _build_shared_line_edges(nodes_df: DataFrame) -> DataFrame:
    """Build a star graph per shared line, centered on its largest node. Rarer lines weigh more."""
    node_lines_df = nodes_df.select("node", "size", explode("lines").alias("line"))
    hub = max_by("node", struct("size", "node")).alias("dst")
    hubs_df = (
        node_lines_df.groupBy("line")
        .agg(hub, count("*").alias("users"))
        .where("users > 1")
    )
    weight = ceil(64 / log2("users")).alias("weight")
    return lookup(node_lines_df, hubs_df, ["line"], "inner").select(
        col("node").alias("src"), "dst", weight
    )


def _assign_large_groups(
    groups: list[tuple[int, int]], shards: int, mean_size: float
) -> tuple[dict[int, ShardRanges], list[float]]:
    """Return the shard ranges of each ``(size, group)`` and each shard's remaining capacity.

    Groups are assigned greedily, largest first, to the least loaded shard. Any excess overflows
    into the next least loaded shard.
    """
    capacity = [mean_size] * shards
    ranges_by_group = {}
    for size, group in sorted(groups, reverse=True):
        ranges_by_group[group], offset = [], 0.0
        for shard in sorted(range(shards), key=capacity.__getitem__, reverse=True):
            ranges_by_group[group].append((offset, shard))
            allocated = min(size - offset, capacity[shard])
            capacity[shard] -= allocated
            offset += allocated
            if offset >= size:
                break
    return ranges_by_group, capacity


def _build_pinned_nodes(pinned_df: DataFrame) -> DataFrame:
    """Build a fixed node per large group and shard. A group's largest part keeps its edges."""
    parts_df = pinned_df.groupBy("group", "shard").agg(F.sum("size").alias("size"))
    is_largest = (
        row_number().over(Window.partitionBy("group").orderBy(desc("size"), "shard"))
        == 1
    )
    node_id = when(is_largest, col("group")).otherwise(xxhash64("group", "shard"))
    return parts_df.select(
        node_id.alias("node"), "size", "shard", lit(True).alias("fixed")
    )


def _assign_shards_by_offset(df: DataFrame, shard_ranges: Column) -> DataFrame:
    """Replace ``start`` with the ``shard`` whose byte range contains the row's midpoint."""
    midpoint = col("start") + col("size") / 2
    candidate_ranges = F.filter(
        shard_ranges, lambda shard_range: shard_range[0] <= midpoint
    )
    return df.withColumn("shard", element_at(candidate_ranges, -1)[1].cast("int")).drop(
        "start"
    )
