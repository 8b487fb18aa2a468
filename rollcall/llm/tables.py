"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    map_filter,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    try_element_at,
    unhex,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.columns import named
from rollcall.operators.lookup import lookup
from rollcall.session import get_shuffle_partitions
from rollcall.sources.scratch import materialize

_BLOCKS_PER_PARTITION = 8
_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files right after a write. This is safe because recovery reads its output.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce executor disk and memory use during writes."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    for key, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    with frugally(df.sparkSession):
        return materialize(df, compression="zstd")


def stage_with_row_ids(df: DataFrame) -> DataFrame:
    """Stage ``df`` with a surrogate key ``row`` that is unique even if the existing ids are not."""
    return stage(df.withColumn("row", monotonically_increasing_id()))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so they pass through an operator without name collisions."""
    return struct(*map(named, df.columns))


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of ``text`` truncated to 128 bits, or null for null input."""
    return unhex(substring(sha2(text.cast("string"), 256), 1, 32))


def add_start_offsets(
    df: DataFrame,
    size_col: str,
    order_cols: Sequence[str],
    by: Sequence[str] = (),
    repeats: bool = False,
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` within each ``by`` group.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits range-partition each group
    into even blocks without sampling, and only one total per block is carried across blocks.

    With ``repeats``, any number of rows may share that hash. The last of ``order_cols`` must then
    be another hash, which spreads those rows across blocks. This costs two extra scans of the
    first hash column.
    """

    def exclusive_prefix_sum(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_bits = (
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    block_keys = [*by, "_block"]
    blocks_df = df.withColumn("_block", shiftright(order_cols[0], 64 - block_bits))
    if repeats:
        blocks_df = _split_skewed_blocks(
            blocks_df, col(order_cols[0]), col(order_cols[-1]), 2**block_bits
        )
    blocks_df = stage(
        blocks_df.withColumn("start", exclusive_prefix_sum(block_keys, order_cols))
    )
    totals_df = blocks_df.groupBy(*block_keys).agg(F.sum(size_col).alias(size_col))
    offsets_df = totals_df.select(
        *block_keys, exclusive_prefix_sum(by, ["_block"]).alias("_carry")
    )
    # Safe to broadcast when ungrouped: at most 5 * 2 ** block_bits offsets for any input size.
    joined_df = lookup(
        blocks_df,
        offsets_df if by else broadcast(offsets_df),
        block_keys,
        nulls_match=True,
    )
    return joined_df.withColumn("start", col("start") + col("_carry")).drop(
        "_block", "_carry"
    )


def bounded_sample(df: DataFrame, max_rows: int, by: Sequence[str] = ()) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows per ``by`` group.

    A hash filter first reduces each group to about twice that size, which limits the rows per task.
    """
    if by:
        counts_df = stage(df.groupBy(*by).agg(count("*").alias("_rows")))
        with_counts_df = lookup(df, counts_df, by, nulls_match=True)
    else:
        with_counts_df = df.withColumn("_rows", lit(max(df.count(), 1)))
    hash_bucket = pmod(xxhash64(*df.columns), col("_rows"))
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(hash_bucket, *df.columns)
    )
    ranked_df = (
        with_counts_df.where(hash_bucket < 2 * max_rows)
        .distinct()
        .withColumn("_place", row_number)
    )
    return ranked_df.where(col("_place") <= max_rows).select(*df.columns)


def _split_skewed_blocks(
    blocks_df: DataFrame, sort_key: Column, tiebreaker: Column, num_blocks: int
) -> DataFrame:
    """Split ``_block`` so each hot ``sort_key`` gets as many blocks as it fills, preserving order.

    There are fewer than ``num_blocks`` hot keys, which bounds the size of the broadcast.
    """
    rows_per_block = blocks_df.count() // num_blocks + 1
    splits_df = blocks_df.groupBy("_block", sort_key).agg(
        ceil(count("*") / rows_per_block).alias("shares")
    )
    splits_by_key = map_from_entries(collect_list(struct(sort_key, "shares"))).alias(
        "_crowds"
    )
    hot_keys_df = splits_df.where("shares > 1").groupBy("_block").agg(splits_by_key)
    num_preceding_hot_keys = size(
        map_filter("_crowds", lambda hot_key, _: hot_key < sort_key)
    )
    salt = floor(tiebreaker / 2.0**64 * try_element_at("_crowds", sort_key))
    salted_block = struct(
        "_block", num_preceding_hot_keys.alias("passed"), salt.alias("share")
    )
    joined_df = lookup(blocks_df, broadcast(hot_keys_df), ["_block"])
    return joined_df.withColumn("_block", salted_block).drop("_crowds")
