"""Row numbers and running aggregates that never move a whole table or large group into one task.

Rows are range-partitioned into blocks. Each block is processed independently, and only one
summary row per block is carried across block boundaries.
"""

from collections.abc import Sequence
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from rollcall.functions.columns import ColumnOrName
from rollcall.operators.frames import repartition_evenly
from rollcall.operators.lookup import lookup
from rollcall.session import get_shuffle_partitions
from rollcall.sources.scratch import materialize

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# Window functions hash-partition the blocks, so several blocks per partition balance the load.
# The cap keeps the quantile sketch that finds the block boundaries small.
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 10_000

_COPIES_PER_CHUNK = 10_000


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col`` with gapless row numbers in the given order, beginning at ``start``.

    Ties get consecutive numbers. They may span several blocks, split by input partition, so large
    numbers of identical rows do not cause skew. The sorted rows are materialized before they are
    counted because range partition boundaries are non-deterministic.
    """
    blocks = _stage_sorted_blocks(df, order_by, output_col)
    offset = _compute_block_offsets(blocks, lit(1)) + start
    return blocks.withColumn(output_col, offset + col(output_col)).drop("_block")


def replicate_with_row_numbers(
    df: DataFrame,
    count_col: str,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Replicate each row ``count_col`` times and number the result as ``add_row_number`` does.

    Each row is assigned its number range before it is exploded, so the copies are never sorted or
    shuffled. Rows are exploded in chunks, so even one with a huge count is spread over many tasks.
    """
    count = col(count_col)
    row_number = col(output_col)
    blocks = _stage_sorted_blocks(df.where(count > 0), order_by, output_col)
    local_offset = zeroifnull(
        F.sum(count).over(_preceding_rows_window(["_block"], row_number.asc()))
    )
    ranges = blocks.withColumn(
        output_col, _compute_block_offsets(blocks, count) + local_offset + start
    )
    ranges = ranges.withColumn("_last", row_number + count - 1).drop(
        "_block", count_col
    )
    chunks = ranges.withColumn(
        output_col, explode(sequence(output_col, "_last", lit(_COPIES_PER_CHUNK)))
    )
    row_numbers = sequence(
        output_col, least("_last", row_number + _COPIES_PER_CHUNK - 1)
    )
    return (
        repartition_evenly(chunks)
        .withColumn(output_col, explode(row_numbers))
        .drop("_last")
    )


def add_running_sum(
    df: DataFrame, value_col: str, output_col: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer ``value_col`` over the group's preceding rows.

    ``order`` must be a unique, non-null numeric column. Null group keys are treated as equal.
    """
    blocks = _assign_range_blocks(df, order)
    local_sum = F.sum(value_col).over(
        _preceding_rows_window([*by, "_block"], asc(order))
    )
    partial_sums = blocks.withColumn(output_col, local_sum)
    if by:
        block_totals = blocks.groupBy(*by, "_block").agg(
            F.sum(value_col).alias("_total")
        )
        carry = F.sum("_total").over(_preceding_rows_window(by, asc("_block")))
        partial_sums = _join_block_carry(partial_sums, block_totals, carry, by)
    else:
        partial_sums = partial_sums.withColumn(
            "_carry", _compute_block_offsets(blocks, col(value_col))
        )
    running_sum = zeroifnull(output_col) + zeroifnull("_carry")
    return partial_sums.withColumn(output_col, running_sum).drop("_block", "_carry")


def add_following_min(
    df: DataFrame, value: Column, output_col: str, order: str, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with the minimum non-null ``value`` over the group's following rows.

    ``order`` must be a unique, non-null numeric column. Null group keys are treated as equal.
    """
    blocks = _assign_range_blocks(df, order)
    block_mins = blocks.groupBy(*by, "_block").agg(F.min(value).alias("_total"))
    carry = F.min("_total").over(_preceding_rows_window(by, desc("_block")))
    local_min = F.min(value).over(_preceding_rows_window([*by, "_block"], desc(order)))
    partial_mins = _join_block_carry(
        blocks.withColumn(output_col, local_min), block_mins, carry, by
    )
    return partial_mins.withColumn(output_col, least(output_col, "_carry")).drop(
        "_block", "_carry"
    )


def _stage_sorted_blocks(
    df: DataFrame, order_by: Sequence[ColumnOrName], position_col: str
) -> DataFrame:
    """Sort and materialize the rows, adding each one's ``_block`` and its position within it."""
    return materialize(
        df.withColumn("_block", spark_partition_id())
        .repartitionByRange(*order_by, "_block")
        .sortWithinPartitions(*order_by)
        .withColumn("_block", spark_partition_id())
        .withColumn(
            position_col, monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )


def _join_block_carry(
    df: DataFrame, block_aggs: DataFrame, carry: Column, by: Sequence[str]
) -> DataFrame:
    carry_df = block_aggs.select(*by, "_block", carry.alias("_carry")).dropna(
        subset=["_carry"]
    )
    return lookup(df, carry_df, [*by, "_block"], nulls_match=True)


def _preceding_rows_window(partition_by: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_blocks(df: DataFrame, order: str) -> DataFrame:
    """Add ``_block``, which buckets the rows into ascending ``order`` ranges of similar size."""
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    quantiles = df.approxQuantile(
        order, [i / num_blocks for i in range(num_blocks)], 0.5 / num_blocks
    )
    splits = [-inf, *sorted(set(quantiles or [0.0])), inf]
    blocks = Bucketizer(splits=splits, inputCol=order, outputCol="_bucket").transform(
        df
    )
    return blocks.withColumn("_block", col("_bucket").cast("int")).drop("_bucket")


def _compute_block_offsets(blocks: DataFrame, value: Column) -> Column:
    """Return a column with the sum of ``value`` over all preceding blocks.

    Collects one total per block to the driver. The number of blocks depends on configuration,
    not on data volume.
    """
    totals = dict(blocks.groupBy("_block").agg(F.sum(value)).collect())
    ordered_totals = [totals.get(block) or 0 for block in range(max(totals, default=0))]
    return get(lit(np.cumsum([0, *ordered_totals])), "_block")
