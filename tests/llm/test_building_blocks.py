from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, nullif

from rollcall.llm import varints
from rollcall.llm.arrays import prefix_scan
from rollcall.llm.bloom import might_contain
from rollcall.llm.tables import bounded_sample, add_start_offsets, stage
from tests.helpers import bag


def test_prefix_scan_handles_any_array_length(spark):
    arrays = [list(range(length)) for length in (0, 1, 2, 3, 4, 7, 8, 9, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    result_df = df.select(prefix_scan(col("values"), lambda left, right: left + right))
    assert [sums for (sums,) in result_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("id"))
    is_key = isnull("id") | (col("id") % 10 == 0)
    filtered_df = df.where(might_contain(df.where(is_key), "id"))
    counts = dict(filtered_df.groupBy(is_key).count().collect())
    assert counts[True] == 10_000 and counts[False] < 0.03 * 90_000


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(10_003).selectExpr("id", "nullif(id DIV 10000, 1) AS kind")
    sample_df = bounded_sample(df, 50, by=["kind"])
    assert bag(sample_df.select("kind")) == {(0,): 50, (None,): 3}
    assert bag(sample_df) == bag(bounded_sample(df.repartition(3), 50, by=["kind"]))


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**31 - 1))))
def test_varints_round_trip_and_small_values_use_one_byte(lists):
    packed = varints.pack(pa.array(lists, pa.list_(pa.int32())))
    assert varints.unpack(packed).to_pylist() == lists
    assert varints.unpack(packed[1:]).to_pylist() == lists[1:]
    expected_sizes = [
        sum(max(-(-n.bit_length() // 7), 1) for n in values) for values in lists
    ]
    assert [len(encoded) for encoded in packed.to_pylist()] == expected_sizes


def test_start_offsets_preserve_order_and_split_skewed_hashes_across_blocks(
    spark, scratch_folders
):
    skewed_hash_expr = (
        "if(id < 4000, id % 2 * 10, if(id < 4030, id - 4010, xxhash64(id)))"
    )
    df = spark.range(6000).selectExpr(
        f"{skewed_hash_expr} AS draw", "xxhash64(id) AS tie", "id % 7 AS size"
    )
    rows = sorted(
        add_start_offsets(df, "size", ["draw", "tie"], repeats=True).collect()
    )
    expected_offsets = accumulate((row["size"] for row in rows[:-1]), initial=0)
    assert len(rows) == 6000 and [row["start"] for row in rows] == list(
        expected_offsets
    )
    block_counts_df = (
        spark.read.parquet(str(scratch_folders[0])).groupBy("_block").count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 100


def test_stage_restores_session_config(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    stage(spark.range(1))
    assert spark.conf.get(conf_key) == original_value
