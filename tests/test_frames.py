import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from rollcall.operators import frames
from rollcall.operators.frames import create_small_df
from rollcall.operators.ordering import (
    add_following_min,
    replicate_with_row_numbers,
    add_row_number,
    add_running_sum,
)
from tests.brute_force import nulls_first
from tests.helpers import bag


def test_union_distinct_fills_missing_columns(spark):
    first_df = create_small_df(spark, [(1, "x"), (1, "x")], "a int, b string")
    second_df = create_small_df(spark, [("y", 1)], "c string, a int")
    union_df = frames.union_distinct([first_df, second_df, first_df])
    assert union_df.columns == ["a", "b", "c"]
    assert bag(union_df) == bag([(1, "x", None), (1, None, "y")])
    with pytest.raises(ValueError):
        frames.union_distinct([])


def test_subtract_rows_matches_on_id_column(spark):
    df = create_small_df(spark, [(0, "x"), (1, "x"), (2, "y")], "id int, v string")
    rejected_df = create_small_df(
        spark, [(1, "z"), (1, "z"), (9, "y")], "id int, v string"
    )
    assert bag(frames.subtract_rows(df, rejected_df, "id")) == bag([(0, "x"), (2, "y")])


def test_have_same_rows_counts_duplicates_and_ignores_order(spark):
    def create_df(*values):
        return create_small_df(spark, [(value,) for value in values], "v int")

    assert frames.have_same_rows(create_df(1, None, 1), create_df(None, 1, 1))
    assert not frames.have_same_rows(create_df(1, None, 1), create_df(1, None, None))


def test_dotted_and_mixed_case_column_names_are_supported(spark):
    df = frames.strip_strings(
        create_small_df(spark, [(" x\n", 1)], "`a.b` string, extra int")
    )
    target_schema = StructType.fromDDL("flag int, `A.b` string, later date")
    assert frames.project_to_schema(df, target_schema, {"flag": 1}).collect() == [
        (1, "x", None)
    ]


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    df = create_small_df(
        spark, [("a", 95_001), ("a", 2), (None, 1), ("b", 0)], "v string, n bigint"
    )
    replicated_df = replicate_with_row_numbers(df, "n", ["v"], "id", start=5)
    assert bag(replicated_df) == bag(
        [(None, 5), *(("a", 6 + n) for n in range(95_003))]
    )
    assert (
        replicated_df.where("v = 'a'").select(spark_partition_id()).distinct().count()
        > 2
    )


def test_replicated_rows_are_numbered_across_partitions_without_being_materialized(
    spark, scratch_folders
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).selectExpr("-id AS v", "id % 5 AS n")
    expected = [-v for v in reversed(range(300)) for _ in range(v % 5)]
    replicated_df = replicate_with_row_numbers(df, "n", ["v"], "id").select("id", "v")
    assert sorted(replicated_df.collect()) == list(enumerate(expected))
    assert [spark.read.parquet(str(folder)).count() for folder in scratch_folders] == [
        240
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_code_point_order_with_nulls_first(spark, partitions):
    values = random.Random(1).choices([None, "", "Z", "a", "é", "￮", "😀"], k=200)
    df = create_small_df(spark, [(value,) for value in values], "v string").repartition(
        partitions
    )
    numbered_df = add_row_number(df, ["v"], "n", start=10).select("n", "v")
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(values, key=nulls_first), 10)
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 8_000, numPartitions=8).select((col("id") < 0).alias("v"))
    numbered_df = add_row_number(df, ["v"], "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(8_000))
    assert len(numbered_df.inputFiles()) > 4


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-50, 200), 150)) + [
        2**62 + n for n in range(50)
    ]
    groups = ["a", "a", "b", None]
    values = [None, *range(99)]
    rows = [(pos, rng.choice(groups), rng.choice(values)) for pos in positions]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "at bigint, g string, v int"
    )

    global_sum_df = add_running_sum(df, "v", "before", order="at").select(
        "at", "before"
    )
    assert bag(global_sum_df) == bag(
        zip(positions, accumulate((v or 0 for *_, v in rows), initial=0))
    )
    assert bag(add_running_sum(df, "v", "before", order="at", by=["g"])) == bag(
        (
            pos,
            g,
            v,
            sum(
                prev_v or 0
                for prev_pos, prev_g, prev_v in rows
                if prev_g == g and prev_pos < pos
            ),
        )
        for pos, g, v in rows
    )
    non_null_rows = [row for row in rows if row[2] is not None]
    assert bag(add_following_min(df, col("v"), "least", order="at", by=["g"])) == bag(
        (
            pos,
            g,
            v,
            min(
                (
                    next_v
                    for next_pos, next_g, next_v in non_null_rows
                    if next_g == g and next_pos > pos
                ),
                default=None,
            ),
        )
        for pos, g, v in rows
    )
