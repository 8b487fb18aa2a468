import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, when

from rollcall.functions.text import exact
from rollcall.operators.frames import create_small_df
from rollcall.operators.matching import (
    MatchRule,
    anti_match_any,
    semi_match_any,
    update_from,
)
from rollcall.plans.audits import flag_roster_matches
from rollcall.plans.roster import sync_roster
from rollcall.queries.dataset import Dataset
from tests.brute_force import same
from tests.helpers import bag, get_final_plan

SCHEMA = "a string, b string, c string"
RULES = [
    MatchRule(("a", "b"), ("a", "b"), "c IS NOT NULL"),
    MatchRule(("a", "b"), ("a", "c")),
    MatchRule(("c",), ("c",)),
]
VALUE_STRATEGY = st.sampled_from(["x", "X ", " x", "y", "z", "", None])
ROWS_STRATEGY = st.lists(
    st.tuples(VALUE_STRATEGY, VALUE_STRATEGY, VALUE_STRATEGY), max_size=12
)


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large data: no auto-broadcast and 10 KB partition thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@settings(max_examples=8, deadline=None, database=None)
@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_semi_and_anti_match_are_complementary(spark, left, right):
    def matches(left_row, right_row):
        b_matches = (
            right_row[2] is not None and same(left_row[1], right_row[1])
        ) or same(left_row[1], right_row[2])
        return (same(left_row[0], right_row[0]) and b_matches) or same(
            left_row[2], right_row[2]
        )

    matched = bag(
        [
            left_row
            for left_row in left
            if any(matches(left_row, right_row) for right_row in right)
        ]
    )
    dfs = create_small_df(spark, left, SCHEMA), create_small_df(spark, right, SCHEMA)
    assert bag(semi_match_any(*dfs, RULES)) == matched
    assert bag(anti_match_any(*dfs, RULES)) == bag(left) - matched


def test_semi_match_supports_self_join(spark):
    df = create_small_df(
        spark, [("x", "y", None), ("y", "Z", None), ("z", None, None)], SCHEMA
    )
    rule = MatchRule(("b",), ("a",))
    assert bag(semi_match_any(df, df, [rule], compare=exact)) == bag([("x", "y", None)])


def test_update_takes_all_values_from_first_matching_row(spark):
    target_df = create_small_df(
        spark, [(key, "old", "old") for key in ("k", "K ", "m", None)], SCHEMA
    )
    source_df = create_small_df(
        spark, [("k", "2", "2"), ("k", None, None), (None, "3", "3")], SCHEMA
    )
    updated_df = update_from(
        target_df,
        source_df,
        MatchRule(("a",), ("a",)),
        assign=["b"],
        assign_unless_null={"c": "c"},
        order_by=["b"],
        where=col("a") != "K ",
        flag="hit",
    )
    unchanged_rows = [(key, "old", "old", False) for key in ("K ", "m", None)]
    assert bag(updated_df) == bag([("k", None, "old", True), *unchanged_rows])


def test_invalid_match_rules_are_rejected():
    with pytest.raises(ValueError, match="equally many"):
        MatchRule(("a", "b"), ("a",))
    with pytest.raises(ValueError, match="one direction"):
        RULES[0].flipped()


@pytest.mark.parametrize("match", [semi_match_any, anti_match_any])
def test_hot_key_triggers_skew_join_optimization(as_if_large, match):
    def create_skewed_df(hot_key):
        key = when(col("id") % 3 == 0, hot_key).otherwise(concat(lit(hot_key), "id"))
        df = as_if_large.range(0, 60_000, numPartitions=8)
        return df.select(
            *[key.alias(name) for name in "abc"], md5(F.bin("id")).alias("notes")
        )

    plan = get_final_plan(
        match(create_skewed_df("none"), create_skewed_df("n/a"), RULES)
    )
    assert plan.count("Join(skew=true)") == plan.count("Join") == 2


@pytest.mark.parametrize("match", [semi_match_any, anti_match_any])
def test_join_keys_are_not_broadcast(spark, match):
    df = spark.range(1_000).select(*[F.bin("id").alias(name) for name in "abc"])
    assert "Broadcast" not in get_final_plan(
        match(df, df.where("length(a) < 8"), RULES)
    )


def test_members_are_flagged_without_sorting(as_if_large):
    columns = [F.bin("id").alias(name) for name in ("email", "first_name", "last_name")]
    members_df = as_if_large.range(1_000).select(*columns)
    roster_df = as_if_large.range(300).select(*columns, (col("id") % 2).alias("active"))
    flagged_df = flag_roster_matches(members_df, roster_df)
    assert "Sort" not in get_final_plan(flagged_df)
    assert flagged_df.where("on_roster").count() == 150


def test_roster_sync_scans_employees_once_and_avoids_sort_merge_join(
    as_if_large, awkward_dir
):
    dataset = Dataset(as_if_large, awkward_dir)
    plan = get_final_plan(
        sync_roster(dataset["roster"], dataset.contacts(), dataset["employees"])
    )
    assert "SortMergeJoin" not in plan
    assert plan.count("ReadSchema: struct<employee_id:bigint,name:string>") == 1
