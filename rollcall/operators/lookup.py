"""Skew-tolerant many-to-one join that the other operators build on.

Directory data is heavily skewed by hot keys such as placeholder emails, shared mailboxes or one
huge list. The lookup side is therefore always reduced to one row per key first, which partial
aggregation does without skew. Adaptive query execution (AQE) then splits the hot keys that remain
on the probe side.

Spark splits a skewed join only if both sides come directly from a shuffle. With ``=`` it would
reuse the aggregate's partitioning and leave the hot key in one task. The null-safe ``<=>``
partitions on different expressions, which forces the lookup-side shuffle that allows the split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rollcall.functions.columns import ColumnOrName, as_column
from rollcall.session import get_shuffle_partitions

# Maps each lookup-side key column to its probe-side expression; a list if the names are the same.
JoinKeys = Mapping[str, ColumnOrName] | Sequence[str]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which must have unique keys, onto ``df``."""
    key_mapping = keys if isinstance(keys, Mapping) else {key: key for key in keys}
    left_keys = {
        f"_probe{i}": as_column(probe) for i, probe in enumerate(key_mapping.values())
    }
    right_keys = {key: f"_entry{i}" for i, key in enumerate(key_mapping)}
    predicates = [
        f"{left} <=> {right}" for left, right in zip(left_keys, right_keys.values())
    ]
    if not nulls_match:
        predicates += [f"{right} IS NOT NULL" for right in right_keys.values()]
    condition = expr(" AND ".join(predicates))
    joined = df.withColumns(left_keys).join(
        lookup_df.withColumnsRenamed(right_keys), condition, how
    )
    return joined.drop(*left_keys, *right_keys.values())


def flag_present(
    df: DataFrame, other: DataFrame, keys: JoinKeys, flag: str
) -> DataFrame:
    """Add a non-null boolean column ``flag`` that is true if the row's key exists in ``other``."""
    distinct_keys = other.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup(df, distinct_keys, keys).fillna(False, [flag])


def semi_join(df: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in ``other``, tolerating skew on both sides."""
    return lookup(df, other.select(*keys).distinct(), keys, how="inner")


def anti_join(df: DataFrame, other: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, tolerating skew on both sides."""
    return (
        flag_present(df, other, keys, "_present").where("NOT _present").drop("_present")
    )


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, block_size: int = 128
) -> DataFrame:
    """Inner join two DataFrames of distinct rows on a key that may be skewed on both sides.

    AQE sizes tasks by their input and cannot see a key's join fan-out. Each side of a key is
    therefore salted into blocks of about ``block_size`` rows, and every pair of blocks is joined
    separately.
    """

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = lookup(df, block_counts, [key]).fillna(
            1, [salt_col, other_salt_col]
        )
        replicated = with_counts.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        salted = replicated.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    join_keys = [key, "_left", "_right"]
    tagged = left.select(key, lit(1), lit(0)).union(right.select(key, lit(0), lit(1)))
    count_exprs = (ceil(F.sum(side) / block_size).alias(side) for side in join_keys[1:])
    block_counts = (
        tagged.toDF(*join_keys)
        .groupBy(key)
        .agg(*count_exprs)
        .where("_left * _right > 1")
    )
    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left").hint("merge"), join_keys
    )
    return joined.drop("_left", "_right")
