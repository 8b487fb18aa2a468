"""Shared helpers for signature-based similarity joins."""

from pyspark.sql import DataFrame

from rollcall.operators.frames import repartition_evenly


def select_distinct_texts(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of a single-column DataFrame as ``text``.

    The result is evenly partitioned, ready for signature generation.
    """
    return repartition_evenly(df.toDF("text").dropna().distinct())


def join_signatures(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two ``(value, signature)`` DataFrames on signature, returning ``(left, right)`` pairs.

    Spark underestimates how much signatures multiply rows, so a sort-merge join is hinted to
    prevent a broadcast.
    """
    right_signatures = right.toDF("right", "signature").hint("merge")
    return (
        left.toDF("left", "signature")
        .join(right_signatures, "signature")
        .drop("signature")
    )
