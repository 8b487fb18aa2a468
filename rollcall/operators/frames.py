"""Utilities for creating, combining, filtering and reshaping DataFrames."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from rollcall.functions.columns import named
from rollcall.functions.text import Comparison, fold, strip
from rollcall.operators.lookup import anti_join
from rollcall.session import get_shuffle_partitions


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return project_to_schema(spark.range(0).select(), schema)


def is_empty(df: DataFrame, known_count: int | None = None) -> bool:
    return df.isEmpty() if known_count is None else known_count == 0


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls, and deduplicate."""
    if not dfs:
        raise ValueError("union_distinct needs at least one table")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).distinct()


def subtract_rows(df: DataFrame, excluded_df: DataFrame, id_col: str) -> DataFrame:
    """Remove rows whose id appears in ``excluded_df``.

    Identical rows with a different id are kept. Ids that are not in ``df`` are ignored.
    """
    return anti_join(df, excluded_df, [id_col])


def find_duplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows that duplicate a row with a lower id, comparing all other columns."""
    value_cols = [named(name) for name in df.columns if name != id_col]
    min_ids_df = df.groupBy(*value_cols).agg(F.min(id_col).alias(id_col))
    return df.join(min_ids_df.select(id_col), id_col, "left_anti")


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    count_diffs_df = signed_df.groupBy(*map(named, left_df.columns)).agg(
        F.sum("_sign").alias("_balance")
    )
    return count_diffs_df.where(col("_balance") != 0).isEmpty()


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: strip(named(name)) for name in string_cols})


def in_scope(
    allowed_values: Mapping[str, Collection[Any]], normalize: Comparison = fold
) -> Column:
    """Return a predicate that is true if each column has an allowed value. Nulls never match."""

    def is_allowed(name: str, values: Collection[Any]) -> Column:
        if any(isinstance(value, str) for value in values):
            return normalize(name).isin([normalize(lit(value)) for value in values])
        return col(name).isin(list(values))

    conditions = [is_allowed(name, values) for name, values in allowed_values.items()]
    return coalesce(reduce(and_, conditions, lit(True)), lit(False))


def filter_in_scope(
    df: DataFrame,
    allowed_values: Mapping[str, Collection[Any]],
    normalize: Comparison = fold,
) -> DataFrame:
    """Keep the rows that satisfy the ``in_scope`` predicate."""
    return df.where(in_scope(allowed_values, normalize))


def project_to_schema(
    source_df: DataFrame,
    target_schema: StructType,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select and cast columns to match ``target_schema``.

    Each column is taken from ``overrides`` if present, then from ``source_df``, and is otherwise
    null.
    """
    cols_by_name = {name.lower(): named(name) for name in source_df.columns}
    cols_by_name |= {
        name.lower(): lit(value) for name, value in (overrides or {}).items()
    }
    return source_df.select(
        [
            cols_by_name.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Hash-partition distinct rows across all shuffle partitions before a high fan-out step.

    Adaptive query execution sizes tasks by their input, so it would give that step too few tasks.
    """
    row_hash = xxhash64(*map(named, df.columns))
    return df.repartition(get_shuffle_partitions(df.sparkSession), row_hash)
