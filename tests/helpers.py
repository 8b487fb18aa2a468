"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def bag(rows):
    """Return the multiset of rows in a DataFrame, or in a list of tuples or dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(
        tuple(row.values() if isinstance(row, dict) else row) for row in rows
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    actual_rows = bag(result_df)
    expected_rows = bag(expected.to_pylist())
    assert (
        actual_rows == expected_rows
    ), f"extra rows {actual_rows - expected_rows}, missing rows {expected_rows - actual_rows}"


def attach(warehouse, data_dir, *tables):
    with warehouse.transaction() as txn:
        for table in tables:
            txn.attach(table, f"{data_dir}/{table}.parquet")


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
