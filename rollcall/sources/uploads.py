"""Helpers for loading DataFrames into warehouse or SQL database tables."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from rollcall.functions.columns import ColumnOrName, named
from rollcall.operators.ordering import add_row_number
from rollcall.sources.scratch import Scope


class TableStore(Protocol):
    """Common interface of ``Warehouse`` and ``Database``. Writes are atomic."""

    def read(self, table_name: str) -> DataFrame: ...

    def append(self, table_name: str, df: DataFrame) -> None: ...

    def replace(self, table_name: str, df: DataFrame) -> None: ...


def table_append(
    store: TableStore,
    table_name: str,
    df: DataFrame,
    order_by: Sequence[ColumnOrName] = (),
    index_label: str = "linenumber",
) -> None:
    """Append ``df`` to a table, creating the table if needed and failing on a schema mismatch.

    If ``order_by`` is given, each row gets its line number within the upload. An existing
    ``index_label`` column is preserved, so rows rejected upstream leave gaps in the numbering.
    """
    with Scope():
        if order_by and index_label not in df.columns:
            df = _with_index_column(df, order_by, index_label)
        store.append(table_name, df)


def table_replace(store: TableStore, table_name: str, df: DataFrame) -> None:
    """Overwrite a table's schema and data without adding an index. ``df`` may read that table."""
    store.replace(table_name, df)


def table_create(
    store: TableStore, table_name: str, df: DataFrame, order_by: Sequence[ColumnOrName]
) -> None:
    """Create or replace a table with a zero-based row number, ``index``, as its first column."""
    with Scope():
        store.replace(table_name, _with_index_column(df, order_by, "index"))


def _with_index_column(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_label: str
) -> DataFrame:
    return add_row_number(df, order_by, index_label).select(
        index_label, *map(named, df.columns)
    )
