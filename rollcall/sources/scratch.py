"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike ``checkpoint()`` it also gives
the optimizer true sizes and lets later steps read only the columns they need.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import is_local
from rollcall.sources.files import FileSystem, OwnFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CURRENT_SCOPE: ContextVar["Scope | None"] = ContextVar("scratch_scope", default=None)


class Scope:
    """Context manager that drops the tables materialized inside it on exit, even on failure.

    Tables materialized outside any scope are retained until the application exits.
    """

    def __enter__(self) -> "Scope":
        self._tables: dict[OwnFolder, DataFrame] = {}
        self._outer = _CURRENT_SCOPE.get()
        _CURRENT_SCOPE.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _CURRENT_SCOPE.set(self._outer)
        for folder in self._tables:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Transfer ownership of a table materialized in this scope to the enclosing scope."""
        folder = self._release(df)
        if self._outer:
            self._outer._tables[folder] = df
        return df

    def drop(self, df: DataFrame) -> None:
        """Drop one of this scope's tables before the scope exits."""
        self._release(df).remove()

    def _release(self, df: DataFrame) -> OwnFolder:
        folder = next(
            folder for folder, tracked_df in self._tables.items() if tracked_df is df
        )
        del self._tables[folder]
        return folder


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create an empty directory shared by all executors and deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    folder = FileSystem(spark, checkpoint_dir).new_folder(
        checkpoint_dir, f"rollcall-{label}"
    )
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Eagerly write ``rows`` to temporary Parquet files and return a DataFrame that reads them."""
    return _write(rows, scratch_folder(rows.sparkSession, "table"), **parquet_options)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a new scope and yield the result."""
    with Scope():
        yield materialize(rows)


class AppendOnlyTable:
    """A temporary table that accumulates rows across iterations and is read in a single scan."""

    def __init__(self, first: DataFrame):
        self._spark = first.sparkSession
        self._schema = first.schema
        self._paths: list[str] = []
        self.add(first)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a DataFrame that reads only the appended rows."""
        folder = scratch_folder(self._spark, "table")
        self._paths.append(folder.path)
        return _write(rows, folder)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._paths)


def _write(rows: DataFrame, folder: OwnFolder, **parquet_options: str) -> DataFrame:
    try:
        rows.write.mode("append").options(**parquet_options).parquet(folder.path)
    except BaseException:
        folder.remove()
        raise
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    if scope := _CURRENT_SCOPE.get():
        scope._tables[folder] = materialized_df
    return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()
