"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot update Parquet in place, overwrite a table it is reading, or write two tables
atomically. Every write therefore goes to a new directory, and a small numbered manifest in
``releases/`` lists the directories that make up each table. A job's writes are invisible to
readers until its manifest is committed.

The manifest also stores progress markers (``marks``), such as the last export applied. Committing
progress and data together gives exactly-once processing across job restarts.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.operators.frames import create_empty_df
from rollcall.schemas import require_same_columns
from rollcall.sources.files import FileSystem, OwnFolder

_PARTITION_COLUMN = "rollcall_part"

# Number of appended directories in one generation that triggers compaction into the next.
_COMPACTION_FAN_IN = 8


class MissingTableError(LookupError):
    """Raised when a referenced table does not exist."""


class WarehouseVersion:
    """A consistent snapshot of all tables and progress markers."""

    def __init__(self, spark: SparkSession, number: int, manifest: dict[str, Any]):
        self.spark = spark
        self.number = number
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables: dict[str, Any] = manifest.get("tables", {})

    def has(self, table_name: str) -> bool:
        return table_name in self._tables

    def folders(self, table_name: str) -> dict[str, str | None]:
        """Map each of a table's directories to its partition value, or ``None`` if unpartitioned."""
        return self._table(table_name)["folders"]

    def parts(self, table_name: str) -> list[str]:
        return sorted(set(self.folders(table_name).values()) - {None})

    def schema(self, table_name: str) -> StructType:
        return StructType.fromJson(self._table(table_name)["schema"])

    def read(
        self, table_name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Later commits do not affect the result."""
        folders = self.folders(table_name).items()
        return self._scan(
            table_name,
            [
                path
                for path, part in folders
                if partitions is None or part in partitions
            ],
        )

    def to_json(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks})

    def _table(self, table_name: str) -> dict[str, Any]:
        if not self.has(table_name):
            raise MissingTableError(f"there is no table named {table_name!r}")
        return self._tables[table_name]

    def _scan(self, table_name: str, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema(table_name))
        return self.spark.read.schema(self.schema(table_name)).parquet(*paths)


class Transaction(WarehouseVersion):
    """The next warehouse version, visible only to the job writing it until committed."""

    def __init__(
        self, base_version: WarehouseVersion, filesystem: FileSystem, data_folder: str
    ):
        super().__init__(
            base_version.spark,
            base_version.number + 1,
            json.loads(base_version.to_json()),
        )
        self._files = filesystem
        self._data_folder = data_folder
        self._written: list[OwnFolder] = []

    def attach(self, table_name: str, path: str) -> None:
        """Register existing Parquet data as a table. The source data is never modified.

        The data is copied only if it uses Hive-style partitioning, since later appends would not
        follow that layout.
        """
        filesystem = FileSystem(self.spark, path)
        df = self.spark.read.parquet(path)
        if any("=" in child for child in filesystem.names(path)):
            self.replace(table_name, df)
        else:
            self._define(table_name, df.schema, {filesystem.absolute(path): None})

    def replace(
        self, table_name: str, df: DataFrame, part: Column | None = None
    ) -> None:
        """Create a table or overwrite its schema and data. ``df`` may read from that table.

        ``part`` computes each row's partition value, a short string of letters, digits and
        hyphens. Each partition can be read or dropped independently.
        """
        self._define(table_name, df.schema, self._write(df, part))

    def append(
        self, table_name: str, df: DataFrame, part: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and return the written rows.

        ``df`` must match the table's schema. Directories are compacted as they accumulate:
        n appends leave O(log n) directories per partition and rewrite each row O(log n) times.
        """
        if not self.has(table_name):
            self._define(table_name, df.schema, {})
        require_same_columns(df, self.schema(table_name), table_name)
        new_folders = self._write(df, part)
        self._add(table_name, new_folders, part, generation=0)
        return self._scan(table_name, new_folders)

    def replace_parts(
        self, table_name: str, df: DataFrame, part: Column, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        if self.has(table_name):
            self.drop_parts(table_name, partitions)
        self.append(table_name, df, part)

    def drop_parts(self, table_name: str, partitions: Collection[str]) -> None:
        self._forget(
            table_name,
            [
                path
                for path, part in self.folders(table_name).items()
                if part in partitions
            ],
        )

    def new_folder(self) -> str:
        """Create an empty directory that is deleted if the transaction is rolled back."""
        self._written.append(
            self._files.new_folder(self._data_folder, str(self.number))
        )
        return self._written[-1].path

    def discard(self) -> None:
        for folder in self._written:
            folder.remove()

    def _define(
        self, table_name: str, schema: StructType, folders: dict[str, str | None]
    ) -> None:
        self._tables[table_name] = {"schema": schema.jsonValue(), "folders": folders}

    def _add(
        self,
        table_name: str,
        folders: dict[str, str | None],
        part: Column | None,
        generation: int,
    ) -> None:
        generations = self._table(table_name).setdefault("generations", {})
        generations.update(dict.fromkeys(folders, generation))
        self.folders(table_name).update(folders)
        paths_by_partition = defaultdict(list)
        for path, partition_value in self.folders(table_name).items():
            if generations.get(path) == generation:
                paths_by_partition[partition_value].append(path)
        paths_to_compact = [
            path
            for paths in paths_by_partition.values()
            if len(paths) >= _COMPACTION_FAN_IN
            for path in paths
        ]
        if paths_to_compact:
            compacted_folders = self._write(
                self._scan(table_name, paths_to_compact), part
            )
            self._forget(table_name, paths_to_compact)
            self._add(table_name, compacted_folders, part, generation + 1)

    def _forget(self, table_name: str, paths: Collection[str]) -> None:
        for path in paths:
            del self.folders(table_name)[path]
            self._table(table_name).get("generations", {}).pop(path, None)

    def _write(self, df: DataFrame, part: Column | None) -> dict[str, str | None]:
        folder = self.new_folder()
        if part is None:
            df.write.mode("append").parquet(folder)
            return {folder: None}
        df.withColumn(_PARTITION_COLUMN, part).write.mode("append").partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        partition_dirs = self._files.names(folder, prefix=f"{_PARTITION_COLUMN}=")
        return {
            f"{folder}/{dir_name}": dir_name.partition("=")[2]
            for dir_name in partition_dirs
        }


class Warehouse:
    """A directory of versioned tables that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    def latest(self) -> WarehouseVersion:
        number = self._latest_number()
        manifest_json = (
            self._files.read_text(self._release_file(number)) if number else "{}"
        )
        return WarehouseVersion(self.spark, number, json.loads(manifest_json))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes as a single version, or roll them back if it raises.

        Raises ``FileExistsError`` if another writer has committed since the transaction began.
        """
        base_version = self.latest()
        txn = Transaction(base_version, self._files, f"{self.root}/data")
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        if txn.to_json() != base_version.to_json():
            pending_path = f"{self.root}/releases/pending-{uuid4().hex}"
            self._files.write_text(pending_path, txn.to_json())
            self._files.rename(pending_path, self._release_file(txn.number))

    def read(self, table_name: str) -> DataFrame:
        return self.latest().read(table_name)

    def replace(self, table_name: str, df: DataFrame) -> None:
        with self.transaction() as txn:
            txn.replace(table_name, df)

    def append(self, table_name: str, df: DataFrame) -> None:
        with self.transaction() as txn:
            txn.append(table_name, df)

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest version does not reference.

        These were superseded or orphaned by a killed job. The library never deletes them, but a
        retention job may do so while no other job is running.
        """
        manifest_json = self.latest().to_json()
        data_folder = f"{self.root}/data"
        return [
            f"{data_folder}/{name}"
            for name in self._files.names(data_folder)
            if name not in manifest_json
        ]

    def _release_file(self, number: int) -> str:
        return f"{self.root}/releases/{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest version number by binary search, to avoid listing every manifest.

        This relies on versions being numbered from 1 without gaps.
        """

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._release_file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)
