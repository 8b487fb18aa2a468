"""Incremental table writes whose cost scales with batch size rather than table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from rollcall.sources.scratch import staged
from rollcall.sources.warehouse import Transaction, WarehouseVersion

_LAYER_COLUMN = "_layer"
_NUM_HASH_PARTITIONS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each upsert appends its rows as a new layer, and reads return the latest row for each key.
    Once there are ``max_layers`` layers, they are compacted into one.
    """

    name: str
    keys: tuple[str, ...]
    max_layers: int = 8

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique in ``df``; null keys compare equal."""
        layer_key = f"{self.name}.newest_layer"
        num_layers = len(txn.folders(self.name)) if txn.has(self.name) else 0
        txn.marks[layer_key] = layer = txn.marks.get(layer_key, num_layers - 1) + 1
        txn.append(self.name, df.withColumn(_LAYER_COLUMN, lit(layer)))
        if layer + 1 >= self.max_layers:
            txn.replace(self.name, self.read(txn).withColumn(_LAYER_COLUMN, lit(0)))
            txn.marks[layer_key] = 0

    def read(self, version: WarehouseVersion) -> DataFrame:
        layers_df = version.read(self.name)
        value_columns = layers_df.drop(_LAYER_COLUMN, *self.keys).columns
        latest_values = [
            max_by(name, _LAYER_COLUMN).alias(name) for name in value_columns
        ]
        return layers_df.groupBy(*self.keys).agg(*latest_values)


def hash_partition(*keys: str) -> Column:
    """Hash the keys into one of a fixed number of partitions; equal keys share a partition."""
    return pmod(xxhash64(*keys), _NUM_HASH_PARTITIONS).cast("string")


def date_partition(date_column: str) -> Column:
    return col(date_column).cast("string")


def collect_partition_values(df: DataFrame, partition_col: Column) -> list[str]:
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def insert_if_absent(
    txn: Transaction,
    table: str,
    df: DataFrame,
    partition_col: Column,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Append one row per key not yet in the table and return those rows. Null keys compare equal.

    The key defaults to all columns. ``partition_col`` must be derived from the key, as only the
    partitions in the batch are read. Duplicates can arrive arbitrarily late, so no watermark
    could bound the state of a streaming deduplication.
    """
    keys = list(keys or df.columns)
    with staged(df.dropDuplicates(keys)) as new_df:
        if txn.has(table):
            existing_df = txn.read(
                table, collect_partition_values(new_df, partition_col)
            ).select(struct(*keys).alias("_seen"))
            new_df = new_df.join(
                existing_df, struct(*keys) == col("_seen"), "left_anti"
            )
        return txn.append(table, new_df, partition_col)
