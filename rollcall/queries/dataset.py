"""Read input tables from a folder that stores each one as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.operators.encryption import KeyRing
from rollcall.plans.contacts import extract_contacts
from rollcall.sources.address_book import read_address_book
from rollcall.sources.scratch import scratch_folder
from rollcall.sources.warehouse import Warehouse


class Dataset:
    """Read-only access to the input tables of the predefined queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def pages(self, schema: str = schemas.ADDRESS_BOOK) -> DataFrame:
        return read_address_book(self.spark, self.path("address_book"), declared=schema)

    def contacts(self, keep_nulls: bool = False) -> DataFrame:
        return extract_contacts(self.pages(schemas.LIST_PAGES), keep_nulls=keep_nulls)

    def key_ring(self) -> KeyRing:
        return KeyRing(self["key_ring"])

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a warehouse in the scratch folder, seeded with the given input tables."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse").path)
        with warehouse.transaction() as txn:
            for table in tables:
                txn.attach(table, self.path(table))
        return warehouse

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Atomically write ``df`` as ``table`` in a new warehouse and read it back."""
        warehouse = self.warehouse()
        warehouse.replace(table, df)
        return warehouse.read(table)
