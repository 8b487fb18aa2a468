"""Merge late, duplicate and out-of-order change events into key-value stores.

The table retains tombstones for deletes and clears alongside puts. Without them, a late put
would restore a key that was removed by a change with a higher ``seq``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.plans import settings
from rollcall.sources.warehouse import WarehouseVersion, Warehouse
from rollcall.streaming.runner import FileStreamSource, publish_batches
from rollcall.streaming.sinks import KeyedTable

MERGED_SETTINGS = "merged_settings"

_LATEST_CHANGES_TABLE = KeyedTable(MERGED_SETTINGS, settings.KEY_COLUMNS)


def follow_changes(
    warehouse: Warehouse, inbox: FileStreamSource, initial_table: str = "setting_store"
) -> StreamingQuery:
    """Upsert incoming changes into the stores, seeding them from ``initial_table`` on first run."""
    with warehouse.transaction() as txn:
        if not txn.has(MERGED_SETTINGS):
            initial_df = txn.read(initial_table).select(
                *settings.KEY_COLUMNS, "setting_value"
            )
            _LATEST_CHANGES_TABLE.upsert(txn, settings.store_to_changes(initial_df))
    latest_df = settings.get_latest_changes(
        inbox.read(warehouse.spark, schemas.SETTING_CHANGES)
    )
    return publish_batches(
        latest_df, inbox, warehouse, MERGED_SETTINGS, _LATEST_CHANGES_TABLE.upsert
    )


def current_settings(release: WarehouseVersion) -> DataFrame:
    """Return the current settings after applying all changes received so far."""
    return settings.get_current_settings(_LATEST_CHANGES_TABLE.read(release))
