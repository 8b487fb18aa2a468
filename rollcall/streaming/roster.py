"""Streaming roster sync from list exports that arrive in date order.

A sync treats a missing contact as a departure, so it must never run on a partial export. Rows for
each date are buffered until a later date arrives, which signals that the export is complete.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.jobs import replay
from rollcall.jobs.sync import (
    DEFAULT_NAMES,
    TableNames,
    last_applied,
    sync_roster_table,
)
from rollcall.plans.contacts import SYNCED_LISTS, dated_contacts
from rollcall.sources.quarantine import to_json_items, quarantine_append
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.streaming.runner import FileStreamSource, publish_batches

LATE_CONTACTS = "late_contacts"

_LATEST_DATE_KEY = f"{replay.PENDING_CONTACTS_TABLE}.newest_date"


def follow_exports(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    names: TableNames = DEFAULT_NAMES,
    lists: Mapping[str, int] = SYNCED_LISTS,
) -> StreamingQuery:
    """Sync and commit the roster once per snapshot date, as soon as its export is complete.

    Late contacts, whose date has already been applied, are quarantined under ``LATE_CONTACTS``.
    """

    def buffer_contacts(txn: Transaction, snapshots_df: DataFrame) -> None:
        date_col = col("snapshot_date").cast("string")
        min_date, max_date = snapshots_df.agg(F.min(date_col), F.max(date_col)).first()
        if min_date is None:
            return
        contacts_df = dated_contacts(snapshots_df, lists)
        applied_date = last_applied(txn, names.roster)
        if min_date <= applied_date:
            quarantine_append(
                txn,
                to_json_items(contacts_df.where(date_col <= applied_date)),
                LATE_CONTACTS,
            )
        replay.hold(txn, contacts_df.where(date_col > applied_date))
        txn.marks[_LATEST_DATE_KEY] = max(max_date, txn.marks.get(_LATEST_DATE_KEY, ""))

    snapshots_df = inbox.read(warehouse.spark, schemas.LIST_SNAPSHOTS)
    apply_pending = partial(_apply_pending_exports, warehouse, names, newest_too=False)
    return publish_batches(
        snapshots_df,
        inbox,
        warehouse,
        replay.PENDING_CONTACTS_TABLE,
        buffer_contacts,
        apply_pending,
    )


def flush_pending_exports(
    warehouse: Warehouse, names: TableNames = DEFAULT_NAMES
) -> None:
    """Apply all pending exports, treating the latest as complete. Call after the stream has ended."""
    _apply_pending_exports(warehouse, names, newest_too=True)


def _apply_pending_exports(
    warehouse: Warehouse, names: TableNames, newest_too: bool
) -> None:
    version = warehouse.latest()
    if not version.has(replay.PENDING_CONTACTS_TABLE):
        return
    pending_dates = version.parts(replay.PENDING_CONTACTS_TABLE)
    complete_dates = [
        date
        for date in pending_dates
        if newest_too or date < version.marks[_LATEST_DATE_KEY]
    ]
    sync_fn = partial(sync_roster_table, names=names)
    replay.sync_pending_dates(warehouse, names.roster, version, complete_dates, sync_fn)
    with warehouse.transaction() as txn:
        txn.drop_parts(replay.PENDING_CONTACTS_TABLE, complete_dates)
