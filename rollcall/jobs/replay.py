"""Backfill missed runs by applying dated exports in chronological order.

Each date is committed atomically with the table's high-water mark. An interrupted replay
therefore resumes from the next date, and rerunning a completed replay is a no-op.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollcall.jobs.sync import (
    DEFAULT_NAMES,
    TableNames,
    last_applied,
    mark_applied,
    sync_roster_table,
    sync_team_strictly,
)
from rollcall.plans.contacts import (
    SYNCED_LISTS,
    TEAM_GROUP,
    dated_contacts,
    filter_by_group,
)
from rollcall.sources.scratch import scratch_folder
from rollcall.sources.warehouse import Transaction, WarehouseVersion, Warehouse

# Staging table for contacts that have yet to be applied, partitioned by date.
PENDING_CONTACTS_TABLE = "waiting_contacts"

Sync = Callable[[Transaction, DataFrame], dict[str, int]]

log = logging.getLogger(__name__)


def replay_roster(
    warehouse: Warehouse,
    snapshots: DataFrame,
    names: TableNames = DEFAULT_NAMES,
    lists: Mapping[str, int] = SYNCED_LISTS,
) -> None:
    """Sync the roster with every export that is newer than the last one applied."""
    sync_fn = partial(sync_roster_table, names=names)
    _replay_history(warehouse, names.roster, dated_contacts(snapshots, lists), sync_fn)


def replay_team(
    warehouse: Warehouse,
    snapshots: DataFrame,
    names: TableNames = DEFAULT_NAMES,
    lists: Mapping[str, int] = SYNCED_LISTS,
) -> None:
    """Backfill the team table in strict mode, assigning ids and initials in the order members joined."""
    contacts = filter_by_group(
        dated_contacts(snapshots, lists, keep_nulls=True), TEAM_GROUP
    )
    _replay_history(
        warehouse, names.team, contacts, partial(sync_team_strictly, names=names)
    )


def hold(txn: Transaction, contacts: DataFrame) -> None:
    """Append contacts to the pending table, partitioned by snapshot date."""
    txn.append(
        PENDING_CONTACTS_TABLE, contacts, part=col("snapshot_date").cast("string")
    )


def sync_pending_dates(
    warehouse: Warehouse,
    table: str,
    staging: WarehouseVersion,
    dates: Iterable[str],
    sync_fn: Sync,
) -> None:
    """Run and commit one sync for each pending date that has not been applied."""
    for date in sorted(dates):
        with warehouse.transaction() as txn:
            if date > last_applied(txn, table):
                counts = sync_fn(
                    txn,
                    staging.read(PENDING_CONTACTS_TABLE, [date]).drop("snapshot_date"),
                )
                mark_applied(txn, table, date)
                log.info("Applied the export of %s to %s: %s", date, table, counts)


def _replay_history(
    warehouse: Warehouse, table: str, contacts: DataFrame, sync_fn: Sync
) -> None:
    """Sync each unapplied date, partitioning the history first so it is scanned only once."""
    if last_applied_date := last_applied(warehouse.latest(), table):
        contacts = contacts.where(
            col("snapshot_date") > lit(last_applied_date).cast("date")
        )
    staging_dir = scratch_folder(warehouse.spark, "replay")
    try:
        with Warehouse(warehouse.spark, staging_dir.path).transaction() as staging:
            hold(staging, contacts)
        sync_pending_dates(
            warehouse, table, staging, staging.parts(PENDING_CONTACTS_TABLE), sync_fn
        )
    finally:
        staging_dir.remove()
