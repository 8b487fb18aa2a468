"""Streaming jobs that maintain tables from out-of-order mailing list exports.

Exports can arrive days late or be redelivered, so no watermark is used. Late rows are never
dropped, and results do not depend on micro-batch boundaries or restarts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from rollcall import schemas
from rollcall.plans import history
from rollcall.plans.contacts import (
    SYNCED_LISTS,
    dated_contacts,
    filter_mailing_lists,
    with_normalized_address,
)
from rollcall.plans.profiles import delay_seconds
from rollcall.plans.roster import newcomers
from rollcall.sources.scratch import staged
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.streaming.runner import FileStreamSource, publish_batches
from rollcall.streaming.sinks import (
    KeyedTable,
    insert_if_absent,
    date_partition,
    hash_partition,
    collect_partition_values,
)

DATED_CONTACTS = "dated_contacts"
NEW_CONTACT_ALERTS = "newcomer_alerts"
DEPARTURES = "departures"
LATEST_CONTACTS = KeyedTable("latest_contacts", ("address",))
LIST_SIZES = KeyedTable("list_sizes", ("entry_name", "snapshot_date"))

_LAST_SEEN_TABLE = "last_sightings"
_COUNTED_ADDRESSES_TABLE = "counted_addresses"
_SECONDS_PER_HOUR = 3_600


def ingest_contacts(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    lists: Mapping[str, int] = SYNCED_LISTS,
) -> StreamingQuery:
    """Write cleaned members of the synced lists to ``DATED_CONTACTS``, deduplicated per date."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        insert_if_absent(txn, DATED_CONTACTS, batch_df, date_partition("snapshot_date"))

    contacts_df = dated_contacts(_read_snapshot_stream(warehouse, inbox), lists)
    return publish_batches(contacts_df, inbox, warehouse, DATED_CONTACTS, write_batch)


def alert_on_newcomers(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    roster_table: str = "roster",
    lists: Mapping[str, int] = SYNCED_LISTS,
) -> StreamingQuery:
    """Insert members with no roster match into ``NEW_CONTACT_ALERTS`` when first seen."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        distinct_contacts_df = batch_df.drop("snapshot_date", "phone").distinct()
        unmatched_df = newcomers(txn.read(roster_table), distinct_contacts_df)
        alerts_df = unmatched_df.select("email", "first_name", "last_name")
        insert_if_absent(
            txn, NEW_CONTACT_ALERTS, alerts_df, hash_partition(*alerts_df.columns)
        )

    contacts_df = dated_contacts(_read_snapshot_stream(warehouse, inbox), lists)
    return publish_batches(
        contacts_df, inbox, warehouse, NEW_CONTACT_ALERTS, write_batch
    )


def track_latest_contacts(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Upsert the latest name and phone for each address into ``LATEST_CONTACTS``."""
    latest_df = history.latest_contacts(_read_snapshot_stream(warehouse, inbox))
    return publish_batches(
        latest_df, inbox, warehouse, LATEST_CONTACTS.name, LATEST_CONTACTS.upsert
    )


def track_departures(
    warehouse: Warehouse, inbox: FileStreamSource, grace_days: int = 7
) -> StreamingQuery:
    """Maintain ``DEPARTURES``, the members who have been absent from a list for the grace period.

    A departure is retracted when the member returns or a late-arriving row closes the gap. Each
    new export extends the absence of every member missing from it, so a list's departures are
    recomputed from its last-seen records. Both tables are hash-partitioned by list, and a
    micro-batch reads and rewrites only the partitions it affects.
    """
    partition_col = hash_partition("entry_name")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with staged(batch_df) as current_df:
            affected_partitions = collect_partition_values(current_df, partition_col)
            if txn.has(_LAST_SEEN_TABLE):
                existing_df = txn.read(_LAST_SEEN_TABLE, affected_partitions)
                join_condition = [
                    existing_df[key].eqNullSafe(current_df[key])
                    for key in ("entry_name", "address")
                ]
                current_df = current_df.unionByName(
                    existing_df.join(current_df, join_condition, "left_anti")
                )
            txn.replace_parts(
                _LAST_SEEN_TABLE, current_df, partition_col, affected_partitions
            )
        departures_df = history.departures(
            txn.read(_LAST_SEEN_TABLE, affected_partitions), grace_days
        )
        txn.replace_parts(DEPARTURES, departures_df, partition_col, affected_partitions)

    last_seen_df = history.last_sightings(_read_snapshot_stream(warehouse, inbox))
    return publish_batches(last_seen_df, inbox, warehouse, DEPARTURES, write_batch)


def monitor_list_sizes(
    warehouse: Warehouse, inbox: FileStreamSource, late_hours: int = 48
) -> StreamingQuery:
    """Maintain row, distinct address and late row counts per list and date in ``LIST_SIZES``.

    The distinct count is exact: each micro-batch adds only addresses not seen in earlier batches.
    """
    keys = LIST_SIZES.keys

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        addresses_df = with_normalized_address(batch_df).select(*keys, "address")
        partition_col = date_partition("snapshot_date")
        new_addresses_df = insert_if_absent(
            txn, _COUNTED_ADDRESSES_TABLE, addresses_df, partition_col
        )
        batch_stats_df = batch_df.groupBy(*keys).agg(
            count("*").alias("row_count"),
            count_if(delay_seconds() >= late_hours * _SECONDS_PER_HOUR).alias(
                "late_rows"
            ),
            F.max("received_at").alias("last_received"),
        )
        new_address_counts_df = new_addresses_df.groupBy(*keys).agg(
            count("*").alias("addresses")
        )
        partial_aggs_df = batch_stats_df.unionByName(
            new_address_counts_df, allowMissingColumns=True
        )
        if txn.has(LIST_SIZES.name):
            existing_totals_df = LIST_SIZES.read(txn).join(
                batch_stats_df, list(keys), "left_semi"
            )
            partial_aggs_df = partial_aggs_df.unionByName(existing_totals_df)
        count_columns = ("row_count", "addresses", "late_rows")
        totals_df = partial_aggs_df.groupBy(*keys).agg(
            *[
                zeroifnull(F.sum(col_name)).alias(col_name)
                for col_name in count_columns
            ],
            F.max("last_received").alias("last_received"),
        )
        LIST_SIZES.upsert(txn, totals_df)

    snapshots_df = filter_mailing_lists(_read_snapshot_stream(warehouse, inbox))
    return publish_batches(snapshots_df, inbox, warehouse, LIST_SIZES.name, write_batch)


def _read_snapshot_stream(warehouse: Warehouse, inbox: FileStreamSource) -> DataFrame:
    return inbox.read(warehouse.spark, schemas.LIST_SNAPSHOTS)
