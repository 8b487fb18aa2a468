"""Reprocess quarantined contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.plans.rejects import CONTACT_FIELDS, LOADED, repair_contacts
from rollcall.sources.quarantine import (
    CONTACTS_BUCKET,
    quarantine_append,
    quarantine_drain,
)
from rollcall.sources.scratch import materialize
from rollcall.sources.warehouse import Transaction

REPAIRED_TABLE = "repaired_contacts"


def retry_rejected_contacts(txn: Transaction, table: str = REPAIRED_TABLE) -> DataFrame:
    """Drain the contacts bucket, load repaired records and re-quarantine the rest as one batch.

    All three steps run in one transaction, so no item is lost or ends up in both places. Return
    the outcome for each drained item.
    """
    outcomes_df = materialize(repair_contacts(quarantine_drain(txn, CONTACTS_BUCKET)))
    is_repaired = col("outcome") == LOADED
    txn.append(table, outcomes_df.where(is_repaired).select(*CONTACT_FIELDS))
    quarantine_append(
        txn, outcomes_df.where(~is_repaired).select("item"), CONTACTS_BUCKET
    )
    return outcomes_df.select("batch_id", "item_pos", "outcome", *CONTACT_FIELDS)
