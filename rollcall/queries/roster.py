"""Queries that update the roster: full syncs, their variants and individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollcall.functions import people
from rollcall.functions.text import exact
from rollcall.jobs import replay, sync
from rollcall.operators import frames
from rollcall.plans import roster
from rollcall.plans.contacts import ROSTER_GROUP, filter_by_group
from rollcall.queries.dataset import Dataset
from rollcall.sources.scratch import staged


def roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new contacts, link employee IDs, apply surname changes and update active flags."""
    data = Dataset(spark, data_dir)
    with staged(data.contacts()) as contacts_df:
        synced_df = roster.sync_roster(data["roster"], contacts_df, data["employees"])
        return data.publish("roster", synced_df)


def roster_sync_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the roster using exact matching, which is sensitive to case and trailing spaces."""
    data = Dataset(spark, data_dir)
    with staged(data.contacts()) as contacts_df:
        synced_df = roster.sync_roster(
            data["roster"], contacts_df, data["employees"], exact
        )
        return data.publish("roster", synced_df)


def roster_sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the roster from its own list only, never matching on null emails."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse("roster", "employees")
    with warehouse.transaction() as txn:
        sync.sync_roster_strictly(txn, data.contacts(keep_nulls=True))
    return warehouse.read("roster")


def roster_sync_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the sync on one export until the roster converges, for at most ten iterations."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse("roster", "employees")
    with warehouse.transaction() as txn:
        runs_with_changes = sync.sync_roster_until_stable(txn, data.contacts())
    return warehouse.read("roster").withColumn("changing_runs", lit(runs_with_changes))


def roster_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every dated export to the roster, oldest first."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse("roster", "employees")
    replay.replay_roster(warehouse, data["list_snapshots"])
    return warehouse.read("roster")


def roster_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sync and return the rows it would insert or update, with old and new values."""
    data = Dataset(spark, data_dir)
    return roster.build_change_set(
        roster.sync_with_trace(data["roster"], data.contacts(), data["employees"])
    )


def roster_upsert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts into the roster by name, updating the email and phone of matched rows."""
    data = Dataset(spark, data_dir)
    return data.publish(
        "roster", roster.upsert_details(data["roster"], data.contacts())
    )


def roster_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster plus the contacts that match no row by name, maiden name or email."""
    data = Dataset(spark, data_dir)
    return roster.insert_new_contacts(data["roster"], data.contacts())


def roster_link_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with employee IDs looked up by name."""
    data = Dataset(spark, data_dir)
    return roster.link_employees(data["roster"], data["employees"])


def roster_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with surname changes applied to active rows."""
    data = Dataset(spark, data_dir)
    return roster.rename(data["roster"], data.contacts())


def roster_reactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with inactive rows that match a listed contact marked active."""
    data = Dataset(spark, data_dir)
    return roster.reactivate(data["roster"], data.contacts())


def roster_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with active rows that match no listed contact marked inactive."""
    data = Dataset(spark, data_dir)
    return roster.deactivate(data["roster"], data.contacts())


def project_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all members of the roster's list to the roster schema for an initial load."""
    data = Dataset(spark, data_dir)
    members_df = filter_by_group(data.contacts(), ROSTER_GROUP)
    return frames.project_to_schema(members_df, data["roster"].schema, {"active": 1})


def lookup_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name used as each roster row's join key to the employees table."""
    name_columns = ("first_name", "maiden_name", "last_name")
    roster_df = Dataset(spark, data_dir)["roster"]
    return roster_df.select(
        *name_columns, people.lookup_name(*name_columns).alias("lookup_name")
    )
