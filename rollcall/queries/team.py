"""Queries that update and report on the team table."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions import people
from rollcall.jobs import replay, sync
from rollcall.operators import frames
from rollcall.plans import team
from rollcall.plans.contacts import TEAM_GROUP, filter_by_group
from rollcall.queries.dataset import Dataset
from rollcall.sources.scratch import staged


def team_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new members with initials and IDs; deactivate unlisted members of managed teams."""
    data = Dataset(spark, data_dir)
    with staged(data.contacts()) as contacts_df:
        return data.publish("team", team.sync_team(data["team"], contacts_df))


def team_sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the team table, deduplicating new members and never matching on null emails."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse("team")
    with warehouse.transaction() as txn:
        sync.sync_team_strictly(txn, data.contacts(keep_nulls=True))
    return warehouse.read("team")


def team_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every dated export to the team table, oldest first."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse("team")
    replay.replay_team(warehouse, data["list_snapshots"])
    return warehouse.read("team")


def team_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new members to the team table and return only the inserted rows."""
    data = Dataset(spark, data_dir)
    with data.warehouse("team").transaction() as txn:
        return txn.append(
            "team", team.build_new_rows(txn.read("team"), data.contacts())
        )


def team_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team table with unlisted members of managed teams marked inactive."""
    data = Dataset(spark, data_dir)
    return team.deactivate(data["team"], data.contacts())


def team_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, joiners and leavers per team for one sync, with a grand total."""
    data = Dataset(spark, data_dir)
    return team.compute_turnover(data["team"], data.contacts())


def team_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive team members who are back on the list; the sync never reactivates them."""
    data = Dataset(spark, data_dir)
    return team.find_returning_members(data["team"], data.contacts(keep_nulls=True))


def unique_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign initials so that they are unique across the team table."""
    return team.assign_unique_initials(Dataset(spark, data_dir)["team"])


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows eligible for deactivation: the active members of managed teams."""
    return frames.filter_in_scope(
        Dataset(spark, data_dir)["team"], team.DEFAULT_POLICY.managed_scope
    )


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team table with phones updated from listed contacts, matched on email."""
    data = Dataset(spark, data_dir)
    return team.refresh_phones(data["team"], data.contacts())


def resolve_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initials each member of the team's list would be assigned if inserted now."""
    data = Dataset(spark, data_dir)
    members_df = _listed(data).select("email", "first_name", "last_name")
    return team.resolve_initials(members_df, data["team"])


def initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of the team's list by their two- and three-letter initials."""
    short_form, long_form = (
        people.initials("first_name", "last_name", num_letters)
        for num_letters in (1, 2)
    )
    grouped = _listed(Dataset(spark, data_dir)).groupBy(short_form, long_form)
    return grouped.count().toDF("short_form", "long_form", "members")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and former full names used to match list members to the team table."""
    full_names_df = team.with_full_names(_listed(Dataset(spark, data_dir)))
    return full_names_df.select("email", "full_name", "former_full_name")


def _listed(data: Dataset) -> DataFrame:
    return filter_by_group(data.contacts(), TEAM_GROUP)
