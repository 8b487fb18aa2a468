"""Queries on the dated list exports."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import history, profiles
from rollcall.queries.dataset import Dataset


def snapshot_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export dates that are incomplete enough for a sync to wrongly deactivate members."""
    return history.check_export_completeness(_load_snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full exports into a change feed of members joining, leaving and returning."""
    return history.get_membership_changes(_load_snapshots(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous membership periods for each list and address."""
    return history.build_membership_periods(_load_snapshots(spark, data_dir))


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each contact's name and phone."""
    return history.build_contact_history(_load_snapshots(spark, data_dir))


def all_lists_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each list's members as joined, stayed or left since its last export."""
    data = Dataset(spark, data_dir)
    return history.reconcile_lists(data.pages(), data["list_snapshots"])


def approx_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct address count across all exports, per list and overall."""
    return profiles.estimate_distinct_addresses(_load_snapshots(spark, data_dir))


def approx_hot_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, names and phones frequent enough to cause false matches as join keys."""
    return profiles.find_hot_match_keys(_load_snapshots(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate export delivery delays to determine how long a sync should wait for late data."""
    return profiles.estimate_delivery_delays(_load_snapshots(spark, data_dir))


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["list_snapshots"]
