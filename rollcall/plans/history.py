"""Derive membership and contact history from dated list exports.

A person is keyed by *address*: an email containing ``@``, normalized for comparison. A list's
*exports* are the dates on which it has at least one row; membership changes only on those dates.

The sets and windows in this module hold at most one entry per calendar day, regardless of how
many rows a list or address has.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nullifzero,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from rollcall.functions.people import address
from rollcall.operators.lookup import semi_join, lookup
from rollcall.operators.matching import anti_match_any, semi_match_any
from rollcall.plans.contacts import (
    LIST_TYPE,
    ROSTER_GROUP,
    SYNCED_LISTS,
    TEAM_GROUP,
    explode_members,
    filter_mailing_lists,
    normalize_contacts,
    with_normalized_address,
)
from rollcall.plans.roster import CONTACT_TO_ROW_RULES, ROW_TO_CONTACT_RULES
from rollcall.session import estimate_sort_partitions
from rollcall.sources.scratch import materialize

_DETAIL_COLUMNS = ("first_name", "last_name", "phone")


def check_export_completeness(
    snapshots: DataFrame,
    min_ratio: float = 0.5,
    groups: Mapping[str, int] = SYNCED_LISTS,
) -> DataFrame:
    """Report per date whether a sync would run and whether an incomplete list puts it at risk.

    Syncing an incomplete list would deactivate people. A list is incomplete if it is missing
    or smaller than ``min_ratio`` times its last non-zero size.
    """

    def count_contacts(group: int) -> Column:
        names = [name for name, tag in groups.items() if tag == group]
        return count_if(
            (col("entry_type") == LIST_TYPE) & col("entry_name").isin(names)
        )

    prior_window = Window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    would_run = col("roster_contacts") + col("team_contacts") > 0

    def is_at_risk(size: Column) -> Column:
        previous_size = last(nullifzero(size), ignorenulls=True).over(prior_window)
        return would_run & (
            (size == 0) | (size < zeroifnull(previous_size) * min_ratio)
        )

    daily_counts = snapshots.groupBy("snapshot_date").agg(
        count_contacts(ROSTER_GROUP).alias("roster_contacts"),
        count_contacts(TEAM_GROUP).alias("team_contacts"),
    )
    return daily_counts.withColumns(
        {
            "would_run": would_run,
            "roster_at_risk": is_at_risk(col("roster_contacts")),
            "team_at_risk": is_at_risk(col("team_contacts")),
        }
    )


def build_membership_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive exports in which a list contains an address."""
    return _compute_membership_periods(snapshots).drop("absent_on", "is_first")


def get_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Return the joined, left and returned events between each list's consecutive exports."""
    start_event = struct(
        col("first_seen").alias("snapshot_date"),
        col("absent_on").alias("previous_date"),
        when(col("is_first"), "joined").otherwise("returned").alias("change"),
    )
    end_event = struct(
        col("left_on").alias("snapshot_date"),
        col("last_seen").alias("previous_date"),
        lit("left").alias("change"),
    )
    return (
        _compute_membership_periods(snapshots)
        .select("entry_name", "address", inline(array(start_event, end_event)))
        .dropna(subset=["snapshot_date", "previous_date"])
        .select("entry_name", "snapshot_date", "address", "previous_date", "change")
    )


def build_contact_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each address's name and phone across all lists.

    Selecting each day's version requires a sort, and exports compress so well that one file split
    is too large to sort, so the data is first repartitioned based on its row count. Rows are
    pre-aggregated per split before being grouped by address, so that a shared mailbox does not
    skew a single task.
    """
    num_partitions = estimate_sort_partitions(snapshots.sparkSession, snapshots.count())
    address_window = Window.partitionBy("address").orderBy("valid_from")
    daily_versions = (
        with_normalized_address(snapshots)
        .select("address", "snapshot_date", "received_at", *_DETAIL_COLUMNS)
        .withColumn("split", spark_partition_id())
        .repartition(num_partitions, "address", "split")
        .groupBy("address", col("snapshot_date").alias("valid_from"), "split")
        .agg(F.min(_details_sort_key()).alias("newest"))
        .repartition(num_partitions, "address")
        .groupBy("address", "valid_from")
        .agg(F.min("newest")["details"].alias("version"))
        .withColumn("previous", lag("version").over(address_window))
    )
    same_surname = col("version.last_name").eqNullSafe(col("previous.last_name"))
    return daily_versions.where(~col("version").eqNullSafe(col("previous"))).select(
        "address",
        "valid_from",
        lead("valid_from").over(address_window).alias("valid_to"),
        "version.*",
        (col("previous").isNotNull() & ~same_surname).alias("surname_changed"),
    )


def latest_contacts(snapshots: DataFrame) -> DataFrame:
    """Return the latest name and phone for each address. Supports streaming input."""
    return (
        with_normalized_address(snapshots)
        .groupBy("address")
        .agg(
            _latest_details().alias("version"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .select("address", "version.*", "first_seen", "last_seen")
    )


def last_sightings(snapshots: DataFrame) -> DataFrame:
    """Return ``last_seen`` per list and address, including nulls. Supports streaming input."""
    return (
        filter_mailing_lists(snapshots)
        .groupBy("entry_name", address("email").alias("address"))
        .agg(F.max("snapshot_date").alias("last_seen"))
    )


def departures(last_seen_df: DataFrame, grace_days: int = 7) -> DataFrame:
    """Keep ``last_sightings`` rows at least ``grace_days`` older than the list's latest export."""
    latest_exports = last_seen_df.groupBy("entry_name").agg(
        F.max("last_seen").alias("list_date")
    )
    return (
        lookup(last_seen_df.dropna(subset=["address"]), latest_exports, ["entry_name"])
        .withColumn("days_absent", datediff("list_date", "last_seen"))
        .where(col("days_absent") >= grace_days)
    )


def reconcile_lists(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Label members joined, stayed or left since each list's last export, by roster match rules."""
    pages = filter_mailing_lists(pages)
    snapshots = filter_mailing_lists(snapshots)
    list_key = ["entry_name"]
    latest_dates = snapshots.groupBy(list_key).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    # Materialize so Spark knows the actual size and can broadcast this if it fits,
    # which avoids shuffling the history.
    last_exports = materialize(semi_join(latest_dates, pages, list_key))

    def get_distinct_contacts(members: DataFrame) -> DataFrame:
        return (
            normalize_contacts(members, list_key, keep_nulls=True)
            .drop("phone")
            .distinct()
        )

    old_df = materialize(
        get_distinct_contacts(
            lookup(snapshots, last_exports, last_exports.columns, how="inner")
        )
    )
    new_df = materialize(
        get_distinct_contacts(explode_members(semi_join(pages, last_exports, list_key)))
    )
    current_df = semi_match_any(
        new_df, old_df, CONTACT_TO_ROW_RULES, "matched", within=list_key
    )
    current_df = current_df.withColumn(
        "change", when(col("matched"), "stayed").otherwise("joined")
    )
    removed_df = anti_match_any(old_df, new_df, ROW_TO_CONTACT_RULES, within=list_key)
    removed_df = removed_df.withColumn("change", lit("left"))
    output_columns = [
        "entry_name",
        "change",
        "email",
        "first_name",
        "maiden_name",
        "last_name",
    ]
    return current_df.select(output_columns).unionByName(
        removed_df.select(output_columns)
    )


def _latest_details() -> Column:
    """Aggregate to the latest details by export date, then arrival time, then lowest value."""
    return F.min(_details_sort_key())["details"]


def _details_sort_key() -> Column:
    latest_first = [-unix_date("snapshot_date"), -unix_micros("received_at")]
    return struct(*latest_first, struct(*_DETAIL_COLUMNS).alias("details"))


def _compute_membership_periods(snapshots: DataFrame) -> DataFrame:
    """Compute membership periods using gaps and islands.

    Each period includes the preceding export date and whether it is the address's first period
    on that list.
    """
    list_rows = filter_mailing_lists(snapshots)
    export_key = ["entry_name", "snapshot_date"]
    list_window = Window.partitionBy("entry_name").orderBy("snapshot_date")
    export_dates = (
        list_rows.select(*export_key)
        .distinct()
        .withColumns(
            {
                "number": row_number().over(list_window),
                "previous": lag("snapshot_date").over(list_window),
                "next": lead("snapshot_date").over(list_window),
            }
        )
    )
    memberships = (
        with_normalized_address(list_rows).select(*export_key, "address").distinct()
    )
    member_window = Window.partitionBy("entry_name", "address")
    missed_exports = col("number") - row_number().over(member_window.orderBy("number"))
    return (
        lookup(memberships, export_dates, export_key)
        .withColumn("missed", missed_exports)
        .groupBy("entry_name", "address", "missed")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            max_by("next", "number").alias("left_on"),
            count("*").alias("exports"),
            min_by("previous", "number").alias("absent_on"),
        )
        .withColumn("is_first", col("missed") == F.min("missed").over(member_window))
        .drop("missed")
    )
