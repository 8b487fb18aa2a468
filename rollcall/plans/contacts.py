"""Extract *contacts*, the cleaned members of the two synced lists, from a directory export."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, when

from rollcall.functions.people import clean_email, clean_phone, maiden_name
from rollcall.functions.text import fold

# Values of ``table_type``, which identifies the target table for a contact's list.
ROSTER_GROUP = 0
TEAM_GROUP = 1

# The directory's entry type for mailing lists, and the lists that are synced by default.
LIST_TYPE = "EX"
SYNCED_LISTS = {"strategic": ROSTER_GROUP, "CostAssurance": TEAM_GROUP}


def explode_members(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per member, with its position and the page-level columns.

    Null elements represent non-user members, such as nested lists, and are skipped.
    """
    page_columns = pages.drop("members", "sublists").columns
    return (
        pages.select(*page_columns, posexplode("members").alias("member_pos", "member"))
        .where(col("member").isNotNull())
        .select(*page_columns, "member_pos", "member.*")
    )


def filter_mailing_lists(entries: DataFrame) -> DataFrame:
    """Keep the pages or member rows that belong to a named mailing list."""
    return entries.where(
        (col("entry_type") == LIST_TYPE) & col("entry_name").isNotNull()
    )


def with_normalized_address(members: DataFrame) -> DataFrame:
    """Keep the rows whose email contains ``@`` and add the normalized email as ``address``."""
    return members.where(col("email").contains("@")).withColumn(
        "address", fold("email")
    )


def tag_groups(
    entries: DataFrame,
    groups: Mapping[str, int] = SYNCED_LISTS,
    entry_type: str = LIST_TYPE,
) -> DataFrame:
    """Filter entries to the given lists by exact name match and add their ``table_type``."""
    name = col("entry_name")
    table_type = coalesce(
        *[when(name == list_name, tag) for list_name, tag in groups.items()]
    )
    filtered_df = entries.where(
        (col("entry_type") == entry_type) & name.isin(list(groups))
    )
    return filtered_df.withColumn("table_type", table_type)


def normalize_contacts(
    members: DataFrame, carry: Sequence[str] = ("table_type",), keep_nulls: bool = False
) -> DataFrame:
    """Select the ``carry`` columns and the five contact fields in the target tables' format."""
    return members.select(
        *carry,
        clean_email("email", keep_nulls).alias("email"),
        "first_name",
        maiden_name("display_name").alias("maiden_name"),
        "last_name",
        clean_phone("phone", keep_nulls).alias("phone"),
    )


def extract_contacts(
    pages: DataFrame, groups: Mapping[str, int] = SYNCED_LISTS, keep_nulls: bool = False
) -> DataFrame:
    """Extract the contacts from one address book export, keeping duplicates."""
    return normalize_contacts(
        explode_members(tag_groups(pages, groups)), keep_nulls=keep_nulls
    )


def dated_contacts(
    snapshots: DataFrame,
    groups: Mapping[str, int] = SYNCED_LISTS,
    keep_nulls: bool = False,
) -> DataFrame:
    """Extract contacts with their ``snapshot_date`` from a table or stream of list exports."""
    passthrough_columns = ("snapshot_date", "table_type")
    return normalize_contacts(
        tag_groups(snapshots, groups), passthrough_columns, keep_nulls
    )


def filter_by_group(contacts: DataFrame, group: int) -> DataFrame:
    return contacts.where(col("table_type") == group)
