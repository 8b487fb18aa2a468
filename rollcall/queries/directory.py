"""Queries on the address book: its members, their cleaned values, and its lists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, count, size

from rollcall.functions import people
from rollcall.plans import contacts, lists
from rollcall.queries.dataset import Dataset


def directory_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member of each address book entry, with the raw exported values."""
    members = _load_members(spark, data_dir)
    return members.select(
        "page_no", "member_pos", *members.drop("page_no", "member_pos").columns
    )


def contacts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned members of the two synced lists as the contacts table."""
    dataset = Dataset(spark, data_dir)
    return dataset.publish("contacts", dataset.contacts())


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a sync reads, each with its target table and user count."""
    user_count = size(array_compact(coalesce("members", array())))
    tagged = contacts.tag_groups(Dataset(spark, data_dir).pages())
    return tagged.select(
        "page_no", "entry_name", "table_type", user_count.alias("users")
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the members of all entries, synced or not, as a sync would store them."""
    return contacts.normalize_contacts(
        _load_members(spark, data_dir), carry=["page_no", "member_pos"]
    )


def maiden_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct display name in the list snapshots with its parsed former surname."""
    return _build_cleaned_value_counts(
        spark, data_dir, "display_name", people.maiden_name
    )


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct email in the list snapshots with the cleaned value a sync stores."""
    return _build_cleaned_value_counts(spark, data_dir, "email", people.clean_email)


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct phone in the list snapshots with the cleaned value a sync stores."""
    return _build_cleaned_value_counts(spark, data_dir, "phone", people.clean_phone)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all members in export order, both globally and per list."""
    return lists.assign_member_ordinals(Dataset(spark, data_dir).pages())


def nested_list_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each list to its direct and transitive members."""
    return lists.expand_nested_lists(Dataset(spark, data_dir).pages())


def nested_list_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists that contain themselves, directly or transitively."""
    return lists.find_list_cycles(Dataset(spark, data_dir).pages())


def dangling_sublists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists that reference a nonexistent sublist."""
    return lists.find_dangling_sublists(Dataset(spark, data_dir).pages())


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lists with nearly the same members, as candidates for merging."""
    return lists.find_similar_lists(Dataset(spark, data_dir).pages())


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.explode_members(Dataset(spark, data_dir).pages())


def _build_cleaned_value_counts(
    spark: SparkSession, data_dir: str, column: str, clean_fn: Callable[[str], Column]
) -> DataFrame:
    grouped = Dataset(spark, data_dir)["list_snapshots"].groupBy(column)
    return grouped.agg(clean_fn(column).alias("cleaned"), count("*").alias("row_count"))
