"""Analyze the address book structure: member order, nested lists and near-duplicate lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from rollcall.functions.text import fold
from rollcall.operators.graph import find_cycles, shortest_paths
from rollcall.operators.lookup import anti_join, lookup, skewed_many_to_many_join
from rollcall.operators.ordering import add_running_sum
from rollcall.operators.similarity.sets import find_similar_sets
from rollcall.plans.contacts import filter_mailing_lists, with_normalized_address
from rollcall.sources.scratch import Scope, materialize


def assign_member_ordinals(pages: DataFrame) -> DataFrame:
    """Assign zero-based ordinals to members in export order, both globally and per entry.

    Only pages are sorted. A member's ordinal is its page's offset plus its index in the page.
    """
    entry_key = ["entry_type", "entry_name"]
    indexed_members = transform(
        "members",
        lambda member, position: when(
            member.isNotNull(),
            struct(position.alias("member_pos"), member["email"].alias("email")),
        ),
    )
    non_empty_pages = (
        pages.select(
            "page_no", *entry_key, array_compact(indexed_members).alias("users")
        )
        .withColumn("size", size("users"))
        .where(col("size") > 0)
    )
    offsets = add_running_sum(non_empty_pages, "size", "ordinal", order="page_no")
    offsets = add_running_sum(
        materialize(offsets), "size", "list_ordinal", order="page_no", by=entry_key
    )
    return offsets.select("*", posexplode("users").alias("place", "user")).select(
        (col("ordinal") + col("place")).alias("ordinal"),
        (col("list_ordinal") + col("place")).alias("list_ordinal"),
        "page_no",
        "user.member_pos",
        *entry_key,
        "user.email",
    )


def get_list_addresses(pages: DataFrame) -> DataFrame:
    """Return ``(entry_name, address)`` for each list's direct members, keeping duplicates."""
    emails = filter_mailing_lists(pages).select(
        "entry_name", explode("members.email").alias("email")
    )
    return with_normalized_address(emails).drop("email")


def get_sublist_edges(pages: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` edges from lists to sublists. Unknown lists are harmless leaf nodes."""
    edges = filter_mailing_lists(pages).select("entry_name", explode("sublists"))
    return edges.toDF("src", "dst").dropna()


def find_dangling_sublists(pages: DataFrame) -> DataFrame:
    """Find references to sublists that do not exist and therefore deliver no mail.

    ``probably_meant`` is a list whose name differs only by case or trailing spaces, if any.
    """
    list_names = filter_mailing_lists(pages).select(col("entry_name").alias("dst"))
    candidates = list_names.groupBy(fold("dst").alias("key")).agg(
        F.min("dst").alias("probably_meant")
    )
    dangling_edges = anti_join(get_sublist_edges(pages).distinct(), list_names, ["dst"])
    suggestions = lookup(dangling_edges, candidates, {"key": fold("dst")})
    return suggestions.toDF("entry_name", "sublist", "probably_meant")


def expand_nested_lists(pages: DataFrame) -> DataFrame:
    """Return every address reachable from each list, with its minimum nesting depth."""
    direct_members = materialize(get_list_addresses(pages).distinct())
    paths = shortest_paths(get_sublist_edges(pages)).toDF(
        "entry_name", "sublist", "depth"
    )
    nested_members = skewed_many_to_many_join(
        direct_members.toDF("sublist", "address"), paths, "sublist"
    )
    all_members = direct_members.withColumn("depth", lit(0)).unionByName(
        nested_members.drop("sublist")
    )
    return all_members.groupBy("entry_name", "address").agg(
        F.min("depth").alias("depth")
    )


def find_list_cycles(pages: DataFrame) -> DataFrame:
    """Find lists that transitively contain themselves, grouped by strongly connected component."""
    with Scope() as scope:
        cyclic_lists = find_cycles(get_sublist_edges(pages)).withColumnRenamed(
            "node", "entry_name"
        )
        cyclic_lists = scope.keep(materialize(cyclic_lists))
    components = cyclic_lists.groupBy("loop_id").agg(
        F.min("entry_name").alias("loop_name"), count("*").alias("loop_size")
    )
    result_df = lookup(cyclic_lists, components, ["loop_id"])
    return result_df.select("entry_name", "loop_name", "loop_size", "shortest_loop")


def find_similar_lists(pages: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of lists whose direct member sets have a similarity of at least ``threshold``."""
    members = get_list_addresses(pages).toDF("set_id", "element")
    return find_similar_sets(members, threshold).toDF("list_a", "list_b", "similarity")
