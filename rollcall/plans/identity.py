"""Resolve identities by applying the match rules transitively, which a single sync never does."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, get, when

from rollcall.functions.people import full_name
from rollcall.functions.text import fold, is_non_empty, nullify_placeholders
from rollcall.operators.frames import union_distinct
from rollcall.operators.graph import find_chain_ends, connected_components
from rollcall.operators.lookup import lookup
from rollcall.plans.contacts import with_normalized_address
from rollcall.sources.scratch import Scope, materialize


def build_identity_clusters(
    members: DataFrame, roster: DataFrame, team: DataFrame
) -> DataFrame:
    """Cluster the (address, name) pairs from all three tables by shared address or name.

    A large cluster suggests a shared mailbox or placeholder name linking unrelated people.
    """

    def get_address_name_pairs(df: DataFrame, name: Column) -> DataFrame:
        normalized_df = with_normalized_address(df).select(
            "address", fold(name).alias("name")
        )
        return normalized_df.where(is_non_empty("name"))

    current_name = full_name("first_name", "last_name")
    former_name = when(
        is_non_empty("maiden_name"), full_name("first_name", "maiden_name")
    )
    sources = [
        (members, current_name),
        (roster, current_name),
        (roster, former_name),
        (team, col("full_name")),
    ]
    with Scope() as scope:
        pairs = materialize(
            union_distinct([get_address_name_pairs(df, name) for df, name in sources])
        )
        # Link each address to the lowest address with the same name to avoid all-pairs edges.
        min_addresses = pairs.groupBy("name").agg(F.min("address").alias("dst"))
        edges = lookup(pairs, min_addresses, ["name"]).select(
            col("address").alias("src"), "dst"
        )
        labelled_df = lookup(pairs, connected_components(edges), {"node": "address"})
        labelled_df = labelled_df.withColumn(
            "component", coalesce("component", "address")
        )
        labelled_df = scope.keep(materialize(labelled_df))
    clusters = labelled_df.groupBy("component").agg(
        F.min("address").alias("cluster_address"), count("*").alias("cluster_size")
    )
    return lookup(labelled_df, clusters, ["component"]).drop("component")


def resolve_surname_chains(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Resolve each former surname to its current surname by following changes per first name.

    If a surname maps to several others, the lowest is followed. Cycles have no current surname.
    """
    name_columns = ("first_name", "maiden_name", "last_name")
    names = [
        nullify_placeholders(fold(column), "").alias(column) for column in name_columns
    ]
    changes = materialize(
        union_distinct([roster.select(names), contacts.select(names)])
        .where(col("first_name").isNotNull() & (col("maiden_name") != col("last_name")))
        .groupBy("first_name", col("maiden_name").alias("former_name"))
        .agg(count("*").alias("choices"), F.min("last_name").alias("next_name"))
    )
    src_key = array("first_name", "former_name")
    dst_key = array("first_name", "next_name")
    chain_ends = find_chain_ends(
        changes.select(src_key.alias("src"), dst_key.alias("dst"))
    )
    return lookup(changes, chain_ends, {"src": src_key}).select(
        *changes.columns,
        get("dst", 1).alias("current_name"),
        col("steps").cast("int").alias("hops"),
    )
