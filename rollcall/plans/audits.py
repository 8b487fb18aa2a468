"""Audit reports for missing, ambiguous and incorrect identity matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from rollcall.functions.columns import named
from rollcall.functions.people import address
from rollcall.functions.text import exact, fold, nullify_placeholders
from rollcall.operators.encryption import KeyRing, decrypt_columns
from rollcall.operators.lookup import anti_join, lookup
from rollcall.operators.matching import (
    MatchRule,
    anti_match_any,
    count_matches,
    semi_match_any,
)
from rollcall.operators.similarity.edits import join_within_two_edits
from rollcall.operators.similarity.trigrams import trigram_similarity_join
from rollcall.plans.contacts import with_normalized_address
from rollcall.plans.roster import (
    CONTACT_TO_ROW_RULES,
    EMAIL_RULE,
    NAME_RULE,
    newcomers,
    employee_lookup_name,
)
from rollcall.plans.team import (
    PERSON_TO_ROW_RULES,
    ROW_TO_PERSON_RULES,
    with_full_names,
)

# Deduplication prefers active rows, then breaks ties on these columns, each with nulls last.
_SURVIVOR_ORDER = (
    "employee_id",
    "maiden_name",
    "notes",
    "email",
    "first_name",
    "last_name",
    "phone",
    "active",
)


def count_matches_by_rule(contacts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add each contact's number of matching roster rows, per rule and in total.

    The total is derived from counts by inclusion-exclusion, so a placeholder email shared by
    thousands of rows does not cause a join explosion. The two name rules match the same rows
    if the contact's maiden and last names are equal, and disjoint rows otherwise.
    """
    name_rule, maiden_rule, email_rule = CONTACT_TO_ROW_RULES
    rules = {
        "name_rows": name_rule,
        "maiden_rows": maiden_rule,
        "email_rows": email_rule,
        "_name_and_email": name_rule & email_rule,
        "_maiden_and_email": maiden_rule & email_rule,
    }
    for count_column, rule in rules.items():
        contacts = count_matches(contacts, roster, rule, count_column)
    name_only = col("name_rows") - col("_name_and_email")
    maiden_only = col("maiden_rows") - col("_maiden_and_email")
    same_surnames = fold("maiden_name") == fold("last_name")
    total = (
        col("email_rows") + name_only + when(same_surnames, 0).otherwise(maiden_only)
    )
    match_status = (
        when(total == 0, "new").when(total == 1, "unique").otherwise("ambiguous")
    )
    result_df = contacts.withColumns({"matched_rows": total, "verdict": match_status})
    return result_df.drop("_name_and_email", "_maiden_and_email")


def flag_roster_matches(members: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``by_name``, ``by_email`` and ``on_roster`` flags for matches to active roster rows."""
    active_roster = roster.where(col("active") == 1)
    flagged_df = semi_match_any(members, active_roster, [NAME_RULE], "by_name")
    flagged_df = semi_match_any(flagged_df, active_roster, [EMAIL_RULE], "by_email")
    return flagged_df.withColumn("on_roster", col("by_name") | col("by_email"))


def find_unmatched_rows(roster: DataFrame, team: DataFrame) -> DataFrame:
    """Return roster rows with no team match and team rows with no roster match."""
    people = with_full_names(roster).withColumn("member_id", lit(None).cast("long"))
    output_columns = ["member_id", col("full_name").alias("name"), "email", "phone"]
    roster_only = anti_match_any(people, team, PERSON_TO_ROW_RULES)
    team_only = anti_match_any(team, people, ROW_TO_PERSON_RULES)
    return roster_only.select(lit("roster").alias("side"), *output_columns).unionByName(
        team_only.select(lit("team").alias("side"), *output_columns)
    )


def audit_employee_links(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Count, per lookup name, matching employees and stored IDs that linking would overwrite."""
    candidates = employees.groupBy(fold("name").alias("lookup_name")).agg(
        count_distinct("employee_id").alias("employee_ids"),
        F.min("employee_id").alias("chosen_id"),
    )
    roster_links = roster.select(
        fold(employee_lookup_name()).alias("lookup_name"), "employee_id"
    )
    id_count = col("employee_ids")
    outcome = (
        when(id_count == 0, "none").when(id_count == 1, "unique").otherwise("ambiguous")
    )
    return (
        lookup(roster_links, candidates, ["lookup_name"])
        .groupBy("lookup_name", zeroifnull(id_count).alias("employee_ids"), "chosen_id")
        .agg(
            count("*").alias("roster_rows"),
            count_if(col("employee_id") != col("chosen_id")).alias("conflicting_rows"),
        )
        .select(
            "lookup_name",
            "roster_rows",
            "employee_ids",
            "chosen_id",
            outcome.alias("outcome"),
            "conflicting_rows",
        )
    )


def suggest_employee_matches(
    roster: DataFrame, employees: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Suggest the closest employee by trigram similarity for each unmatched lookup name."""
    employee_names = employees.groupBy(fold("name").alias("name")).agg(
        F.min("employee_id").alias("employee_id")
    )
    lookup_names = roster.select(fold(employee_lookup_name()).alias("name"))
    candidates = trigram_similarity_join(
        anti_join(lookup_names, employee_names, ["name"]),
        employee_names.select("name"),
        threshold,
    )
    best_matches = candidates.groupBy(col("left").alias("lookup_name")).agg(
        min_by("right", struct(-col("similarity"), "right")).alias("employee_name"),
        F.max("similarity").alias("similarity"),
    )
    suggestions = lookup(best_matches, employee_names, {"name": "employee_name"})
    return suggestions.select(
        "lookup_name", "employee_name", "employee_id", "similarity"
    )


def find_fuzzy_match_candidates(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return all pairs of new contact names and roster names within an edit distance of two."""
    first, last = (
        nullify_placeholders(fold(part), "") for part in ("first_name", "last_name")
    )
    name = concat(first, lit(" "), last).alias("roster_name")
    pairs = join_within_two_edits(
        newcomers(roster, contacts).select(name), roster.select(name)
    )
    name_counts = roster.groupBy(name).agg(count("*").alias("roster_rows"))
    return lookup(
        pairs.toDF("newcomer_name", "roster_name", "distance"),
        name_counts,
        ["roster_name"],
    )


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep one whole row per email and name, adding the original row count as ``copies``.

    Rows without a valid email are all kept, as they may be different people with the same name.
    """
    tiebreakers = [
        name for name in _SURVIVOR_ORDER if name in map(str.lower, roster.columns)
    ]
    sort_keys = [~col("active").eqNullSafe(1)]
    for name in tiebreakers:
        sort_keys += [col(name).isNull(), col(name)]
    survivor = min_by(struct(*map(named, roster.columns)), struct(*sort_keys))
    has_email = address("email").isNotNull()
    deduplicated_df = (
        roster.where(has_email)
        .groupBy(fold("email"), fold("first_name"), fold("last_name"))
        .agg(survivor.alias("survivor"), count("*").alias("copies"))
        .select("survivor.*", "copies")
    )
    return deduplicated_df.unionByName(
        roster.where(~has_email).withColumn("copies", lit(1))
    )


def audit_encrypted_emails(
    encrypted_fields: DataFrame, key_ring: KeyRing, roster: DataFrame
) -> DataFrame:
    """Count matching roster rows per encrypted personnel email, and check that their IDs agree.

    Each email is hashed in the task that decrypts it, so plaintext never reaches a shuffle file.
    """
    digest = unhex(sha2("address", 256)).alias("digest")
    encrypted_emails = encrypted_fields.where(col("field_name") == "email")
    decrypted_emails = decrypt_columns(encrypted_emails, {"sealed": "email"}, key_ring)
    personnel = with_normalized_address(decrypted_emails).select(
        "value_id", "employee_id", digest
    )
    roster_digests = with_normalized_address(roster).select(digest, "employee_id")
    digest_counts = roster_digests.groupBy("digest").agg(
        count("*").alias("roster_rows"), count("employee_id").alias("linked_rows")
    )
    link_rule = MatchRule(("digest", "employee_id"), ("digest", "employee_id"))
    match_counts = count_matches(
        personnel, roster_digests, link_rule, "agreeing_rows", compare=exact
    )
    conflicts = col("linked_rows") - col("agreeing_rows")
    return lookup(match_counts, digest_counts, ["digest"]).select(
        "value_id",
        "employee_id",
        zeroifnull("roster_rows").alias("roster_rows"),
        "agreeing_rows",
        zeroifnull(when(col("employee_id").isNotNull(), conflicts)).alias(
            "conflicting_rows"
        ),
    )
