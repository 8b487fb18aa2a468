"""Identity audit queries for unmatched, ambiguous, duplicate and misspelled person records."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import audits, contacts, identity
from rollcall.queries.dataset import Dataset


def anti_match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster and team rows that have no match in the other table under any rule."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unmatched_rows(dataset["roster"], dataset["team"])


def semi_match_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each list snapshot row that matches an active roster row by name or email."""
    dataset = Dataset(spark, data_dir)
    columns = ("entry_name", "snapshot_date", "email", "first_name", "last_name")
    return audits.flag_roster_matches(
        dataset["list_snapshots"].select(*columns), dataset["roster"]
    )


def match_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster rows that match each contact under each match rule."""
    dataset = Dataset(spark, data_dir)
    members = contacts.explode_members(contacts.tag_groups(dataset.pages()))
    normalized = contacts.normalize_contacts(
        members, carry=["page_no", "member_pos", "table_type"]
    )
    match_counts = audits.count_matches_by_rule(normalized, dataset["roster"])
    return match_counts.drop("first_name", "maiden_name", "last_name", "phone")


def employee_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roster names matching zero or multiple employees, and ids that would be overwritten."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_employee_links(dataset["roster"], dataset["employees"])


def approx_employee_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy employee match for roster names that have no exact match."""
    dataset = Dataset(spark, data_dir)
    return audits.suggest_employee_matches(dataset["roster"], dataset["employees"])


def fuzzy_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster names within an edit distance of two from an unmatched contact's name."""
    dataset = Dataset(spark, data_dir)
    return audits.find_fuzzy_match_candidates(dataset["roster"], dataset.contacts())


def roster_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicate roster rows left by repeated inserts."""
    return audits.deduplicate_roster(Dataset(spark, data_dir)["roster"])


def sealed_roster_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate employee links against the encrypted personnel emails without exposing them."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_encrypted_emails(
        dataset["sealed_fields"], dataset.key_ring(), dataset["roster"]
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names and emails that the match rules transitively link to one person."""
    dataset = Dataset(spark, data_dir)
    members = contacts.explode_members(dataset.pages())
    return identity.build_identity_clusters(members, dataset["roster"], dataset["team"])


def surname_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former surname through successive name changes to the current one."""
    dataset = Dataset(spark, data_dir)
    return identity.resolve_surname_chains(dataset["roster"], dataset.contacts())
