"""Reconciling the team table with its mailing list.

A row and a contact are the same person if they agree on the email, or if the row's full name is
the contact's present or former one. Newcomers are added and leavers marked inactive. Unlike the
roster, the team table never sees anybody renamed or reactivated.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    split,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from rollcall import schemas
from rollcall.functions.people import PHONE_PLACEHOLDER, address, full_name, initials
from rollcall.functions.text import Comparison, fold, is_non_empty
from rollcall.operators.frames import (
    in_scope,
    is_empty,
    project_to_schema,
    filter_in_scope,
)
from rollcall.operators.lookup import lookup
from rollcall.operators.matching import (
    MatchRule,
    anti_match_any,
    count_matches,
    semi_match_any,
    update_from,
)
from rollcall.operators.ordering import (
    replicate_with_row_numbers,
    add_row_number,
    add_running_sum,
)
from rollcall.plans.contacts import TEAM_GROUP, filter_by_group
from rollcall.sources.scratch import materialize

ACTIVE = "Active"
INACTIVE = "InActive"

# The team row is on the left; on the right is a person who has been through ``with_full_names``.
EMAIL_RULE = MatchRule(("email",), ("email",))
NAME_RULE = MatchRule(("full_name",), ("full_name",))
FORMER_NAME_RULE = MatchRule(("full_name",), ("former_full_name",))
ROW_TO_PERSON_RULES = (EMAIL_RULE, NAME_RULE, FORMER_NAME_RULE)
PERSON_TO_ROW_RULES = tuple(rule.flipped() for rule in ROW_TO_PERSON_RULES)

# New rows take their ids in this order.
_NEW_MEMBER_COLUMNS = ("email", "full_name", "phone", "initials")


@dataclass(frozen=True)
class TeamPolicy:
    """How a team sync behaves.

    team, position: what newcomers are given.
    managed_teams: the teams whose members must be on the list to stay active.
    fan_out: add a newcomer once per stored row that holds their initials, rather than once.
        The table then grows with newcomers times holders, so turn this off for large ones.
    match_first_name_alone: let a row that has only a first name match any contact of that name
        who has no former surname.
    """

    # The defaults are the team codes and the position that the stored team table uses.
    team: str = "CAT"
    position: str = "Member"
    managed_teams: tuple[str, ...] = (
        "CDA",
        "DART",
        "DART/CARP",
        "Audit",
        "PFA",
        "CARP",
        "CAT",
    )
    fan_out: bool = True
    match_first_name_alone: bool = True
    compare: Comparison = fold

    @property
    def managed_scope(self) -> dict[str, tuple[str, ...]]:
        """The values of the rows that a sync may deactivate."""
        return {"status": (ACTIVE,), "team": self.managed_teams}

    def strict(self) -> "TeamPolicy":
        return replace(self, fan_out=False, match_first_name_alone=False)


DEFAULT_POLICY = TeamPolicy()
STRICT_POLICY = DEFAULT_POLICY.strict()


def with_full_names(
    people: DataFrame, policy: TeamPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the two forms under which the team table may know a contact or a roster row."""
    former = full_name("first_name", "maiden_name")
    if not policy.match_first_name_alone:
        former = when(is_non_empty("maiden_name"), former)
    present = full_name("first_name", "last_name")
    return people.withColumns({"full_name": present, "former_full_name": former})


def resolve_initials(
    people: DataFrame, team: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """Add ``initials``, and as ``holders`` the number of team rows with the two-letter form.

    Where that form is held, the surname gives a second letter. The longer form is not checked,
    nor are the people against each other; ``unique_initials`` repairs the clashes that remain.
    """
    short = people.withColumn("initials", initials("first_name", "last_name"))
    rule = MatchRule(("initials",), ("initials",))
    counted = count_matches(short, team, rule, "holders", compare=compare)
    letters = when(col("holders") > 0, 2).otherwise(1)
    return counted.withColumn("initials", initials("first_name", "last_name", letters))


def build_new_rows(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The rows to append for contacts that match no stored row, with ids above all stored ones."""
    joining = _find_new_members(team, contacts, policy)
    first_id = (team.agg(F.max("member_id")).first()[0] or 0) + 1
    if policy.fan_out:
        numbered = replicate_with_row_numbers(
            joining, "copies", _NEW_MEMBER_COLUMNS, "member_id", first_id
        )
    else:
        numbered = add_row_number(
            joining.drop("copies"), _NEW_MEMBER_COLUMNS, "member_id", first_id
        )
    defaults = {"team": policy.team, "position": policy.position, "status": ACTIVE}
    return project_to_schema(numbered, team.schema, defaults)


def deactivate(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Mark unlisted members of the managed teams inactive, unless nobody is listed at all."""
    return (
        team
        if contacts.isEmpty()
        else drop_trace_columns(_deactivate_with_trace(team, contacts, policy))
    )


def sync_team(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add newcomers and deactivate leavers. An export without any contact changes nothing."""
    return drop_trace_columns(sync_with_trace(team, contacts, policy))


def sync_with_trace(
    team: DataFrame,
    contacts: DataFrame,
    policy: TeamPolicy = DEFAULT_POLICY,
    contact_count: int | None = None,
) -> DataFrame:
    """``sync_team`` with a record on each row of what happened to it.

    A caller who knows the ``contact_count`` saves the job that looks for a first contact.
    """
    schemas.require_columns(team, schemas.TEAM, "the team table")
    if is_empty(contacts, contact_count):
        return team.withColumns({"_departed": lit(False), "_inserted": lit(False)})
    stored = _deactivate_with_trace(team, contacts, policy).withColumn(
        "_inserted", lit(False)
    )
    flags = {"_departed": lit(False), "_inserted": lit(True)}
    return stored.unionByName(build_new_rows(team, contacts, policy).withColumns(flags))


def drop_trace_columns(traced: DataFrame) -> DataFrame:
    return traced.drop("_departed", "_inserted")


def step_counts() -> list[Column]:
    """Aggregates over ``trace_sync`` that say how many rows each step touched."""
    return [
        count_if("_inserted").alias("team_insert"),
        count_if("_departed").alias("team_deactivate"),
        count("*").alias("team_rows"),
    ]


def has_match_key() -> Column:
    """Whether a contact has anything at all to be known by."""
    return coalesce("email", "first_name", "last_name").isNotNull()


def refresh_phones(team: DataFrame, contacts: DataFrame) -> DataFrame:
    """Update phones, which a sync never does, from the listed contacts with the same email."""
    reachable = col("email").contains("@") & ~col("phone").isin(PHONE_PLACEHOLDER, "")
    return update_from(
        team,
        filter_by_group(contacts, TEAM_GROUP).where(reachable),
        EMAIL_RULE,
        ["phone"],
    )


def find_returning_members(team: DataFrame, contacts: DataFrame) -> DataFrame:
    """Inactive rows of people who are listed again and have no active row either.

    A sync neither reactivates them nor adds them anew, so they stay off the team until someone
    steps in. The contacts must have kept their nulls; blank emails identify nobody here.
    """
    listed = with_full_names(
        filter_by_group(contacts, TEAM_GROUP).where(has_match_key()), STRICT_POLICY
    )
    listed = listed.withColumn("email", address("email"))
    stranded = anti_match_any(
        listed, filter_in_scope(team, {"status": [ACTIVE]}), PERSON_TO_ROW_RULES
    )
    return semi_match_any(
        filter_in_scope(team, {"status": [INACTIVE]}), stranded, ROW_TO_PERSON_RULES
    )


def compute_turnover(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Headcount, joiners and leavers that a sync would give each team, and all teams together."""
    export_counts = lit(not contacts.isEmpty())
    was_active = col("_departed") | in_scope({"status": [ACTIVE]}, policy.compare)
    stored = _deactivate_with_trace(team, contacts, policy).select(
        "team",
        was_active.cast("long").alias("active_before"),
        (col("_departed") & export_counts).cast("long").alias("departed"),
    )
    joining = _find_new_members(team, contacts, policy).select(
        lit(policy.team).alias("team"), col("copies").alias("joined")
    )
    figures = ("active_before", "joined", "departed")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in figures]
    teams = (
        stored.unionByName(joining, allowMissingColumns=True)
        .groupBy(coalesce(policy.compare("team"), lit("(none)")).alias("team_name"))
        .agg(*sums)
    )
    total = teams.select(
        lit("total").alias("level"), lit("(all)").alias("team_name"), *sums
    )
    return total.unionByName(teams.withColumn("level", lit("team"))).withColumns(
        {
            "active_after": col("active_before") + col("joined") - col("departed"),
            "departure_rate": try_divide("departed", "active_before"),
        }
    )


def assign_unique_initials(team: DataFrame) -> DataFrame:
    """Initials for every named row such that no two are equal, ignoring case.

    The longest-serving claimant keeps the two-letter form and the others take three letters.
    Those who still clash are told apart by a count: ``JS``, ``JSm``, ``JSm-2``.
    """
    words = array_remove(split("full_name", " "), "")
    first = get(words, 0)
    last = try_element_at(words, lit(-1))
    forms = team.select(
        "member_id",
        col("initials").alias("old_initials"),
        when(first.isNotNull(), initials(first, last, 1)).alias("short"),
        when(first.isNotNull(), initials(first, last, 2)).alias("long"),
    )
    owners = forms.groupBy(lower("short").alias("key")).agg(
        F.min("member_id").alias("owner")
    )
    form = when(col("member_id") == col("owner"), col("short")).otherwise(col("long"))
    claims = materialize(
        lookup(forms, owners, {"key": lower("short")})
        .select("member_id", "old_initials", form.alias("form"))
        .withColumns({"key": lower("form"), "claims": lit(1)})
    )
    ranked = add_running_sum(claims, "claims", "earlier", order="member_id", by=["key"])
    suffix = when(col("earlier") > 0, concat(lit("-"), col("earlier") + 1)).otherwise(
        ""
    )
    issued = concat("form", suffix).alias("new_initials")
    return ranked.select("member_id", "old_initials", issued)


def _find_new_members(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy
) -> DataFrame:
    """The unmatched contacts with their initials, and the ``copies`` to append of each."""
    listed = with_full_names(filter_by_group(contacts, TEAM_GROUP), policy)
    unknown = anti_match_any(listed, team, PERSON_TO_ROW_RULES, compare=policy.compare)
    copies = greatest("holders", lit(1)) if policy.fan_out else lit(1)
    return resolve_initials(unknown, team, policy.compare).select(
        *_NEW_MEMBER_COLUMNS, copies.cast("long").alias("copies")
    )


def _deactivate_with_trace(
    team: DataFrame, contacts: DataFrame, policy: TeamPolicy
) -> DataFrame:
    listed = with_full_names(filter_by_group(contacts, TEAM_GROUP), policy)
    managed = in_scope(policy.managed_scope, policy.compare)
    return (
        semi_match_any(
            team, listed, ROW_TO_PERSON_RULES, "_listed", compare=policy.compare
        )
        .withColumn("_departed", managed & ~col("_listed"))
        .withColumn("status", when(col("_departed"), INACTIVE).otherwise(col("status")))
        .drop("_listed")
    )
