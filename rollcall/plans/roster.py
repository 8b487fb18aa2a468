"""Reconciling the roster with the contacts of one export.

The roster has no key. A row and a contact are the same person if they agree on the name, on the
email, or if the row still carries the contact's former surname. Each function returns the whole
next state of the roster. None deletes a row, and unknown columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from rollcall import schemas
from rollcall.functions.people import PHONE_PLACEHOLDER, lookup_name
from rollcall.functions.text import Comparison, fold, nullify_placeholders
from rollcall.operators.frames import is_empty, project_to_schema
from rollcall.operators.lookup import lookup
from rollcall.operators.matching import (
    MatchRule,
    anti_match_any,
    semi_match_any,
    update_from,
)
from rollcall.plans.contacts import ROSTER_GROUP, filter_by_group

# The stored row is on the left and the contact on the right. Surnames lead because they vary
# more, which speeds up the sort in a join.
NAME_RULE = MatchRule(("last_name", "first_name"), ("last_name", "first_name"))
FORMER_NAME_RULE = MatchRule(("last_name", "first_name"), ("maiden_name", "first_name"))
EMAIL_RULE = MatchRule(("email",), ("email",))
ROW_TO_CONTACT_RULES = (NAME_RULE, FORMER_NAME_RULE, EMAIL_RULE)
CONTACT_TO_ROW_RULES = tuple(rule.flipped() for rule in ROW_TO_CONTACT_RULES)

# The only columns of a stored row that a sync may alter.
SYNCED_COLUMNS = ("active", "maiden_name", "last_name", "employee_id")

_ROSTER_LIST_FILTER = f"table_type = {ROSTER_GROUP}"
_STEP_FLAGS = ("_inserted", "_linked", "_renamed")


def newcomers(
    roster: DataFrame, contacts: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """The contacts of the roster's list that match no row, active or not. Repeats are kept."""
    return anti_match_any(
        filter_by_group(contacts, ROSTER_GROUP),
        roster,
        CONTACT_TO_ROW_RULES,
        compare=compare,
    )


def insert_new_contacts(
    roster: DataFrame,
    contacts: DataFrame,
    compare: Comparison = fold,
    flag: str | None = None,
) -> DataFrame:
    """Append the newcomers as active rows."""
    added = project_to_schema(
        newcomers(roster, contacts, compare), roster.schema, {"active": 1}
    )
    if flag:
        roster = roster.withColumn(flag, lit(False))
        added = added.withColumn(flag, lit(True))
    return roster.unionByName(added)


def employee_lookup_name() -> Column:
    """The name under which a roster row is looked up among the employees."""
    return lookup_name("first_name", "maiden_name", "last_name")


def link_employees(
    roster: DataFrame,
    employees: DataFrame,
    compare: Comparison = fold,
    flag: str | None = None,
) -> DataFrame:
    """Give each row the lowest id of the employees with its name. Without any, its id stays."""
    return update_from(
        roster.withColumn("_name", employee_lookup_name()),
        employees,
        MatchRule(("_name",), ("name",)),
        assign=["employee_id"],
        flag=flag,
        compare=compare,
    ).drop("_name")


def rename(
    roster: DataFrame, contacts: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """Give active rows both surnames of the contact whose former surname they still carry."""
    return update_from(
        roster,
        contacts,
        FORMER_NAME_RULE.where(_ROSTER_LIST_FILTER),
        assign=["maiden_name", "last_name"],
        order_by=["last_name", "maiden_name"],
        where=col("active") == 1,
        compare=compare,
    )


def reactivate(
    roster: DataFrame, contacts: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """Turn ``active`` from 0 to 1 for people who are listed again."""
    return _update_active_flag(roster, contacts, [0], compare)


def deactivate(
    roster: DataFrame, contacts: DataFrame, compare: Comparison = fold
) -> DataFrame:
    """Turn ``active`` from 1 to 0 for people no longer listed, unless nobody is listed at all."""
    return (
        roster
        if contacts.isEmpty()
        else _update_active_flag(roster, contacts, [1], compare)
    )


def sync_roster(
    roster: DataFrame,
    contacts: DataFrame,
    employees: DataFrame,
    compare: Comparison = fold,
    insertable: DataFrame | None = None,
) -> DataFrame:
    """Insert, link, rename, then reactivate and deactivate, each on the previous result.

    The order shows: a returner with a new surname is reactivated by one sync and renamed by the
    next. An export without any contact is taken for a failed one and changes nothing.

    To sync a part of a roster, give as ``insertable`` the contacts that the rest does not match.
    """
    return drop_trace_columns(
        sync_with_trace(roster, contacts, employees, compare, insertable=insertable)
    )


def sync_with_trace(
    roster: DataFrame,
    contacts: DataFrame,
    employees: DataFrame,
    compare: Comparison = fold,
    contact_count: int | None = None,
    insertable: DataFrame | None = None,
) -> DataFrame:
    """``sync_roster`` with a record on each row of what happened to it.

    A caller who knows the ``contact_count`` saves the job that looks for a first contact.
    """
    schemas.require_columns(roster, schemas.ROSTER, "the roster")
    schemas.require_columns(employees, schemas.EMPLOYEE_NAMES, "the employees table")
    before = struct(*SYNCED_COLUMNS)
    if is_empty(contacts, contact_count):
        return roster.withColumns(
            {"_before": before} | dict.fromkeys(_STEP_FLAGS, lit(False))
        )
    insertable = contacts if insertable is None else insertable
    return (
        insert_new_contacts(roster, insertable, compare, flag="_inserted")
        .withColumn("_before", before)
        .transform(link_employees, employees, compare, flag="_linked")
        .transform(_rename_and_update_active_flag, contacts, compare)
    )


def drop_trace_columns(traced: DataFrame) -> DataFrame:
    return traced.drop("_before", *_STEP_FLAGS)


def is_converged() -> Column:
    """Whether further syncs with the same inputs are sure to leave a traced row as it is.

    A row's next state follows from its own values alone. Only a new surname, or having become
    active, can make a step find anything that it did not find this time.
    """
    returned = col("_before.active").eqNullSafe(0) & col("active").eqNullSafe(1)
    return ~col("_renamed") & ~returned


def step_counts() -> list[Column]:
    """Aggregates over ``trace_sync`` that say how many rows each step touched."""
    was = col("_before.active")
    now = col("active")
    return [
        count_if("_inserted").alias("roster_insert"),
        count_if("_linked").alias("roster_link"),
        count_if("_renamed").alias("roster_rename"),
        count_if((was == 0) & (now == 1)).alias("roster_reactivate"),
        count_if((was == 1) & (now == 0)).alias("roster_deactivate"),
        count("*").alias("roster_rows"),
    ]


def build_change_set(traced: DataFrame) -> DataFrame:
    """The rows that a traced sync added or altered, with their values before and after."""
    inserted = col("_inserted")
    old_and_new = []
    for name in SYNCED_COLUMNS:
        old_and_new.append(when(~inserted, col("_before")[name]).alias(f"old_{name}"))
        old_and_new.append(col(name).alias(f"new_{name}"))
    return traced.where(inserted | (col("_before") != struct(*SYNCED_COLUMNS))).select(
        when(inserted, "insert").otherwise("update").alias("change"),
        "email",
        "first_name",
        *old_and_new,
    )


def has_match_key() -> Column:
    """Whether a contact could be matched again. Every sync would insert the others anew."""
    has_name = col("first_name").isNotNull() & col("last_name").isNotNull()
    return col("email").isNotNull() | has_name


def upsert_details(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Refresh emails and phones by name, which a sync never does, and add unknown names once."""
    preference = struct("email", "phone", "first_name", "last_name", "maiden_name")
    winners = (
        filter_by_group(contacts, ROSTER_GROUP)
        .where(col("email").contains("@"))
        .dropna(subset=["first_name", "last_name"])
        .groupBy(fold("first_name"), fold("last_name"))
        .agg(F.min(preference).alias("winner"))
        .select("winner.*")
    )
    real_phone = {"phone": nullify_placeholders("phone", PHONE_PLACEHOLDER, "")}
    refreshed = update_from(
        roster, winners, NAME_RULE, ["email"], assign_unless_null=real_phone
    )
    unknown = anti_match_any(winners, roster, [NAME_RULE])
    return refreshed.unionByName(
        project_to_schema(unknown, roster.schema, {"active": 1})
    )


def _update_active_flag(
    roster: DataFrame, contacts: DataFrame, states: list[int], compare: Comparison
) -> DataFrame:
    """Where ``active`` is one of ``states``, set it to whether the person is listed.

    A former name or an email counts on either list, the plain name only on the roster's own.
    """
    rules = [NAME_RULE.where(_ROSTER_LIST_FILTER), FORMER_NAME_RULE, EMAIL_RULE]
    flagged = semi_match_any(roster, contacts, rules, "_listed", compare=compare)
    return flagged.withColumn("active", _next_active_flag(col("_listed"), states)).drop(
        "_listed"
    )


def _rename_and_update_active_flag(
    roster: DataFrame, contacts: DataFrame, compare: Comparison
) -> DataFrame:
    """``rename`` and then ``_follow_lists``, with a single lookup by name.

    A renamed row needs no second one: it bears a listed contact's name, unless its surname is null.
    Only the rows that are not listed by name are shuffled once more, to be looked up by email.
    """
    own = expr(_ROSTER_LIST_FILTER)
    former = col("_former")
    new = col("_new")
    surname = when(former, col("maiden_name")).when(own, col("last_name"))
    surnames = when(former & own, struct("last_name", "maiden_name"))
    names = (
        contacts.withColumn("_former", explode(lit([False, True])))
        .groupBy(compare(surname).alias("last"), compare("first_name").alias("first"))
        .agg(F.min(surnames).alias("_new"), lit(True).alias("_named"))
        .hint("shuffle_hash")
    )
    found = lookup(
        roster, names, {"last": compare("last_name"), "first": compare("first_name")}
    )
    hit = new.isNotNull() & col("active").eqNullSafe(1)
    taken = {
        n: when(hit, new[n]).otherwise(col(n)) for n in ("maiden_name", "last_name")
    }
    renamed = found.withColumns(taken | {"_renamed": hit}).drop("_new")
    by_name = when(isnotnull("last_name"), col("_named")).isNotNull()
    others = renamed.where(~by_name)
    mailed = semi_match_any(others, contacts, [EMAIL_RULE], "_listed", compare=compare)
    flagged = (
        renamed.where(by_name).withColumn("_listed", lit(True)).unionByName(mailed)
    )
    followed = flagged.withColumn("active", _next_active_flag(col("_listed"), [0, 1]))
    return followed.drop("_named", "_listed")


def _next_active_flag(listed: Column, states: list[int]) -> Column:
    return when(col("active").isin(states), listed.cast("int")).otherwise(col("active"))
