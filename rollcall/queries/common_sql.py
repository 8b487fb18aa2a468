"""DuckDB SQL fragments shared by the expected results of several queries.

The SQL favors readability over speed: it joins on ``OR`` conditions, uses unpartitioned windows
and compares all pairs. That makes it an independent check of the Spark plans.
"""


def lower(expr: str) -> str:
    """Lowercase ``expr``. This and ``upper`` add the length-changing case mappings DuckDB lacks."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def upper(expr: str) -> str:
    return f"upper(replace({expr}, 'ß', 'SS'))"


def fold(expr: str) -> str:
    return lower(f"rtrim({expr}, ' ')")


def same(left: str, right: str) -> str:
    return f"{fold(left)} = {fold(right)}"


def strip(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def address(email: str) -> str:
    return f"CASE WHEN contains({email}, '@') THEN {fold(email)} END"


def maiden_name(display_name: str) -> str:
    name_parts = f"string_split({display_name}, ' ')"
    return (
        f"CASE WHEN len({name_parts}) = 3 THEN translate({name_parts}[2], '()', '') END"
    )


IS_LIST = "entry_type = 'EX' AND entry_name IS NOT NULL"
IS_SYNCED = "entry_type = 'EX' AND entry_name IN ('strategic', 'CostAssurance')"
TABLE_TYPE = "CASE entry_name WHEN 'strategic' THEN 0 ELSE 1 END"
EMPLOYEE_LOOKUP_NAME = "concat(first_name, ' ', coalesce(maiden_name, last_name))"
FULL_NAME_EXPR = "concat(first_name, ' ', last_name)"
NORMALIZED_PHONE = strip("replace(phone, '-', '')")

CLEANED_COLUMNS = f"""
    coalesce({upper("email")}, 'NONE') AS email, first_name,
    {maiden_name("display_name")} AS maiden_name, last_name,
    coalesce({NORMALIZED_PHONE}, 'None') AS phone"""

CLEANED_COLUMNS_KEEP_NULLS = f"""
    {upper("email")} AS email, first_name, {maiden_name("display_name")} AS maiden_name,
    last_name, {NORMALIZED_PHONE} AS phone"""

MEMBERS = """(
    SELECT page_no, member_pos::INT AS member_pos, entry_type, entry_name, member.*
    FROM (
        SELECT *, unnest(members) AS member, generate_subscripts(members, 1) - 1 AS member_pos
        FROM address_book
    )
    WHERE member IS NOT NULL
)"""

CONTACTS = f"(SELECT {TABLE_TYPE} AS table_type, {CLEANED_COLUMNS} FROM {MEMBERS} WHERE {IS_SYNCED})"

STRICT_CONTACTS = f"""(
    SELECT DISTINCT {TABLE_TYPE} AS table_type, {CLEANED_COLUMNS_KEEP_NULLS}
    FROM {MEMBERS} WHERE {IS_SYNCED}
)"""

DATED_CONTACTS = f"""(
    SELECT snapshot_date, {TABLE_TYPE} AS table_type, {CLEANED_COLUMNS}
    FROM list_snapshots WHERE {IS_SYNCED}
)"""

LIST_SNAPSHOT_ROWS = (
    f"(SELECT *, {address('email')} AS address FROM list_snapshots WHERE {IS_LIST})"
)

# Match conditions between a contact (alias c) and a roster row (alias r).
NAME_MATCH = (
    f"({same('c.first_name', 'r.first_name')} AND {same('c.last_name', 'r.last_name')})"
)
MAIDEN_NAME_MATCH = f"({same('c.first_name', 'r.first_name')} AND {same('c.maiden_name', 'r.last_name')})"
EMAIL_MATCH = same("c.email", "r.email")
ANY_RULE_MATCH = f"({NAME_MATCH} OR {MAIDEN_NAME_MATCH} OR {EMAIL_MATCH})"
IS_NEW_CONTACT = (
    f"c.table_type = 0 AND NOT EXISTS (FROM roster r WHERE {ANY_RULE_MATCH})"
)


def team_match_condition(former_name_counts: str = "true") -> str:
    """Build the match condition between a person (alias c) and a team row (alias t)."""
    name_match = same("t.full_name", "concat(c.first_name, ' ', c.last_name)")
    former_name_match = same("t.full_name", "concat(c.first_name, ' ', c.maiden_name)")
    return f"({same('t.email', 'c.email')} OR {name_match} OR ({former_name_counts} AND {former_name_match}))"
