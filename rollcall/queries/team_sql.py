"""DuckDB SQL that computes the expected results of the team queries."""

from rollcall.queries.common_sql import (
    CONTACTS,
    STRICT_CONTACTS,
    FULL_NAME_EXPR,
    fold,
    lower,
    same,
    team_match_condition,
)

_SHORT_INITIALS = "concat(left(first_name, 1), left(last_name, 1))"
_LONG_INITIALS = "concat(left(first_name, 1), left(last_name, 2))"
_INITIALS_COLLISION_COUNT = (
    f"(SELECT count(*) FROM team t WHERE {same('t.initials', _SHORT_INITIALS)})"
)
_IS_MANAGED = f"""
    {fold("status")} = 'active'
    AND {fold("team")} IN ('cda', 'dart', 'dart/carp', 'audit', 'pfa', 'carp', 'cat')"""
_TEAM_CONTACTS = f"(FROM {CONTACTS} WHERE table_type = 1)"


def _new_rows_sql(contacts_sql: str, match_condition: str, copies: str) -> str:
    return f"""
SELECT (SELECT coalesce(max(member_id), 0) FROM team) + row_number() OVER (
           ORDER BY email NULLS FIRST, full_name, phone NULLS FIRST, initials
       ) AS member_id,
       'CAT' AS team, 'Member' AS position, full_name, initials, 'Active' AS status, phone, email
FROM (
    SELECT email, phone, {FULL_NAME_EXPR} AS full_name, if(holders > 0, {_LONG_INITIALS}, {_SHORT_INITIALS}) AS initials,
           unnest(range({copies}))
    FROM (
        SELECT *, {_INITIALS_COLLISION_COUNT} AS holders FROM {contacts_sql} c
        WHERE table_type = 1 AND NOT EXISTS (FROM team t WHERE {match_condition})
    )
)"""


def _updated_rows_sql(contacts_sql: str, match_condition: str) -> str:
    return f"""
SELECT * REPLACE (
    if({_IS_MANAGED} AND EXISTS {contacts_sql}
       AND NOT EXISTS (FROM {contacts_sql} c WHERE c.table_type = 1 AND {match_condition}),
       'InActive', status) AS status
)
FROM team t"""


_MATCHABLE_CONTACTS = f"""(
    FROM {STRICT_CONTACTS}
    WHERE table_type = 1 AND coalesce(email, first_name, last_name) IS NOT NULL
)"""
_STRICT_RULES = team_match_condition(former_name_counts="c.maiden_name <> ''")

TEAM_INSERT = _new_rows_sql(
    CONTACTS, team_match_condition(), copies="greatest(holders, 1)"
)

TEAM_DEACTIVATE = _updated_rows_sql(CONTACTS, team_match_condition())

TEAM_SYNC = f"{TEAM_DEACTIVATE} UNION ALL {TEAM_INSERT}"

TEAM_SYNC_STRICT = f"""
{_updated_rows_sql(_MATCHABLE_CONTACTS, _STRICT_RULES)}
UNION ALL
{_new_rows_sql(_MATCHABLE_CONTACTS, _STRICT_RULES, copies="1")}
"""

TEAM_TURNOVER = f"""
WITH compared AS (
    SELECT coalesce({fold("n.team")}, '(none)') AS name, o.member_id IS NULL AS is_new,
           {fold("o.status")} = 'active' AS was_active, {fold("n.status")} = 'active' AS is_active
    FROM ({TEAM_SYNC}) n LEFT JOIN team o ON n.member_id = o.member_id
)
SELECT if(name IS NULL, 'total', 'team') AS level, coalesce(name, '(all)') AS team_name,
       count(*) FILTER (was_active) AS active_before, count(*) FILTER (is_new) AS joined,
       count(*) FILTER (was_active AND NOT is_active) AS departed,
       count(*) FILTER (is_active) AS active_after,
       departed / nullif(active_before, 0) AS departure_rate
FROM compared GROUP BY ROLLUP (name)
"""

TEAM_RETURNERS = f"""
WITH stranded AS (
    FROM (SELECT * REPLACE (if(contains(email, '@'), email, NULL) AS email) FROM {_MATCHABLE_CONTACTS}) c
    WHERE NOT EXISTS (FROM team t WHERE {fold("status")} = 'active' AND {_STRICT_RULES})
)
FROM team t WHERE {fold("status")} = 'inactive' AND EXISTS (FROM stranded c WHERE {_STRICT_RULES})
"""

UNIQUE_INITIALS = f"""
WITH named AS (
    SELECT member_id, initials, regexp_extract_all(full_name, '[^ ]+') AS words,
           left(words[1], 1) || left(words[-1], 1) AS short_form,
           left(words[1], 1) || left(words[-1], 2) AS long_form
    FROM team
),
claimed AS (
    SELECT *, if(member_id = min(member_id) OVER (PARTITION BY {lower("short_form")}),
                 short_form, long_form) AS form
    FROM named
)
SELECT member_id, initials AS old_initials, form || if(k > 1, '-' || k, '') AS new_initials
FROM (
    SELECT *, row_number() OVER (PARTITION BY {lower("form")} ORDER BY member_id) AS k FROM claimed
)
"""

SCOPE_FILTER = f"FROM team WHERE {_IS_MANAGED}"

UPDATE_FROM = f"""
SELECT * REPLACE (coalesce((
    SELECT min(c.phone) FROM {_TEAM_CONTACTS} c
    WHERE {same("c.email", "t.email")} AND contains(c.email, '@') AND c.phone NOT IN ('None', '')
), phone) AS phone)
FROM team t
"""

RESOLVE_INITIALS = f"""
SELECT email, first_name, last_name, if(holders > 0, {_LONG_INITIALS}, {_SHORT_INITIALS}) AS initials, holders
FROM (SELECT *, {_INITIALS_COLLISION_COUNT} AS holders FROM {_TEAM_CONTACTS})
"""

INITIALS = f"""
SELECT {_SHORT_INITIALS} AS short_form, {_LONG_INITIALS} AS long_form, count(*) AS members FROM {_TEAM_CONTACTS} GROUP BY ALL
"""

FULL_NAME = f"""
SELECT email, {FULL_NAME_EXPR} AS full_name, concat(first_name, ' ', maiden_name) AS former_full_name
FROM {_TEAM_CONTACTS}
"""
