"""DuckDB reference SQL for the roster queries."""

from collections.abc import Callable

from rollcall.queries.common_sql import (
    EMAIL_MATCH,
    MAIDEN_NAME_MATCH,
    NAME_MATCH,
    CONTACTS,
    IS_NEW_CONTACT,
    EMPLOYEE_LOOKUP_NAME,
    STRICT_CONTACTS,
    fold,
    same,
)

_NEW_ROW_COLUMNS = """
    1 AS active, email, first_name, maiden_name, last_name, phone,
    NULL::BIGINT AS employee_id, NULL::VARCHAR AS notes"""

_IS_LISTED = f"""EXISTS (
    FROM {CONTACTS} c WHERE (c.table_type = 0 AND {NAME_MATCH}) OR {MAIDEN_NAME_MATCH} OR {EMAIL_MATCH}
)"""


def _synced_roster_sql(
    contacts_sql: str, equals: Callable[[str, str], str] = same
) -> str:
    """Build SQL for the synced roster, with existing rows' prior values in the ``old`` struct."""
    first_name_match = equals("c.first_name", "r.first_name")
    name_match = f"({first_name_match} AND {equals('c.last_name', 'r.last_name')})"
    maiden_name_match = (
        f"({first_name_match} AND {equals('c.maiden_name', 'r.last_name')})"
    )
    email_match = equals("c.email", "r.email")
    employee_lookup = f"FROM employees e WHERE {equals('e.name', EMPLOYEE_LOOKUP_NAME)}"
    return f"""(
    WITH contacts AS MATERIALIZED {contacts_sql},
    inserted AS (
        SELECT *, r AS old FROM roster r
        UNION ALL
        SELECT {_NEW_ROW_COLUMNS}, NULL FROM contacts c
        WHERE table_type = 0
          AND NOT EXISTS (FROM roster r WHERE {name_match} OR {maiden_name_match} OR {email_match})
    ),
    linked AS (
        SELECT * REPLACE (
            CASE WHEN EXISTS (FROM contacts) AND EXISTS ({employee_lookup})
                 THEN (SELECT min(e.employee_id) {employee_lookup}) ELSE employee_id END AS employee_id
        )
        FROM inserted
    ),
    renamed AS (
        SELECT * EXCLUDE (winner) REPLACE (
            if(winner IS NULL, maiden_name, winner.maiden_name) AS maiden_name,
            if(winner IS NULL, last_name, winner.last_name) AS last_name
        )
        FROM (
            SELECT *, (
                SELECT c FROM contacts c WHERE r.active = 1 AND c.table_type = 0 AND {maiden_name_match}
                ORDER BY c.last_name NULLS FIRST, c.maiden_name LIMIT 1
            ) AS winner
            FROM linked r
        )
    )
    SELECT * REPLACE (
        CASE WHEN active IN (0, 1) AND EXISTS (FROM contacts) THEN EXISTS (
            FROM contacts c WHERE (c.table_type = 0 AND {name_match}) OR {maiden_name_match} OR {email_match}
        )::INT ELSE active END AS active
    )
    FROM renamed r
)"""


_MATCHABLE_CONTACTS = f"""(
    FROM {STRICT_CONTACTS}
    WHERE table_type = 0 AND (email IS NOT NULL OR first_name || last_name IS NOT NULL)
)"""

ROSTER_SYNC = f"SELECT * EXCLUDE (old) FROM {_synced_roster_sql(CONTACTS)}"

ROSTER_SYNC_EXACT = (
    f"SELECT * EXCLUDE (old) FROM {_synced_roster_sql(CONTACTS, '{} = {}'.format)}"
)

ROSTER_SYNC_STRICT = (
    f"SELECT * EXCLUDE (old) FROM {_synced_roster_sql(_MATCHABLE_CONTACTS)}"
)

ROSTER_CHANGE_SET = f"""
SELECT if(old IS NULL, 'insert', 'update') AS change, email, first_name,
       old.active AS old_active, active AS new_active,
       old.maiden_name AS old_maiden_name, maiden_name AS new_maiden_name,
       old.last_name AS old_last_name, last_name AS new_last_name,
       old.employee_id AS old_employee_id, employee_id AS new_employee_id
FROM {_synced_roster_sql(CONTACTS)}
WHERE old IS NULL
   OR (old.active, old.maiden_name, old.last_name, old.employee_id)
      IS DISTINCT FROM (active, maiden_name, last_name, employee_id)
"""

ROSTER_INSERT = f"FROM roster UNION ALL SELECT {_NEW_ROW_COLUMNS} FROM {CONTACTS} c WHERE {IS_NEW_CONTACT}"

ROSTER_LINK_EMPLOYEE = f"""
SELECT r.* REPLACE (if(e.name IS NULL, r.employee_id, e.lowest) AS employee_id)
FROM roster r
LEFT JOIN (SELECT {fold("name")} AS name, min(employee_id) AS lowest FROM employees GROUP BY 1) e
  ON e.name = {fold(EMPLOYEE_LOOKUP_NAME)}
"""

ROSTER_RENAME = f"""
SELECT r.* REPLACE (
    if(w.table_type IS NULL, r.maiden_name, w.maiden_name) AS maiden_name,
    if(w.table_type IS NULL, r.last_name, w.last_name) AS last_name
)
FROM roster r
LEFT JOIN LATERAL (
    FROM {CONTACTS} c WHERE r.active = 1 AND c.table_type = 0 AND {MAIDEN_NAME_MATCH}
    ORDER BY c.last_name NULLS FIRST, c.maiden_name LIMIT 1
) w ON true
"""

ROSTER_REACTIVATE = f"""
SELECT * REPLACE (if(active = 0 AND {_IS_LISTED}, 1, active) AS active) FROM roster r
"""

ROSTER_DEACTIVATE = f"""
SELECT * REPLACE (if(active = 1 AND EXISTS {CONTACTS} AND NOT {_IS_LISTED}, 0, active) AS active)
FROM roster r
"""

ROSTER_UPSERT_DETAILS = f"""
WITH winners AS (
    FROM {CONTACTS}
    WHERE table_type = 0 AND contains(email, '@') AND first_name || last_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {fold("first_name")}, {fold("last_name")}
        ORDER BY email, phone, first_name, last_name, maiden_name NULLS FIRST
    ) = 1
)
SELECT r.* REPLACE (
    coalesce(c.email, r.email) AS email, if(c.phone NOT IN ('None', ''), c.phone, r.phone) AS phone
)
FROM roster r LEFT JOIN winners c ON {NAME_MATCH}
UNION ALL
SELECT {_NEW_ROW_COLUMNS} FROM winners c WHERE NOT EXISTS (FROM roster r WHERE {NAME_MATCH})
"""

PROJECT_NEW_ROWS = f"SELECT {_NEW_ROW_COLUMNS} FROM {CONTACTS} WHERE table_type = 0"

LOOKUP_NAME = f"""
SELECT first_name, maiden_name, last_name, {EMPLOYEE_LOOKUP_NAME} AS lookup_name FROM roster
"""
