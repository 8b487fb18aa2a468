"""DuckDB reference SQL for end-to-end sync runs."""

from rollcall.queries.common_sql import (
    MAIDEN_NAME_MATCH,
    CONTACTS,
    EMPLOYEE_LOOKUP_NAME,
    FULL_NAME_EXPR,
    same,
)
from rollcall.queries.roster_sql import ROSTER_CHANGE_SET, ROSTER_INSERT, ROSTER_SYNC
from rollcall.queries.team_sql import TEAM_DEACTIVATE, TEAM_INSERT, TEAM_SYNC

_ROWS_BY_STEP = {
    "contacts": CONTACTS,
    "roster_insert": "changes WHERE change = 'insert'",
    "roster_link": f"grown WHERE EXISTS (FROM employees WHERE {same('name', EMPLOYEE_LOOKUP_NAME)})",
    "roster_rename": f"""grown r
        WHERE active = 1 AND EXISTS (FROM {CONTACTS} c WHERE table_type = 0 AND {MAIDEN_NAME_MATCH})""",
    "roster_reactivate": "changes WHERE old_active = 0 AND new_active = 1",
    "roster_deactivate": "changes WHERE old_active = 1 AND new_active = 0",
    "roster_rows": "grown",
    "team_insert": f"({TEAM_INSERT})",
    "team_deactivate": f"({TEAM_DEACTIVATE} EXCEPT FROM team)",
    "team_rows": f"({TEAM_SYNC})",
}

DIRECTORY_SYNC = (
    f"WITH changes AS ({ROSTER_CHANGE_SET}), grown AS ({ROSTER_INSERT})\n"
    + (
        "\nUNION ALL\n".join(
            f"SELECT '{step}' AS step, count(*) AS row_count FROM {from_clause}"
            for step, from_clause in _ROWS_BY_STEP.items()
        )
    )
)

DIRECTORY_SYNC_RESTART = f"""
SELECT 'roster' AS target, employee_id AS id, {FULL_NAME_EXPR} AS name, maiden_name AS detail,
       active::VARCHAR AS state, email, phone
FROM ({ROSTER_SYNC})
UNION ALL
SELECT 'team', member_id, full_name, initials, status, email, phone FROM ({TEAM_SYNC})
"""

DATABASE_SYNC = ROSTER_SYNC
