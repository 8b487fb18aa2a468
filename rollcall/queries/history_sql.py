"""DuckDB reference SQL for the queries on dated list exports."""

from rollcall.queries.common_sql import (
    ANY_RULE_MATCH,
    CLEANED_COLUMNS_KEEP_NULLS,
    IS_LIST,
    MEMBERS,
    LIST_SNAPSHOT_ROWS,
    FULL_NAME_EXPR,
    address,
    fold,
)

_EXPORT_MEMBERSHIP_CTES = f"""
exports AS (
    SELECT *, row_number() OVER list AS number, lag(snapshot_date) OVER list AS previous_date,
           lead(snapshot_date) OVER list AS next_date
    FROM (SELECT DISTINCT entry_name, snapshot_date FROM {LIST_SNAPSHOT_ROWS})
    WINDOW list AS (PARTITION BY entry_name ORDER BY snapshot_date)
),
holdings AS (
    SELECT DISTINCT exports.*, address
    FROM exports JOIN {LIST_SNAPSHOT_ROWS} USING (entry_name, snapshot_date) WHERE address IS NOT NULL
)"""


def _at_risk_condition(count_column: str) -> str:
    last_nonzero_count = f"""(
        SELECT arg_max(e.{count_column}, e.snapshot_date) FROM days e
        WHERE e.snapshot_date < days.snapshot_date AND e.{count_column} > 0
    )"""
    return f"roster_contacts + team_contacts > 0 AND {count_column} * 2 < coalesce({last_nonzero_count}, 1)"


SNAPSHOT_GUARD = f"""
WITH days AS (
    SELECT snapshot_date,
           count(*) FILTER (entry_type = 'EX' AND entry_name = 'strategic') AS roster_contacts,
           count(*) FILTER (entry_type = 'EX' AND entry_name = 'CostAssurance') AS team_contacts
    FROM list_snapshots GROUP BY 1
)
SELECT *, roster_contacts + team_contacts > 0 AS would_run,
       {_at_risk_condition("roster_contacts")} AS roster_at_risk, {_at_risk_condition("team_contacts")} AS team_at_risk
FROM days
"""

SNAPSHOT_DIFF = f"""
WITH {_EXPORT_MEMBERSHIP_CTES},
neighbours AS (
    SELECT *, lag(number) OVER person AS held_before, lead(number) OVER person AS held_next
    FROM holdings WINDOW person AS (PARTITION BY entry_name, address ORDER BY number)
)
SELECT entry_name, snapshot_date, address, previous_date,
       if(held_before IS NULL, 'joined', 'returned') AS change
FROM neighbours WHERE number > 1 AND held_before IS DISTINCT FROM number - 1
UNION ALL
SELECT entry_name, next_date, address, snapshot_date, 'left'
FROM neighbours WHERE next_date IS NOT NULL AND held_next IS DISTINCT FROM number + 1
"""

MEMBERSHIP_SPELLS = f"""
WITH {_EXPORT_MEMBERSHIP_CTES}
SELECT entry_name, address, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       last(next_date ORDER BY number) AS left_on, count(*) AS exports
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY entry_name, address ORDER BY number) AS spell
    FROM holdings
)
GROUP BY entry_name, address, spell
"""

CONTACT_HISTORY = f"""
WITH days AS (
    SELECT {address("email")} AS address, snapshot_date AS valid_from, first_name, last_name, phone
    FROM list_snapshots WHERE address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY address, snapshot_date
        ORDER BY received_at DESC, first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST
    ) = 1
),
periods AS (
    FROM days
    QUALIFY [first_name, last_name, phone] IS DISTINCT FROM
            lag([first_name, last_name, phone]) OVER (PARTITION BY address ORDER BY valid_from)
)
SELECT address, valid_from, lead(valid_from) OVER person AS valid_to, first_name, last_name, phone,
       row_number() OVER person > 1 AND last_name IS DISTINCT FROM lag(last_name) OVER person
           AS surname_changed
FROM periods WINDOW person AS (PARTITION BY address ORDER BY valid_from)
"""

ALL_LISTS_RECONCILE = f"""
WITH last_exports AS (
    SELECT entry_name, max(snapshot_date) AS snapshot_date FROM list_snapshots
    WHERE {IS_LIST} AND entry_name IN (SELECT entry_name FROM address_book WHERE {IS_LIST})
    GROUP BY 1
),
earlier AS (
    SELECT DISTINCT * EXCLUDE (phone) FROM (
        SELECT entry_name, {CLEANED_COLUMNS_KEEP_NULLS}
        FROM list_snapshots SEMI JOIN last_exports USING (entry_name, snapshot_date) WHERE {IS_LIST}
    )
),
today AS (
    SELECT DISTINCT * EXCLUDE (phone) FROM (
        SELECT entry_name, {CLEANED_COLUMNS_KEEP_NULLS}
        FROM {MEMBERS} SEMI JOIN last_exports USING (entry_name) WHERE {IS_LIST}
    )
)
SELECT entry_name,
       if(EXISTS (FROM earlier r WHERE r.entry_name = c.entry_name AND {ANY_RULE_MATCH}),
          'stayed', 'joined') AS change,
       email, first_name, maiden_name, last_name
FROM today c
UNION ALL
SELECT entry_name, 'left', email, first_name, maiden_name, last_name
FROM earlier r WHERE NOT EXISTS (FROM today c WHERE r.entry_name = c.entry_name AND {ANY_RULE_MATCH})
"""

APPROX_HOT_MATCH_KEYS = f"""
SELECT kind, {fold("spelled")} AS match_key, count(*) AS row_estimate
FROM (
    SELECT unnest(['email', 'phone', 'name']) AS kind,
           unnest([coalesce(email, 'none'), coalesce(phone, 'none'), {FULL_NAME_EXPR}]) AS spelled
    FROM list_snapshots
)
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM list_snapshots)
"""

# Exact values used to validate the approximate queries.
EXACT_LIST_REACH = f"""
SELECT if(entry_name IS NULL, 'total', 'list') AS level, coalesce(entry_name, '(all)') AS list_name,
       count(*) AS row_count, count(DISTINCT address) AS reach
FROM {LIST_SNAPSHOT_ROWS} WHERE address IS NOT NULL GROUP BY ROLLUP (entry_name)
"""

SORTED_DELAYS = """
SELECT snapshot_date, list_sort(list(floor(epoch(received_at) - epoch(snapshot_date))::BIGINT))
FROM list_snapshots GROUP BY 1
"""
