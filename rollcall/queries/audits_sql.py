"""The expected results of the audit queries, in DuckDB SQL."""

from rollcall.queries.common_sql import (
    ANY_RULE_MATCH,
    EMAIL_MATCH,
    MAIDEN_NAME_MATCH,
    NAME_MATCH,
    CLEANED_COLUMNS,
    CONTACTS,
    IS_SYNCED,
    MEMBERS,
    EMPLOYEE_LOOKUP_NAME,
    TABLE_TYPE,
    FULL_NAME_EXPR,
    address,
    fold,
    team_match_condition,
)

ANTI_MATCH_ANY = f"""
SELECT 'roster' AS side, NULL::BIGINT AS member_id, {FULL_NAME_EXPR} AS name, email, phone
FROM roster c WHERE NOT EXISTS (FROM team t WHERE {team_match_condition()})
UNION ALL
SELECT 'team', member_id, full_name, email, phone
FROM team t WHERE NOT EXISTS (FROM roster c WHERE {team_match_condition()})
"""

SEMI_MATCH_ANY = f"""
SELECT *, by_name OR by_email AS on_roster
FROM (
    SELECT entry_name, snapshot_date, email, first_name, last_name,
           EXISTS (FROM roster r WHERE r.active = 1 AND {NAME_MATCH}) AS by_name,
           EXISTS (FROM roster r WHERE r.active = 1 AND {EMAIL_MATCH}) AS by_email
    FROM list_snapshots c
)
"""

MATCH_EXPLAIN = f"""
SELECT *, CASE matched_rows WHEN 0 THEN 'new' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS verdict
FROM (
    SELECT page_no, member_pos, table_type, email,
           (SELECT count(*) FROM roster r WHERE {NAME_MATCH}) AS name_rows,
           (SELECT count(*) FROM roster r WHERE {MAIDEN_NAME_MATCH}) AS maiden_rows,
           (SELECT count(*) FROM roster r WHERE {EMAIL_MATCH}) AS email_rows,
           (SELECT count(*) FROM roster r WHERE {ANY_RULE_MATCH}) AS matched_rows
    FROM (
        SELECT page_no, member_pos, {TABLE_TYPE} AS table_type, {CLEANED_COLUMNS}
        FROM {MEMBERS} WHERE {IS_SYNCED}
    ) c
)
"""

EMPLOYEE_LINK_AUDIT = f"""
WITH candidates AS (
    SELECT {fold("name")} AS name, count(DISTINCT employee_id) AS ids, min(employee_id) AS chosen_id
    FROM employees GROUP BY 1
)
SELECT {fold(EMPLOYEE_LOOKUP_NAME)} AS lookup_name, count(*) AS roster_rows,
       coalesce(ids, 0) AS employee_ids, chosen_id,
       CASE WHEN ids > 1 THEN 'ambiguous' WHEN ids = 1 THEN 'unique' ELSE 'none' END AS outcome,
       count(*) FILTER (employee_id <> chosen_id) AS conflicting_rows
FROM roster LEFT JOIN candidates ON name = {fold(EMPLOYEE_LOOKUP_NAME)}
GROUP BY ALL
"""

ROSTER_MERGE_DUPLICATES = f"""
SELECT *, count(*) OVER person AS copies
FROM roster WHERE contains(email, '@')
WINDOW person AS (PARTITION BY {fold("email")}, {fold("first_name")}, {fold("last_name")})
QUALIFY row_number() OVER (
    person ORDER BY active IS DISTINCT FROM 1, employee_id, maiden_name, notes, email, first_name,
                    last_name, phone, active
) = 1
UNION ALL
SELECT *, 1 FROM roster WHERE contains(email, '@') IS NOT TRUE
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT {address("email")} AS address, {fold("spelled")} AS name
    FROM (
        SELECT email, {FULL_NAME_EXPR} AS spelled FROM {MEMBERS}
        UNION ALL SELECT email, {FULL_NAME_EXPR} FROM roster
        UNION ALL SELECT email, concat(first_name, ' ') || nullif(maiden_name, '') FROM roster
        UNION ALL SELECT email, full_name FROM team
    )
    WHERE address IS NOT NULL AND name <> ''
),
reach AS (
    SELECT address, address AS other FROM pairs
    UNION
    SELECT reach.address, b.address
    FROM reach JOIN pairs a ON a.address = reach.other JOIN pairs b ON b.name = a.name
)
SELECT address, name, cluster_address, count(*) OVER (PARTITION BY cluster_address) AS cluster_size
FROM pairs
JOIN (SELECT address, min(other) AS cluster_address FROM reach GROUP BY 1) USING (address)
"""

SURNAME_CHAINS = f"""
WITH RECURSIVE changes AS (
    SELECT first_name, former_name, count(DISTINCT later) AS choices, min(later) AS next_name
    FROM (
        SELECT {fold("first_name")}, {fold("maiden_name")}, {fold("last_name")}
        FROM (FROM roster UNION ALL BY NAME FROM {CONTACTS})
    ) AS folded (first_name, former_name, later)
    WHERE first_name <> '' AND former_name <> '' AND later <> '' AND former_name <> later
    GROUP BY ALL
),
walks AS (
    SELECT first_name, former_name, [next_name] AS passed FROM changes
    UNION ALL
    SELECT w.first_name, w.former_name, list_append(passed, c.next_name)
    FROM walks w JOIN changes c ON c.first_name = w.first_name AND c.former_name = passed[-1]
    WHERE NOT list_contains(passed, c.next_name)
),
ended AS (
    FROM walks w ANTI JOIN changes c ON c.first_name = w.first_name AND c.former_name = passed[-1]
)
SELECT changes.*, passed[-1] AS current_name, len(passed)::INT AS hops
FROM changes LEFT JOIN ended USING (first_name, former_name)
"""
