"""DuckDB reference SQL for the table and error store queries."""

from rollcall.queries.common_sql import strip


def _order_by_ascending(columns: str) -> str:
    return ", ".join(f"{column} NULLS FIRST" for column in columns.split())


def _extract_json_string(key: str) -> str:
    trimmed_value = strip(f"contact ->> '{key}'")
    return f"CASE WHEN json_type(contact, '{key}') = 'VARCHAR' THEN {trimmed_value} END AS {key}"


_UPLOAD_ORDER = _order_by_ascending(
    "entry_name entry_type snapshot_date received_at email first_name display_name last_name phone"
)
_INDEX_ORDER = _order_by_ascending(
    "name employee_id department hired_on weekly_hours contractor"
)

DATABASE_QUERY = "FROM employees WHERE contractor IS NOT TRUE"

TABLE_APPEND = f"""
SELECT upload, row_number() OVER (PARTITION BY upload ORDER BY {_UPLOAD_ORDER}) - 1 AS linenumber,
       * EXCLUDE (upload)
FROM (
    SELECT *, if(epoch_us(received_at) < epoch_us(snapshot_date + 1), 1, 2) AS upload
    FROM list_snapshots
)
"""

TABLE_REPLACE = (
    "SELECT email, first_name, last_name, employee_id FROM roster WHERE active = 1"
)

TABLE_CREATE = f"""
SELECT row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1 AS "index", * FROM employees
"""

UNION_DISTINCT = """
SELECT email, first_name, maiden_name, last_name, phone FROM roster
UNION BY NAME SELECT full_name, phone, email FROM team
UNION BY NAME SELECT phone, last_name, first_name, email FROM list_snapshots
"""

SUBTRACT_ROWS = """
FROM team WHERE contains(email, '@')
QUALIFY member_id = min(member_id) OVER (
    PARTITION BY team, position, full_name, initials, status, phone, email
)
"""

STRIP_STRINGS = f"""
SELECT active, {strip("COLUMNS('^(email|.*_name|phone)$')")}, employee_id, {strip("notes")} AS notes
FROM roster
"""

QUARANTINE_APPEND = """
FROM error_store
UNION ALL
SELECT bucket,
       (SELECT coalesce(max(batch_id), 0) FROM error_store) + dense_rank() OVER (ORDER BY turn),
       row_number() OVER (PARTITION BY turn ORDER BY item NULLS FIRST) - 1, item
FROM (
    SELECT 1, 'default', email FROM roster WHERE active IS NULL OR active NOT IN (0, 1)
    UNION ALL
    SELECT 3, 'employees', name FROM employees WHERE employee_id IS NULL
) AS reported (turn, bucket, item)
"""

QUARANTINE_DRAIN = """
SELECT *, CASE bucket WHEN 'default' THEN 1 WHEN 'contacts' THEN 2 ELSE 0 END AS drained_by
FROM error_store
"""

QUARANTINE_REPLAY = f"""
WITH parsed AS (
    SELECT batch_id, item_pos, json_type(contact) AS kind, {_extract_json_string("email")},
           {_extract_json_string("first_name")}, {_extract_json_string("last_name")}, {_extract_json_string("phone")}
    FROM (SELECT *, try_cast(item AS JSON) AS contact FROM error_store WHERE bucket = 'contacts')
)
SELECT batch_id, item_pos,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
            WHEN contains(email, '@') AND first_name <> '' AND last_name <> '' THEN 'loaded'
            ELSE 'incomplete' END AS outcome,
       email, first_name, last_name, phone
FROM parsed
"""
