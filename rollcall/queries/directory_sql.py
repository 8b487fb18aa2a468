"""DuckDB reference SQL for the address book queries."""

from rollcall.queries.common_sql import (
    NORMALIZED_PHONE,
    CLEANED_COLUMNS,
    CONTACTS,
    IS_LIST,
    IS_SYNCED,
    MEMBERS,
    TABLE_TYPE,
    address,
    maiden_name,
    same,
    upper,
)

LIST_ADDRESSES = f"""(
    SELECT DISTINCT entry_name, {address("email")} AS address
    FROM {MEMBERS} WHERE {IS_LIST} AND address IS NOT NULL
)"""

_PATH_CTES = f"""
edges (src, dst) AS (
    SELECT DISTINCT entry_name, unnest(sublists) FROM address_book WHERE {IS_LIST}
),
paths (src, dst, steps) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges WHERE dst IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.steps + 1
    FROM paths p JOIN edges e ON p.dst = e.src AND e.dst IS NOT NULL
    ANTI JOIN recurring.paths known ON known.src = p.src AND known.dst = e.dst
)"""


def _cleaned_value_counts_sql(column: str, cleaned_expr: str) -> str:
    return f"""
SELECT {column}, {cleaned_expr} AS cleaned, count(*) AS row_count FROM list_snapshots GROUP BY 1
"""


DIRECTORY_MEMBERS = f"FROM {MEMBERS}"

CONTACTS_EXTRACT = f"FROM {CONTACTS}"

TAG_GROUPS = f"""
SELECT page_no, entry_name, {TABLE_TYPE} AS table_type,
       coalesce(list_count(members), 0)::INT AS users
FROM address_book WHERE {IS_SYNCED}
"""

NORMALIZE_CONTACTS = f"SELECT page_no, member_pos, {CLEANED_COLUMNS} FROM {MEMBERS}"

MAIDEN_NAME = _cleaned_value_counts_sql("display_name", maiden_name("display_name"))

CLEAN_EMAIL = _cleaned_value_counts_sql("email", f"coalesce({upper('email')}, 'NONE')")

CLEAN_PHONE = _cleaned_value_counts_sql(
    "phone", f"coalesce({NORMALIZED_PHONE}, 'None')"
)

ROW_ORDINAL = f"""
SELECT row_number() OVER (ORDER BY page_no, member_pos) - 1 AS ordinal,
       row_number() OVER (PARTITION BY entry_type, entry_name ORDER BY page_no, member_pos) - 1
           AS list_ordinal,
       page_no, member_pos, entry_type, entry_name, email
FROM {MEMBERS}
"""

NESTED_LIST_EXPANSION = f"""
WITH RECURSIVE {_PATH_CTES}
SELECT entry_name, address, min(depth) AS depth
FROM (
    SELECT entry_name, address, 0 AS depth FROM {LIST_ADDRESSES}
    UNION ALL
    SELECT src, address, steps FROM paths JOIN {LIST_ADDRESSES} ON dst = entry_name
)
GROUP BY ALL
"""

NESTED_LIST_CYCLES = f"""
WITH RECURSIVE {_PATH_CTES}
SELECT there.src AS entry_name, min(there.dst) AS loop_name, count(*) AS loop_size,
       min(there.steps) FILTER (there.src = there.dst) AS shortest_loop
FROM paths there JOIN paths back ON there.src = back.dst AND there.dst = back.src
GROUP BY there.src
"""

DANGLING_SUBLISTS = f"""
WITH lists AS (FROM address_book WHERE {IS_LIST})
SELECT *, (SELECT min(entry_name) FROM lists WHERE {same("entry_name", "sublist")})
              AS probably_meant
FROM (SELECT DISTINCT entry_name, unnest(sublists) AS sublist FROM lists)
WHERE sublist NOT IN (SELECT entry_name FROM lists)
"""

# Exact Jaccard similarity of each pair of lists sharing a member, used to validate the estimate.
LIST_SIMILARITIES = f"""
WITH sets AS (SELECT *, count(*) OVER (PARTITION BY entry_name) AS size FROM {LIST_ADDRESSES})
SELECT a.entry_name AS list_a, b.entry_name AS list_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.address = b.address AND a.entry_name < b.entry_name
GROUP BY a.entry_name, b.entry_name, a.size, b.size
"""
