"""DuckDB reference SQL for the final output tables of the streaming jobs."""

from rollcall.queries.common_sql import (
    DATED_CONTACTS,
    IS_NEW_CONTACT,
    LIST_SNAPSHOT_ROWS,
    address,
)
from rollcall.queries.settings_sql import APPLY_CHANGES

STREAM_CONTACTS_INGEST = f"SELECT DISTINCT * FROM {DATED_CONTACTS}"

STREAM_NEWCOMER_ALERTS = f"""
SELECT DISTINCT email, first_name, last_name FROM {DATED_CONTACTS} c WHERE {IS_NEW_CONTACT}
"""

STREAM_LATEST_CONTACT = f"""
SELECT {address("email")} AS address, first_name, last_name, phone,
       min(snapshot_date) OVER (PARTITION BY address) AS first_seen, snapshot_date AS last_seen
FROM list_snapshots WHERE address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address
    ORDER BY snapshot_date DESC, received_at DESC,
             first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST
) = 1
"""

STREAM_LIST_SIZES = f"""
SELECT entry_name, snapshot_date, count(*) AS row_count, count(DISTINCT address) AS addresses,
       count(*) FILTER (epoch_us(received_at) >= epoch_us(snapshot_date + 2)) AS late_rows,
       max(received_at) AS last_received
FROM {LIST_SNAPSHOT_ROWS} GROUP BY ALL
"""

STREAM_DEPARTURES = f"""
SELECT *, (list_date - last_seen)::INT AS days_absent
FROM (
    SELECT entry_name, address, max(snapshot_date) AS last_seen,
           max(last_seen) OVER (PARTITION BY entry_name) AS list_date
    FROM {LIST_SNAPSHOT_ROWS} GROUP BY entry_name, address
)
WHERE address IS NOT NULL AND days_absent >= 7
"""

STREAM_APPLY_CHANGES = APPLY_CHANGES
