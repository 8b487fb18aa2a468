"""DuckDB reference SQL for the key-value store queries."""

_VERSIONS = """(
    WITH changes AS (
        SELECT DISTINCT * FROM setting_changes
        WHERE op = 'clear' OR (op IN ('put', 'delete') AND setting_key <> '')
    ),
    versions AS (
        SELECT *, NULL AS seq, false AS is_secret FROM setting_store
        UNION ALL
        SELECT store_id, setting_key, setting_value, seq, is_secret FROM changes WHERE op = 'put'
    )
    SELECT v.*, min(c.seq) AS to_seq, arg_min(c.op, c.seq) AS ended_by
    FROM versions v
    LEFT JOIN changes c
      ON c.store_id = v.store_id AND (c.op = 'clear' OR c.setting_key = v.setting_key)
         AND (v.seq IS NULL OR c.seq > v.seq)
    GROUP BY ALL
)"""

APPLY_CHANGES = f"""
SELECT store_id, setting_key, setting_value, seq AS last_seq FROM {_VERSIONS} WHERE to_seq IS NULL
"""

SETTINGS_SAVE = f"""
SELECT store_id, setting_key, setting_value, is_secret IS NOT FALSE AS encrypted
FROM {_VERSIONS} WHERE to_seq IS NULL AND (seq IS NULL OR setting_value <> '')
"""

SETTINGS_HISTORY = f"""
SELECT store_id, setting_key, setting_value, seq AS from_seq, to_seq, ended_by FROM {_VERSIONS}
"""
