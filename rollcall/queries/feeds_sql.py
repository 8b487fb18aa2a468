"""DuckDB reference SQL for the XML output queries only, since DuckDB cannot parse XML."""

_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"


def _text(column: str) -> str:
    return f"regexp_replace(nullif({column}, ''), '{_INVALID_XML_CHARS}', '', 'g')"


def _number_to_text(column: str) -> str:
    return f"nullif({column}, 0)::VARCHAR"


def _var_element(column: str) -> str:
    value = (
        _number_to_text(column)
        if column in ("active", "employee_id")
        else _text(column)
    )
    escaped = (
        f"replace(replace(replace({value}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    start_tag = f'    <var var_name="{column}">'
    return f"'{start_tag}' || replace({escaped}, chr(13), '&#13;') || '</var>'"


_ROSTER_COLUMNS = (
    "active email first_name maiden_name last_name phone employee_id notes".split()
)

XML_ENCODE = f"""
SELECT email, array_to_string(['  <record>'] || lines || ['  </record>'], chr(10)) AS record_xml,
       list_count(lines)::INT AS field_count
FROM (SELECT email, [{", ".join(map(_var_element, _ROSTER_COLUMNS))}] AS lines FROM roster)
"""

XML_EXPORT = f"""
SELECT {_number_to_text("employee_id")} AS employee_id, {_text("name")} AS name,
       {_text("department")} AS department, hired_on::VARCHAR AS hired_on,
       {_number_to_text("weekly_hours")} AS weekly_hours, if(contractor, 'true', NULL) AS contractor
FROM employees
"""
