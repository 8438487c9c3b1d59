"""DuckDB reference SQL for the extract queries. Fields are split by a regular expression rather than a CSV parser."""

from shelfcast.schemas import DAY, EXTRACT_LAYOUTS, ID, NUMBER, TEXT

_PARSE_TEMPLATES = {
    TEXT: "{0}",
    ID: "CASE WHEN regexp_full_match({0}, '-?[0-9]+([.]0+)?') THEN try_cast(split_part({0}, '.', 1) AS BIGINT) END",
    NUMBER: "CASE WHEN regexp_full_match({0}, '-?[0-9.]+') THEN try_cast({0} AS DOUBLE) END",
    DAY: """CASE
        WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9:]{{8}})?|[0-9]+/[0-9]+/[0-9]{{4}}')
        THEN try_strptime({0}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE END""",
}

_SPLIT_FIELDS = """
SELECT *, [
    nullif(nullif(nullif(
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'NULL'), 'NaN')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM extract_lines WHERE line_text <> ''
"""


def _build_validation_sql(layout: str) -> str:
    schema = EXTRACT_LAYOUTS[layout]
    raw_exprs = {
        field.name: f"fields[{position}]" for position, field in enumerate(schema, 1)
    }
    parsed_columns = ", ".join(
        f"{_PARSE_TEMPLATES[field.dataType].format(raw_exprs[field.name])} AS {field.name}"
        for field in schema
    )
    has_parse_error = " OR ".join(
        f"({raw_expr} IS NOT NULL AND {name} IS NULL)"
        for name, raw_expr in raw_exprs.items()
    )
    return f"""
    SELECT * EXCLUDE (fields), CASE
        WHEN len(fields) <> {len(schema)} THEN 'field_count'
        WHEN {has_parse_error} THEN 'bad_value'
        WHEN coalesce(store_key, store_id) IS NULL OR coalesce(product_key, product_id) IS NULL
            OR coalesce(formatted_date, sale_date) IS NULL THEN 'missing_key' END AS reason
    FROM (SELECT *, {parsed_columns} FROM ({_SPLIT_FIELDS}) WHERE file_layout = '{layout}')
    """


CHECKED_LINES = f"""
{_build_validation_sql("current")} UNION ALL BY NAME {_build_validation_sql("legacy")} UNION ALL BY NAME
SELECT *, 'unknown_layout' AS reason FROM extract_lines
WHERE line_text <> '' AND file_layout NOT IN ('current', 'legacy')
"""

INGEST_SALES_EXTRACT = f"""
SELECT * EXCLUDE (line_id, file_name, file_layout, line_text, reason)
FROM ({_build_validation_sql("current")}) WHERE reason IS NULL
"""

MERGE_EXTRACT_LAYOUTS = f"""
SELECT * EXCLUDE (line_id, file_name, line_text, reason) FROM ({CHECKED_LINES}) WHERE reason IS NULL
"""

EXTRACT_QUARANTINE = f"""
SELECT line_id, file_name, line_text, reason FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL
"""

EXTRACT_FILE_REPORT = f"""
SELECT lines.file_name, count(*) AS line_count, count(checked.line_id) - count(reason) AS accepted_lines,
    count(reason) AS rejected_lines, count(*) - count(checked.line_id) AS skipped_lines
FROM extract_lines AS lines LEFT JOIN ({CHECKED_LINES}) AS checked ON lines.line_id = checked.line_id
GROUP BY ALL
"""
