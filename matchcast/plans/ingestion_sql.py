"""Reference SQL for parsing and validating delivered CSV files."""

from matchcast.sources.schemas import DELIVERY_COLUMNS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_PARSE_EXPR_BY_TYPE = {
    "string": "{0}",
    "date": """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {0} >= '0001' THEN try_cast({0} AS DATE) END""",
    "int": "CASE WHEN regexp_full_match({0}, '-?[0-9]+([.]0)?') THEN try_cast({0} AS INT) END",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}

FILE_LINES = f"""(
    SELECT file_id, kind, line_no, line,
           CASE WHEN regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM (
        SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (
            SELECT file_id, kind, regexp_split_to_array(
                regexp_replace(coalesce(body, ''), '^' || chr(65279), ''), '\\r?\\n') AS lines
            FROM csv_files
        )
    )
)"""


def _valid_lines_query(kind: str) -> str:
    schema = DELIVERY_COLUMNS[kind]
    raw_exprs = ", ".join(
        f"nullif(nullif(nullif(l.fields[list_position(h.fields, '{name}')], ''), 'NA'), 'NaN')"
        f" AS {name}_text"
        for name in schema
    )
    parsed_exprs = ", ".join(
        _PARSE_EXPR_BY_TYPE[sql_type].format(f"{name}_text") + f" AS {name}"
        for name, sql_type in schema.items()
    )
    all_valid = " AND ".join(
        f"({name}_text IS NULL OR {name} IS NOT NULL)" for name in schema
    )
    return f"""
        SELECT file_id, line_no, {parsed_exprs}
        FROM (
            SELECT file_id, l.line_no, {raw_exprs}
            FROM {FILE_LINES} h JOIN {FILE_LINES} l USING (file_id)
            WHERE h.kind = '{kind}' AND h.line_no = 1 AND list_has_all(h.fields, {list(schema)})
              AND l.line_no > 1 AND l.line <> '' AND len(l.fields) = len(h.fields)
        )
        WHERE {all_valid}"""


INGEST_RESULT_FILES = _valid_lines_query("results")

INGEST_RANKING_FILES = _valid_lines_query("rankings")

INGEST_FIXTURE_FILES = f"""
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) AS position,
       home_team, away_team
FROM ({_valid_lines_query("fixtures")})
"""

CHECK_FILE_HEADERS = f"""
WITH files AS (
    SELECT file_id, kind, any_value(fields) FILTER (line_no = 1) AS header,
           count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
           CASE kind WHEN 'results' THEN {list(DELIVERY_COLUMNS["results"])}
                     WHEN 'rankings' THEN {list(DELIVERY_COLUMNS["rankings"])}
                     WHEN 'fixtures' THEN {list(DELIVERY_COLUMNS["fixtures"])}
                     ELSE [] END AS needed
    FROM {FILE_LINES} GROUP BY file_id, kind
), checked AS (
    SELECT *, [name FOR name IN needed IF NOT list_contains(coalesce(header, []), name)] AS missing
    FROM files
)
SELECT file_id, checked.kind,
       CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN data_lines = 0 THEN 'no_rows' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, data_lines
FROM checked JOIN csv_files USING (file_id)
"""
