"""DuckDB reference queries for the CSV ingestion jobs."""

from riskloom.plans.shared_sql import expand_template, count_if_sql
from riskloom.schemas import PATIENT_TYPES

_LINES_CTE = r"""
lines AS (
    SELECT file_path, line_no, list_transform(
        regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
        lambda f: trim(if(trim(f) LIKE '"%"', replace(trim(f)[2:-2], '""', '"'), f), ' ')) AS fields
    FROM patient_csv_lines WHERE file_path LIKE '%.csv' AND trim(line_text, ' ') <> ''),
headers AS (SELECT file_path, fields AS names FROM lines WHERE line_no = 1),
records AS (
    SELECT * FROM lines JOIN headers USING (file_path)
    WHERE line_no > 1 AND len(fields) = len(names))"""


def _try_cast_sql(value: str, data_type: str) -> str:
    if data_type == "string":
        return value
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    return f"if(regexp_full_match({value}, '{pattern}'), try_cast({value} AS {data_type}), NULL)"


PATIENT_RECORDS = f"""
WITH {_LINES_CTE}
SELECT file_path, line_no,
    {", ".join(f"{_try_cast_sql(f'{name}_text', dtype)} AS {name}" for name, dtype in PATIENT_TYPES.items())}
FROM (SELECT *, {expand_template("nullif(fields[list_position(names, '@')], '') AS @_text", PATIENT_TYPES)}
    FROM records)
WHERE id IS NOT NULL AND {expand_template("(@ IS NULL) = (@_text IS NULL)", PATIENT_TYPES, " AND ")}"""

COLUMN_TYPES = f"""
WITH {_LINES_CTE}
SELECT file_path, column_pos::INT AS column_pos, names[column_pos] AS column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count({_try_cast_sql("cell", "int")}) = count(cell) THEN 'int'
        WHEN count({_try_cast_sql("cell", "bigint")}) = count(cell) THEN 'bigint'
        WHEN count({_try_cast_sql("cell", "double")}) = count(cell) THEN 'double'
        ELSE 'string' END AS data_type,
    {count_if_sql("line_no > 1")} AS n_rows, count(cell) AS n_present,
    names[column_pos] IN ({expand_template("'@'")}) AS is_feature,
    list_filter([{expand_template("'@'")}], lambda m: NOT list_contains(names, m)) AS missing_features
FROM (SELECT *, generate_subscripts(names, 1) AS column_pos FROM headers)
LEFT JOIN (SELECT file_path, line_no, generate_subscripts(fields, 1) AS column_pos,
        nullif(unnest(fields), '') AS cell FROM records) USING (file_path, column_pos)
GROUP BY file_path, column_pos, names"""
