"""DuckDB reference queries for the validation jobs."""

from riskloom.plans.shared_sql import expand_template, with_risk_level_sql
from riskloom.schemas import FORM_FIELDS

_BOUNDS = """(VALUES ('age', 18, 85), ('age_years', 18, 85), ('height', 140, 220),
    ('weight', 40, 200), ('ap_hi', 80, 220), ('ap_lo', 40, 140)) bounds(field_name, low, high)"""

_ERROR_MESSAGE_EXPR = """CASE WHEN raw_value IS NULL OR raw_value = '' THEN 'This field is required'
    WHEN low IS NULL THEN NULL
    WHEN x IS NULL OR isnan(x) THEN 'Must be a number'
    WHEN x < low THEN 'Minimum value is ' || low
    WHEN x > high THEN 'Maximum value is ' || high END"""


def _parse_decimal_sql(field: str) -> str:
    pattern = r"^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
    return f"try_cast(regexp_extract({field}, '{pattern}', 1) AS DOUBLE)"


def _parse_integer_sql(field: str) -> str:
    return rf"try_cast(regexp_extract({field}, '^ *([+-]?\d+)', 1) AS INT)"


FAILED_FIELDS = f"""
SELECT entry_id, field_name, raw_value, {_ERROR_MESSAGE_EXPR} AS message
FROM (SELECT DISTINCT *, {_parse_decimal_sql("raw_value")} AS x FROM form_entries
    UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN ({", ".join(FORM_FIELDS)})))
LEFT JOIN {_BOUNDS} USING (field_name)
WHERE message IS NOT NULL"""

FORM_REQUESTS = f"""
SELECT DISTINCT entry_id, user_id, floor({_parse_decimal_sql("f.age")} * 365.25 + 0.5)::INT AS age,
    {_parse_integer_sql("f.age")} AS age_years, {expand_template(_parse_integer_sql("f.@") + " AS @", ("gender", "height"))},
    {_parse_decimal_sql("f.weight")} AS weight, {expand_template(_parse_integer_sql("f.@") + " AS @", FORM_FIELDS[4:-1])},
    round({_parse_decimal_sql("f.weight")} / pow({_parse_decimal_sql("f.height")} / 100, 2), 1) AS bmi, bp_category
FROM form_entries f ANTI JOIN ({FAILED_FIELDS}) USING (entry_id)"""

FORM_RISK_LEVELS = f"""
SELECT entry_id, bmi, n AS risk_factors_count, risk_level FROM {with_risk_level_sql(f"({FORM_REQUESTS})")}"""

_VALIDATED_FIELDS = ("age_years", *FORM_FIELDS[1:])

PATIENT_ERRORS = f"""
SELECT id, count(message) = 0 AS is_valid,
    coalesce(list(struct_pack(field_name, message) ORDER BY place) FILTER (message IS NOT NULL), [])
        AS errors
FROM (
    SELECT *, try_cast(raw_value AS DOUBLE) AS x, {_ERROR_MESSAGE_EXPR} AS message
    FROM (SELECT id, unnest(range(12)) AS place, unnest([{expand_template("'@'", _VALIDATED_FIELDS)}]) AS field_name,
            unnest([{expand_template("@::VARCHAR", _VALIDATED_FIELDS)}]) AS raw_value FROM patients)
    LEFT JOIN {_BOUNDS} USING (field_name))
GROUP BY id"""
