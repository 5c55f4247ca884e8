"""Fragments that the DuckDB statements beside the jobs have in common."""

from riskloom.schemas import MEASURES

HAS_FINITE_MEASURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in MEASURES)
IS_TRAINABLE = f"cardio IN (0, 1) AND {HAS_FINITE_MEASURES}"
IS_KNOWN_USER = "user_id IN (SELECT user_id FROM app_users)"


def expand_template(template: str, names=MEASURES, separator: str = ", ") -> str:
    """The template once per name, which takes the place of every '@'."""
    return separator.join(template.replace("@", name) for name in names)


def try_parse_json_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def number(json: str, key: str) -> str:
    is_number = f"json_type({json}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN json_extract_string({json}, '$.{key}')::DOUBLE END"
    )


def text(json: str, key: str) -> str:
    is_text = f"json_type({json}, '$.{key}') = 'VARCHAR'"
    return f"CASE WHEN {is_text} THEN json_extract_string({json}, '$.{key}') END"


def code(level: str) -> str:
    return f"""(list_position(['Normal', 'Elevated', 'Hypertension Stage 1',
        'Hypertension Stage 2', 'Hypertensive Crisis'], {level}) - 1)"""


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def safe_divide_sql(part: str, whole: str) -> str:
    return f"coalesce(({part}) / nullif({whole}, 0), 0)"


def age_band(years: str) -> str:
    return f"""CASE WHEN coalesce({years}, 0) < 30 THEN '< 30' WHEN {years} <= 40 THEN '30-40'
        WHEN {years} <= 50 THEN '41-50' WHEN {years} <= 60 THEN '51-60' ELSE '> 60' END"""


def with_defaults_sql(source: str) -> str:
    """The source with the rules' defaults in place of missing answers."""
    defaults = dict(
        age_years=0,
        cholesterol=3,
        gluc=3,
        bmi=30,
        smoke=1,
        alco=1,
        active=0,
        ap_hi=140,
        ap_lo=90,
    )
    filled = (
        f"if(isfinite({k}::DOUBLE), {k}::DOUBLE, {v}) AS {k}"
        for k, v in defaults.items()
    )
    return f"""(SELECT * REPLACE ({", ".join(filled)},
        coalesce(bp_category, 'Unknown') AS bp_category) FROM {source})"""


def with_risk_level_sql(source: str) -> str:
    """The source with defaults, the number of risk factors ``n`` and the ``risk_level``."""
    return f"""(
    SELECT *,
        (cholesterol > 1)::INT + (gluc > 1)::INT + (smoke = 1)::INT + (bmi >= 25)::INT
            + (alco = 1)::INT + (active = 0)::INT + (bp_category <> 'Normal')::INT AS n,
        CASE WHEN age_years >= 65 AND n >= 1 OR age_years >= 45 AND n >= 3 OR ap_hi >= 140
                OR ap_lo >= 90 OR n >= 2 AND (cholesterol = 3 OR gluc = 3 OR bmi >= 35)
                OR smoke = 1 AND n >= 3 THEN 'High'
            WHEN n >= 1 AND (age_years >= 45 OR ap_hi >= 120) OR age_years >= 20 AND n >= 3
                OR ap_hi >= 130 OR ap_lo >= 80 OR cholesterol = 2 OR gluc = 2
                OR bmi >= 25 AND bmi < 35 OR alco = 1 OR active = 0 THEN 'Moderate'
            ELSE 'Low' END AS risk_level
    FROM {with_defaults_sql(source)})"""


def auc_by(keys: str, source: str) -> str:
    """The rank-sum form of the AUC over a source with ``score`` and the boolean ``positive``."""
    return f"""(
    SELECT {keys}, {count_if_sql("positive")} AS positives, {count_if_sql("NOT positive")} AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank FROM {source})
    GROUP BY {keys})"""


BINARY_RATES = f"""{safe_divide_sql("tp + tn", "tp + fp + fn + tn")} AS accuracy,
    {safe_divide_sql("tp", "tp + fp")} AS precision_score, {safe_divide_sql("tp", "tp + fn")} AS recall_score,
    {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1"""

# The log with its documents as JSON: r is the result and d the patient's data.
PARSED_LOG = f"""(SELECT *, {try_parse_json_sql("prediction_result")} AS r, {try_parse_json_sql("patient_data")} AS d
    FROM predictions)"""
