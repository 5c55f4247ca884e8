"""DuckDB reference queries for the prediction log jobs."""

from riskloom.functions.wording import ADVICE, REASON_SUFFIXES
from riskloom.plans.scoring_sql import VALID_REQUESTS
from riskloom.plans.shared_sql import (
    IS_KNOWN_USER,
    PARSED_LOG,
    expand_template,
    number,
    count_if_sql,
    text,
)

_NEWEST_FIRST = "ORDER BY created_at DESC NULLS FIRST, prediction_id"
_RISK_LEVEL_EXPR = text("r", "risk_level")


def _format_number_sql(expr: str) -> str:
    return rf"regexp_replace(({expr})::VARCHAR, '\.0$', '')"


LOG_GROWTH = f"""
SELECT user_id, {count_if_sql("NOT added")} AS n_before, {count_if_sql("added")} AS n_added, count(*) AS n_after,
    max(created_at) AS last_created_at
FROM (SELECT user_id, created_at, false AS added FROM predictions
    UNION ALL SELECT user_id, received_at, true FROM {VALID_REQUESTS} WHERE {IS_KNOWN_USER})
GROUP BY user_id"""

FLAT_LOG = f"""
SELECT prediction_id, row_number() OVER ({_NEWEST_FIRST}) AS log_pos, user_id, username, created_at,
    {expand_template(number("r", "@") + " AS @", ("prediction", "probability"))},
    {expand_template(text("r", "@") + " AS @", ("risk_level", "model_type"))},
    {expand_template(number("d", "@") + " AS @", ("age_years", "ap_hi", "ap_lo", "bmi"))},
    {text("d", "bp_category")} AS bp_category
FROM {PARSED_LOG} JOIN (SELECT user_id, username FROM app_users) USING (user_id)"""

HISTORIES = f"""
SELECT prediction_id, user_id, row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}) history_pos,
    created_at::DATE AS created_on, {_RISK_LEVEL_EXPR} AS risk_level,
    if({number("r", "cardio")} = 1, 'Risk Detected', 'No Risk') AS status
FROM {PARSED_LOG}"""

LOOKUPS = """
SELECT DISTINCT call_id, p.prediction_id IS NOT NULL AS is_found, p.user_id, created_at,
    prediction_result, patient_data
FROM account_calls c LEFT JOIN predictions p ON p.prediction_id = lower(c.prediction_id)
WHERE call_kind = 'get_prediction'"""

_ANSWER_TEMPLATE = (
    f"coalesce({text('d', '@')}, {_format_number_sql(number('d', '@'))}) AS @"
)
_SCALE_LABEL_TEMPLATE = r"""CASE try_cast(regexp_extract(@, '^ *([+-]?\d+)', 1) AS INT) WHEN 1 THEN 'Normal'
    WHEN 2 THEN 'Above Normal' WHEN 3 THEN 'Well Above Normal' ELSE @ END AS @"""

RESULT_PAGES = f"""
SELECT prediction_id, if({number("r", "cardio")} = 1, 'Present', 'Absent') AS cardio_status,
    printf('%.2f%%', round(100 * {number("r", "probability")}, 2)) AS probability_text,
    if({_RISK_LEVEL_EXPR} IN ('Low', 'Moderate', 'High', 'Very High'), {_RISK_LEVEL_EXPR}, 'Other') AS message_key,
    nullif(upper({text("r", "model_type")}), '') AS model_label,
    CASE gender = '1' WHEN true THEN 'Female' WHEN false THEN 'Male' END AS gender,
    {expand_template("['No', 'Yes'][1 + (@ = '1')::INT] AS @", ("smoke", "alco", "active"))},
    {expand_template(_SCALE_LABEL_TEMPLATE, ("cholesterol", "gluc"))}
FROM (SELECT *, {expand_template(_ANSWER_TEMPLATE, ("gender", "smoke", "alco", "active", "cholesterol", "gluc"))}
    FROM {PARSED_LOG})"""

_LEVEL_MESSAGE_VALUES = ", ".join(
    str((level, REASON_SUFFIXES[level], ADVICE[level])) for level in ADVICE
)

LEVEL_EXPLANATIONS = f"""
SELECT prediction_id,
    printf('Based on your input data, including your age (%s), blood pressure (%s), %s',
        {_format_number_sql(f"coalesce({number('d', 'age_years')}, 0)")},
        coalesce({text("d", "bp_category")}, 'Unknown'), ending) AS reason,
    'Consider the following actions: ' || actions AS advice
FROM {PARSED_LOG} JOIN (VALUES {_LEVEL_MESSAGE_VALUES}) wording(risk_level, ending, actions) ON risk_level = {_RISK_LEVEL_EXPR}"""

_NUMERIC_ANSWER_TEMPLATE = f"coalesce({number('d', '@')}, 0) AS @"

ITEMISED_EXPLANATIONS = f"""
SELECT prediction_id,
    if(risk_level = 'Low', 'You have good habits, such as', 'Based on your input data, including')
        || if(len(phrases) = 0, '', ' ' || array_to_string(phrases, ', ')) AS reason,
    len(phrases)::INT AS n_phrases
FROM (
    SELECT prediction_id, {_RISK_LEVEL_EXPR} AS risk_level, {text("d", "bp_category")} AS bp,
        {expand_template(_NUMERIC_ANSWER_TEMPLATE, ("smoke", "alco", "active", "cholesterol", "gluc"))},
        list_filter(if(risk_level = 'Low',
            [if(smoke = 0, 'not smoking', NULL),
             if(alco = 0, 'limiting alcohol consumption', NULL),
             if(active = 1, 'being physically active', NULL),
             if(bp = 'Normal', 'maintaining normal blood pressure', NULL),
             if(cholesterol = 1, 'having normal cholesterol levels', NULL),
             if(gluc = 1, 'having normal glucose levels', NULL)],
            [if(bp IN ('Hypertension Stage 1', 'Hypertension Stage 2'),
                 'high blood pressure', NULL),
             if(cholesterol > 1, 'elevated cholesterol levels', NULL),
             if(gluc > 1, 'high glucose levels', NULL),
             if(smoke = 1, 'smoking habits', NULL),
             if(alco = 1, 'alcohol consumption', NULL),
             if(active = 0, 'lack of physical activity', NULL)]),
            lambda phrase: phrase IS NOT NULL) AS phrases
    FROM {PARSED_LOG})
WHERE risk_level IN ('Low', 'Moderate', 'High')"""

ITEMISED_ADVICE = f"""
SELECT prediction_id, if(risk_level = 'Low',
    'Keep up the good habits, monitor your health regularly, and enroll in health exams regularly.',
    rtrim('Consider the following actions: ' || concat_ws(', ',
        if(bp IN ('Hypertension Stage 1', 'Hypertension Stage 2'),
            'monitor and manage your blood pressure', NULL),
        if(cholesterol > 1, 'reduce cholesterol intake', NULL),
        if(gluc > 1, 'monitor your glucose levels', NULL),
        if(smoke = 1, 'consider quitting smoking', NULL),
        if(alco = 1, 'limit alcohol intake', NULL),
        if(active = 0, 'increase physical activity', NULL)))) AS advice
FROM (
    SELECT prediction_id, {_RISK_LEVEL_EXPR} AS risk_level, {text("d", "bp_category")} AS bp,
        {expand_template(_NUMERIC_ANSWER_TEMPLATE, ("smoke", "alco", "active", "cholesterol", "gluc"))}
    FROM {PARSED_LOG})
WHERE risk_level IN ('Low', 'Moderate', 'High')"""
