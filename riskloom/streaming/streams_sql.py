"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from riskloom.plans.intake_sql import FAILED_FIELDS
from riskloom.plans.scoring_sql import VERDICTS
from riskloom.plans.shared_sql import PARSED_LOG, age_band, number, count_if_sql, text
from riskloom.plans.statistics_sql import PREDICTION_FACTS

STREAMED_VERDICTS = f"""
SELECT request_id, user_id, received_at, risk_level, probability, prediction FROM {VERDICTS}"""

DAILY_FORM_MESSAGES = f"""
SELECT submitted_at::DATE AS submitted_on, coalesce(field_name, 'all') AS field_name,
    coalesce(message, 'Accepted') AS message, count(DISTINCT entry_id) AS n
FROM form_entries LEFT JOIN ({FAILED_FIELDS}) USING (entry_id)
GROUP BY ALL"""

DISTRIBUTIONS = f"""
WITH listed AS (
    SELECT *, unnest(['total', 'risk_level', 'bp_category', 'age']) AS topic,
        unnest(['all', risk_level, category, {age_band("age_years")}]) AS item
    FROM {PREDICTION_FACTS}),
items AS (
    SELECT topic, item FROM listed WHERE topic = 'bp_category'
    UNION SELECT 'total', 'all'
    UNION SELECT 'risk_level', unnest(['Low', 'Moderate', 'High'])
    UNION SELECT 'age', unnest(['< 30', '30-40', '41-50', '51-60', '> 60']))
SELECT topic, item, count(prediction_id) AS n, {count_if_sql("prediction = 1")} AS positive,
    coalesce(avg(probability), 0) AS avg_probability, max(created_at) AS last_prediction_at
FROM items LEFT JOIN listed USING (topic, item)
GROUP BY topic, item"""

USER_PROFILES = f"""
SELECT user_id, count(*) OVER own AS n_predictions,
    {count_if_sql(number("r", "cardio") + " = 1")} OVER own AS n_risk_detected,
    prediction_id AS last_prediction_id, created_at AS last_created_at,
    {text("r", "risk_level")} AS last_risk_level, {number("r", "probability")} AS last_probability
FROM {PARSED_LOG}
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (own ORDER BY created_at DESC NULLS LAST, prediction_id) = 1"""
