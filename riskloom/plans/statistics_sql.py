"""DuckDB SQL equivalents of the prediction log reports."""

from riskloom.plans.shared_sql import (
    IS_KNOWN_USER,
    PARSED_LOG,
    expand_template,
    number,
    safe_divide_sql,
    count_if_sql,
    text,
)

PREDICTION_FACTS = f"""(
SELECT prediction_id, user_id, created_at, {number("r", "prediction")} AS prediction,
    coalesce({number("r", "probability")}, 0) AS probability,
    {text("r", "risk_level")} AS risk_level,
    coalesce({text("r", "bp_category")}, 'Unknown') AS category,
    {expand_template(number("d", "@") + " AS @")}
FROM {PARSED_LOG} WHERE {IS_KNOWN_USER})"""

_LEVELS = ("Low", "Moderate", "High")
_POSITIVE_COUNT = f"{count_if_sql('prediction = 1')} AS positive"
_COUNT_PER_LEVEL = ", ".join(
    f"{count_if_sql(f'risk_level = {x!r}')} AS n_{x.lower()}" for x in _LEVELS
)
_MEAN_PER_LEVEL = ", ".join(
    f"coalesce(avg(probability) FILTER (risk_level = '{x}'), 0) AS avg_{x.lower()}"
    for x in _LEVELS
)

OVERALL_STATISTICS = f"""
SELECT count(*) AS total, {_POSITIVE_COUNT}, total - positive AS negative,
    {safe_divide_sql("100 * positive", "total")} AS positive_pct, {_COUNT_PER_LEVEL},
    (SELECT coalesce(list(struct_pack(category, n) ORDER BY category), [])
        FROM (SELECT category, count(*) AS n FROM {PREDICTION_FACTS} GROUP BY category)) AS bp_categories,
    {count_if_sql("coalesce(age_years, 0) < 30")} AS age_under_30,
    {count_if_sql("age_years BETWEEN 30 AND 40")} AS age_30_40,
    {count_if_sql("age_years > 40 AND age_years <= 50")} AS age_41_50,
    {count_if_sql("age_years > 50 AND age_years <= 60")} AS age_51_60,
    {count_if_sql("age_years > 60")} AS age_over_60,
    {count_if_sql("cholesterol > 1")} AS cholesterol_high, {count_if_sql("gluc > 1")} AS glucose_high,
    {count_if_sql("smoke = 1")} AS smoking, {count_if_sql("alco = 1")} AS alcohol,
    {count_if_sql("active = 0")} AS inactive, {count_if_sql("ap_hi >= 130 OR ap_lo >= 80")} AS high_bp,
    {count_if_sql("bmi >= 25")} AS overweight,
    coalesce(avg(probability), 0) AS avg_probability, {_MEAN_PER_LEVEL},
    max(created_at) AS last_prediction_at
FROM {PREDICTION_FACTS}"""


def _format_percent_sql(value: str) -> str:
    return f"printf('%.1f%%', round({value}, 1))"


DASHBOARD = f"""
SELECT line[1] AS panel, line[2] AS label, line[3] AS shown
FROM (SELECT unnest([
    ['card', 'Total Predictions', total::VARCHAR],
    ['card', 'Positive Predictions', {_format_percent_sql("positive_pct")}],
    ['card', 'Negative Predictions', {_format_percent_sql(safe_divide_sql("100 * negative", "total"))}],
    ['card', 'Average Probability', {_format_percent_sql("100 * avg_probability")}],
    ['card', 'Last Prediction', coalesce(strftime(last_prediction_at, '%B %-d, %Y'), 'N/A')],
    {expand_template(f"['probability', '@', {_format_percent_sql('100 * avg_@')}]", _LEVELS)},
    ['risk_factor', 'Cholesterol High', cholesterol_high::VARCHAR],
    ['risk_factor', 'Glucose High', glucose_high::VARCHAR],
    ['risk_factor', 'High Bp', high_bp::VARCHAR],
    {expand_template("['risk_factor', '@', @::VARCHAR]", ("Smoking", "Alcohol", "Inactive", "Overweight"))}
]) AS line FROM ({OVERALL_STATISTICS}))"""

USER_STATISTICS = f"""
SELECT user_id, username, count(prediction_id) AS total, {_POSITIVE_COUNT}, {_COUNT_PER_LEVEL},
    {count_if_sql("ap_hi >= 130 OR ap_lo >= 80")} AS high_bp, {count_if_sql("bmi >= 25")} AS overweight,
    {count_if_sql("smoke = 1")} AS smoking, coalesce(avg(probability), 0) AS avg_probability,
    max(facts.created_at) AS last_prediction_at
FROM app_users LEFT JOIN {PREDICTION_FACTS} facts USING (user_id)
GROUP BY user_id, username"""

DAILY_STATISTICS = f"""
SELECT created_at::DATE AS created_on, count(*) AS total, count(DISTINCT user_id) AS n_users,
    {_POSITIVE_COUNT}, {_COUNT_PER_LEVEL}, avg(probability) AS avg_probability
FROM {PREDICTION_FACTS} GROUP BY created_on"""
