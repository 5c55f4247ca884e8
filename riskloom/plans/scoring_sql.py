"""DuckDB SQL equivalents of the scoring jobs."""

from riskloom.plans.shared_sql import (
    BINARY_RATES,
    IS_TRAINABLE,
    age_band,
    code,
    with_defaults_sql,
    try_parse_json_sql,
    expand_template,
    number,
    with_risk_level_sql,
    count_if_sql,
    text,
)

_REQUESTS = f"""(
SELECT request_id, user_id, received_at, j,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '\\s*')
            OR json(j)::VARCHAR IN ('null', '{{}}', '[]') THEN 'empty'
        WHEN json_type(j) = 'OBJECT' THEN 'ok' ELSE 'malformed' END AS status,
    {expand_template(number("j", "@") + " AS @")}, {text("j", "bp_category")} AS bp_category
FROM (SELECT DISTINCT *, {try_parse_json_sql("payload")} AS j FROM score_requests))"""

VALID_REQUESTS = f"(SELECT * FROM {_REQUESTS} WHERE status = 'ok')"

INPUT_FEATURE_EXPR = f"""CASE feature_name {expand_template("WHEN '@' THEN @::DOUBLE", separator=" ")}
    WHEN 'bp_category_numeric' THEN {code("bp_category")} END"""


def with_probability(source: str) -> str:
    """Return a subquery that adds the served model's predicted probability as ``p``."""
    return f"""(SELECT *, 1 / (1 + exp(-(
        SELECT sum(coefficient * if(feature_name = 'intercept', 1,
            (coalesce({INPUT_FEATURE_EXPR}, 0) - scaler_mean) / if(scaler_scale = 0, 1, scaler_scale)))
        FROM served_model))) AS p FROM {source})"""


VERDICTS = f"""(
SELECT *, CASE risk_level WHEN 'High' THEN greatest(p, 0.7) WHEN 'Low' THEN least(p, 0.29)
        ELSE least(greatest(p, 0.3), 0.69) END AS probability,
    (probability >= 0.5)::INT AS prediction
FROM {with_risk_level_sql(with_probability(VALID_REQUESTS))})"""

PARSED_REQUESTS = f"SELECT * EXCLUDE (user_id, received_at, j) FROM {_REQUESTS}"

SCORED_REQUESTS = f"""
SELECT request_id, n AS risk_factors_count, risk_level, p AS model_probability, probability,
    prediction
FROM {VERDICTS}"""

LEGACY_SCORES = f"""
SELECT request_id, imposed IS NOT NULL AS overridden, coalesce(imposed, p) AS probability,
    CASE WHEN probability < 0.3 THEN 'Low' WHEN probability < 0.6 THEN 'Moderate' ELSE 'High' END
        AS risk_level,
    (probability >= 0.5)::INT AS prediction,
    round_even(coalesce({number("j", "bmi")}, 0), 2) AS summary_bmi
FROM (
    SELECT *, CASE
        WHEN age_years < 30 AND cholesterol = 1 AND gluc = 1 AND bmi < 25 AND smoke = 0
            AND alco = 0 AND bp_category = 'Normal' THEN 0.2
        WHEN bp_category NOT IN ('Normal', 'Elevated') OR cholesterol > 2 THEN NULL
        WHEN age_years >= 30 AND age_years < 55 AND gluc <= 2 AND bmi < 30
            AND (smoke = 0 AND alco = 1 OR smoke = 1 AND alco = 0) THEN 0.45
        WHEN age_years >= 55 AND age_years < 65 AND gluc = 1 AND bmi < 28 AND smoke = 0
            AND alco = 0 AND active = 1 THEN 0.5 END::DOUBLE AS imposed
    FROM {with_defaults_sql(with_probability(VALID_REQUESTS))})"""

ALIGNED_FEATURES = f"""
SELECT request_id, features, features[1:13] AS narrow_features,
    coalesce(missing, []) AS missing_features,
    list_sort(list_filter(list_distinct(json_keys(j)), lambda k:
        NOT list_contains(listed || ['id', 'cardio', 'bp_category'], k))) AS extra_keys
FROM (
    SELECT request_id, any_value(j) AS j, list(feature_name) AS listed,
        list(coalesce(x, 0) ORDER BY feature_pos, feature_name) AS features,
        list(feature_name ORDER BY feature_pos, feature_name) FILTER (x IS NULL) AS missing
    FROM (SELECT *, {INPUT_FEATURE_EXPR} AS x
        FROM {VALID_REQUESTS} JOIN served_model ON feature_name <> 'intercept')
    GROUP BY request_id)"""

INPUT_SUMMARIES = f"""
SELECT request_id,
    struct_pack(age := age_years, cholesterol, glucose := gluc, bmi, smoke, alco, active, ap_hi,
        ap_lo, bp_category, risk_factors_count := n) AS input_summary,
    to_json(input_summary)::VARCHAR AS summary_json
FROM {with_risk_level_sql(VALID_REQUESTS)}"""

RULES_VS_MODEL = f"""
WITH decided AS (
    SELECT cardio = 1 AS ill, p >= 0.5 AS model,
        risk_level = 'High' OR risk_level = 'Moderate' AND model AS rules
    FROM {with_risk_level_sql(with_probability(f"(SELECT * FROM patients WHERE {IS_TRAINABLE})"))})
SELECT *, {BINARY_RATES} FROM ({
    expand_template(
        f'''SELECT '@' AS decided_by, {count_if_sql("@ AND ill")} AS tp, {count_if_sql("@ AND NOT ill")} AS fp,
            {count_if_sql("NOT @ AND ill")} AS fn, {count_if_sql("NOT @ AND NOT ill")} AS tn FROM decided''',
        ("model", "rules"),
        " UNION ALL ",
    )
})"""

LEVELS_BY_AGE_BAND = f"""
SELECT age_band, risk_level, count(id) AS n_patients, avg(n) AS avg_risk_factors,
    avg(cardio) FILTER (cardio IN (0, 1)) AS cardio_rate
FROM (SELECT age_band, unnest(['Low', 'Moderate', 'High']) AS risk_level
    FROM unnest(['< 30', '30-40', '41-50', '51-60', '> 60']) bands(age_band))
LEFT JOIN (SELECT *, {age_band("age_years")} AS age_band FROM {with_risk_level_sql("patients")})
    USING (age_band, risk_level)
GROUP BY ALL"""
