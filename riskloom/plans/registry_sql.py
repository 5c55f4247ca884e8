"""DuckDB reference queries for the model registry jobs."""

from riskloom.plans.shared_sql import try_parse_json_sql, expand_template, number, text

_METRICS = ("accuracy", "precision", "recall", "f1", "auc")
_FALLBACKS = (
    "weighted_boosting",
    "random_forest",
    "gradient_boosting",
    "logistic_regression",
    "ensemble",
)

_ENTRIES = f"""(
SELECT run_id, folder_name, list_pos::INT AS list_pos, {text("e", "model_name")} AS model_name,
    {expand_template(number("e", "@") + ' AS "@"', (*_METRICS, "optimal_threshold", "training_time"))},
    if(json_type(e, '$.best_params') = 'OBJECT', e ->> '$.best_params', NULL) AS best_params
FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS list_pos
    FROM (SELECT *, json_extract({try_parse_json_sql("metrics_json")}, '$[*]') AS elements
        FROM model_folders))
WHERE model_name IS NOT NULL)"""

SERVED_MODELS = f"""
WITH chosen AS (
    SELECT run_id, arg_min(folder_name, list_position(
        ['models_improved', 'models_3_colabs', 'models'], folder_name))
        FILTER (metrics_json IS NOT NULL) AS folder_name
    FROM model_folders GROUP BY run_id),
best AS (
    SELECT *, coalesce(optimal_threshold, 0.5) AS threshold,
        ['calibrated_model_' || model_name, 'best_model_' || model_name, 'ensemble_model'] AS own,
        list_filter(own || [{expand_template("'calibrated_model_@', 'best_model_@'", _FALLBACKS)}],
            lambda name: list_contains(saved_names, name))[1] AS saved_name
    FROM {_ENTRIES} JOIN model_folders USING (run_id, folder_name) WHERE auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, folder_name ORDER BY auc DESC, list_pos) = 1)
SELECT run_id, folder_name,
    if(NOT list_contains(own, saved_name), regexp_replace(saved_name, '^[a-z]+_model_', ''),
        model_name) AS model_type,
    saved_name, auc, threshold
FROM chosen LEFT JOIN best USING (run_id, folder_name)"""

LEADERBOARD = f"""
SELECT run_id, folder_name, list_pos, model_name,
    array_to_string(list_transform(string_split(model_name, '_'),
        lambda word: upper(word[1]) || word[2:]), ' ') AS display_name,
    accuracy, "precision" AS precision_score, recall AS recall_score, f1, auc, optimal_threshold,
    training_time, best_params,
    auc IS NOT NULL AND row_number() OVER (PARTITION BY run_id, folder_name
        ORDER BY auc DESC NULLS LAST, list_pos DESC) = 1 AS is_best
FROM {_ENTRIES}"""

_FIRST_ENTRY_TEMPLATE = (
    "first(x ORDER BY list_pos) FILTER (model_name IN ('@', '@_calibrated')) AS @"
)
_COMPARED_MODELS = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "weighted_boosting",
    "ensemble",
)

METRIC_BY_MODEL = f"""
SELECT run_id, folder_name, metric, {expand_template(_FIRST_ENTRY_TEMPLATE, _COMPARED_MODELS)}
FROM (SELECT *, unnest([{expand_template("'@'", _METRICS)}]) AS metric, unnest([{expand_template('"@"', _METRICS)}]) AS x
    FROM {_ENTRIES})
GROUP BY run_id, folder_name, metric"""
