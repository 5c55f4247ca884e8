"""DuckDB reference queries for the evaluation jobs."""

from riskloom.plans.shared_sql import BINARY_RATES, auc_by, count_if_sql

_SCORES = """(SELECT model_name, fold, probability AS score, cardio = 1 AS positive
    FROM holdout_scores WHERE cardio IN (0, 1) AND isfinite(probability))"""


def _confusion_counts_sql(predicted_positive: str) -> str:
    return f"""{count_if_sql(f"{predicted_positive} AND positive")} AS tp,
        {count_if_sql(f"{predicted_positive} AND NOT positive")} AS fp,
        {count_if_sql(f"NOT {predicted_positive} AND positive")} AS fn,
        {count_if_sql(f"NOT {predicted_positive} AND NOT positive")} AS tn"""


MODEL_METRICS = f"""
SELECT model_name, tp, fp, fn, tn, {BINARY_RATES}, auc,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT model_name, {_confusion_counts_sql("score > 0.5")} FROM {_SCORES} GROUP BY model_name)
JOIN {auc_by("model_name", _SCORES)} USING (model_name)"""

_ROC_STEPS = f"""(
SELECT model_name, row_number() OVER downwards AS point_no, score AS threshold,
    (sum({count_if_sql("positive")}) OVER downwards)::BIGINT AS tp,
    (sum({count_if_sql("NOT positive")}) OVER downwards)::BIGINT AS fp,
    sum({count_if_sql("positive")}) OVER (PARTITION BY model_name) AS p,
    sum({count_if_sql("NOT positive")}) OVER (PARTITION BY model_name) AS n
FROM {_SCORES} GROUP BY model_name, score
WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
QUALIFY p > 0 AND n > 0)"""

ROC_POINTS = f"""
SELECT model_name, point_no, threshold, tp, fp, fp / n AS fpr, tp / p AS tpr FROM {_ROC_STEPS}
UNION ALL SELECT model_name, 0, NULL, 0, 0, 0, 0 FROM {_ROC_STEPS} WHERE point_no = 1"""

YOUDEN_THRESHOLDS = f"""
SELECT model_name, if(tp * n > fp * p, threshold, NULL) AS optimal_threshold,
    if(tp * n > fp * p, tp / p, 0) AS tpr, if(tp * n > fp * p, fp / n, 0) AS fpr,
    tpr - fpr AS youden_j
FROM {_ROC_STEPS}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * n - fp * p DESC, point_no) = 1"""

F1_SWEEP = f"""
SELECT model_name, threshold_pct::INT AS threshold_pct, tp, fp, fn, precision_score, recall_score,
    f1, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model_name, threshold_pct, {_confusion_counts_sql("score >= threshold_pct / 100")}, {BINARY_RATES}
    FROM (SELECT *, unnest(range(10, 90, 5)) AS threshold_pct FROM {_SCORES})
    GROUP BY model_name, threshold_pct)"""

FOLD_AUCS = f"""
SELECT *, (dense_rank() OVER (ORDER BY mean_auc DESC NULLS LAST, model_name))::INT AS model_rank
FROM (
    SELECT model_name, fold, positives + negatives AS n, auc,
        list_avg(list_sort(list(auc) OVER (PARTITION BY model_name))) AS mean_auc,
        stddev_pop(auc) OVER (PARTITION BY model_name) AS std_auc
    FROM {auc_by("model_name, fold", _SCORES)})"""

BAND_OUTCOMES = f"""
SELECT model_name, risk_band, {count_if_sql("inside")} AS n, {count_if_sql("inside AND positive")} AS positives,
    100 * n / count(*) AS share_pct, avg(score) FILTER (inside) AS avg_probability,
    positives / nullif(n, 0) AS cardio_rate
FROM (SELECT *, unnest(['Low', 'Moderate', 'High']) AS risk_band,
        unnest([score < 0.3, score >= 0.3 AND score < 0.6, score >= 0.6]) AS inside FROM {_SCORES})
GROUP BY model_name, risk_band"""

SOFT_VOTES = """
SELECT patient_id, count(*)::INT AS n_models, avg(probability) AS probability,
    (avg(votes.probability) > 0.5)::INT AS prediction, max(cardio) AS cardio
FROM (SELECT DISTINCT * FROM holdout_scores WHERE isfinite(probability)) votes
GROUP BY patient_id"""

_ENSEMBLE_SCORES = """(
SELECT 'ensemble' AS model_name, list_avg(list_sort(list(probability))) AS score,
    max(cardio) = 1 AS positive
FROM (SELECT DISTINCT * FROM holdout_scores WHERE isfinite(probability))
GROUP BY patient_id HAVING max(cardio) IN (0, 1))"""

ENSEMBLE_METRICS = f"""
SELECT model_name, tp, fp, fn, tn, {BINARY_RATES}, auc
FROM (SELECT model_name, {_confusion_counts_sql("score > 0.5")} FROM {_ENSEMBLE_SCORES} GROUP BY model_name)
JOIN {auc_by("model_name", _ENSEMBLE_SCORES)} USING (model_name)"""
