"""DuckDB reference queries for the image evaluation jobs."""

from riskloom.plans.shared_sql import (
    auc_by,
    expand_template,
    safe_divide_sql,
    count_if_sql,
)

_RATES = ("precision_score", "recall_score", "f1")

_OUTPUTS = """(
SELECT *, list_transform(weights, lambda w: w / list_sum(weights)) AS chances,
    ln(list_sum(weights)) + top - logits[true_class + 1] AS loss
FROM (
    SELECT *, (list_position(logits, top) - 1)::INT AS predicted_class,
        list_transform(logits, lambda x: exp(x::DOUBLE - top)) AS weights
    FROM (SELECT *, list_max(logits) AS top FROM image_logits
        WHERE len(logits) = 9 AND len(list_filter(logits, lambda x: isfinite(x))) = 9)))"""

_LABELLED = f"(SELECT * FROM {_OUTPUTS} WHERE true_class BETWEEN 0 AND 8)"

_PER_CLASS = f"""(
SELECT fold, epoch_no, phase, c, {count_if_sql("true_class = c")} AS support,
    {count_if_sql("true_class = c AND predicted_class = c")} AS hits,
    {count_if_sql("predicted_class = c")} AS claimed, avg(loss) AS loss,
    {safe_divide_sql("hits", "claimed")} AS precision_score, {safe_divide_sql("hits", "support")} AS recall_score,
    {safe_divide_sql("2 * hits", "support + claimed")} AS f1
FROM (SELECT *, unnest(range(9)) AS c FROM {_LABELLED})
GROUP BY fold, epoch_no, phase, c)"""

CLASS_PROBABILITIES = f"""
SELECT DISTINCT image_id, fold, epoch_no, true_class, predicted_class,
    chances[predicted_class + 1] AS confidence,
    list_transform(chances, lambda p: if(p < 1e-300, 0, p)) AS probabilities
FROM {_OUTPUTS} WHERE phase = 'test'"""

EPOCH_METRICS = f"""
SELECT fold, epoch_no, phase, sum(support)::BIGINT AS n, any_value(loss) AS loss,
    100 * sum(hits) / n AS accuracy_pct, 100 * sum(support * precision_score) / n AS precision_pct,
    100 * sum(support * recall_score) / n AS recall_pct, 100 * sum(support * f1) / n AS f1_pct
FROM {_PER_CLASS} GROUP BY fold, epoch_no, phase"""

CONFUSION_MATRICES = f"""
SELECT fold, epoch_no, phase, (cell // 9)::INT AS true_class, (cell % 9)::INT AS predicted_class,
    {count_if_sql("own_cell = cell")} AS n
FROM (SELECT fold, epoch_no, phase, 9 * true_class + predicted_class AS own_cell,
        unnest(range(81)) AS cell FROM {_LABELLED})
GROUP BY fold, epoch_no, phase, cell"""

FOLD_SUMMARY = f"""
WITH epochs AS ({EPOCH_METRICS}),
folds AS (
    SELECT fold, first(epoch_no ORDER BY accuracy_pct DESC, epoch_no) AS best_epoch,
        max(epoch_no) AS epoch_no, max(accuracy_pct) AS best_val_accuracy
    FROM epochs WHERE phase = 'val' GROUP BY fold)
SELECT fold, best_epoch, epoch_no AS last_epoch, best_val_accuracy,
    train.accuracy_pct AS train_accuracy, val.precision_pct AS val_precision,
    val.recall_pct AS val_recall, val.f1_pct AS val_f1,
    row_number() OVER (ORDER BY best_val_accuracy DESC, fold) = 1 AS is_best
FROM folds JOIN (SELECT * FROM epochs WHERE phase = 'val') val USING (fold, epoch_no)
LEFT JOIN (SELECT * FROM epochs WHERE phase = 'train') train USING (fold, epoch_no)"""

TEST_REPORT = f"""
WITH classes AS (
    SELECT * FROM {_PER_CLASS}
    WHERE phase = 'test' AND fold = (SELECT fold FROM ({FOLD_SUMMARY}) WHERE is_best)
    QUALIFY epoch_no = max(epoch_no) OVER ())
SELECT *, (SELECT sum(hits) / sum(support) FROM classes) AS accuracy
FROM (
    SELECT c::VARCHAR AS class_label, fold AS best_fold, support, {expand_template("@", _RATES)} FROM classes
    UNION ALL SELECT 'macro avg', fold, sum(support)::BIGINT, {expand_template("avg(@)", _RATES)}
        FROM classes GROUP BY fold
    UNION ALL SELECT 'weighted avg', fold, sum(support)::BIGINT,
        {expand_template("sum(support * @) / sum(support)", _RATES)} FROM classes GROUP BY fold)"""

_FINAL_SCORES = f"""(
SELECT fold, phase, c::INT AS class_index, chances[c + 1] AS score, true_class = c AS positive
FROM (SELECT *, unnest(range(9)) AS c FROM (
    SELECT * FROM {_LABELLED} WHERE phase IN ('val', 'test')
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY fold, phase))))"""

CLASS_AUCS = f"SELECT * FROM {auc_by('fold, phase, class_index', _FINAL_SCORES)}"

CLASS_ROC_CURVES = f"""
SELECT fold, phase, class_index, pct::INT AS threshold_pct,
    {count_if_sql("score >= pct / 100 AND positive")} AS tp,
    {count_if_sql("score >= pct / 100 AND NOT positive")} AS fp,
    fp / nullif({count_if_sql("NOT positive")}, 0) AS fpr, tp / nullif({count_if_sql("positive")}, 0) AS tpr
FROM (SELECT *, unnest(range(1, 100)) AS pct FROM {_FINAL_SCORES})
GROUP BY fold, phase, class_index, pct"""
