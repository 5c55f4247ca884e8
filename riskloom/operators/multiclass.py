"""Evaluation metrics for multiclass classifiers with zero-based class indices.

Rows are reduced to confusion matrix cells in one aggregation. Metrics are computed from those
cells, of which each group has at most ``n_classes ** 2``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, expr, lit, struct

from riskloom.functions.arrays import array_argmax
from riskloom.functions.numbers import safe_divide
from riskloom.operators.layout import explode_without_recompute

CLASS_RATES = ("precision_score", "recall_score", "f1")


def has_valid_logits(n_classes: int) -> Column:
    """Check that ``logits`` holds exactly one finite number per class."""
    finite_checks = (f"abs(get(logits, {i})) < float('inf')" for i in range(n_classes))
    return expr(" AND ".join([f"size(logits) = {n_classes}", *finite_checks]))


def with_softmax(df: DataFrame, n_classes: int) -> DataFrame:
    """Add ``predicted_class``, ``probabilities`` and the cross-entropy ``loss`` of ``true_class``.

    The largest logit is subtracted first to avoid overflow. Expressions are unrolled per class
    because higher-order functions don't support codegen.
    """
    classes = range(n_classes)
    exp_logits = {f"_weight{i}": expr(f"exp(get(logits, {i}) - _top)") for i in classes}
    return (
        df.withColumn("_top", array_max("logits").cast("double"))
        .withColumns(exp_logits)
        .withColumn("_total", expr(" + ".join(exp_logits)))
        .select(
            *df.columns,
            array_argmax("logits").alias("predicted_class"),
            expr(
                f"array({', '.join(f'{name} / _total' for name in exp_logits)}) AS probabilities"
            ),
            expr("ln(_total) + (_top - get(logits, true_class)) AS loss"),
        )
    )


def count_confusion_cells(
    df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each group's rows as ``n`` per observed ``true_class`` and ``predicted_class`` pair."""
    return df.groupBy(*by, "true_class", "predicted_class").agg(
        count("*").alias("n"), *extra_aggs
    )


def confusion_matrix(
    cells_df: DataFrame, by: Sequence[str], n_classes: int
) -> DataFrame:
    """Return each group's dense confusion matrix, filling missing cells with zero."""
    classes = expr(f"explode(sequence(0, {n_classes - 1}))")
    cell_index = f"true_class * {n_classes} + predicted_class"
    return (
        cells_df.groupBy(*by)
        .agg(expr(f"map_from_entries(collect_list(({cell_index}, n))) AS counts"))
        .withColumn("true_class", classes)
        .withColumn("predicted_class", classes)
        .selectExpr(
            *by,
            "true_class",
            "predicted_class",
            f"coalesce(counts[{cell_index}], 0) AS n",
        )
    )


def _with_class_rates(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the true class's ``support``, plus precision, recall and F1 (0 off the diagonal)."""
    counts_df = cells_df.withColumns(
        {
            "hits": expr("if(true_class = predicted_class, n, 0)"),
            "support": F.sum("n").over(Window.partitionBy(*by, "true_class")),
            "claimed": F.sum("n").over(Window.partitionBy(*by, "predicted_class")),
        }
    )
    f1 = safe_divide(2 * col("hits"), col("support") + col("claimed"))
    metrics = (safe_divide("hits", "claimed"), safe_divide("hits", "support"), f1)
    return counts_df.withColumns(dict(zip(CLASS_RATES, metrics)))


def weighted_metrics(
    cells_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and support-weighted precision, recall and F1 per group."""
    weighted_avgs = (
        expr(f"sum(support * {metric}) / sum(n) AS {metric}") for metric in CLASS_RATES
    )
    return (
        _with_class_rates(cells_df.repartition(*by), by)
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(hits) / sum(n) AS accuracy"),
            *weighted_avgs,
            *extra_aggs,
        )
        .withColumn("recall_score", col("accuracy"))
    )


def classification_report(matrix_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build per-class, 'macro avg' and 'weighted avg' rows from a dense confusion matrix."""
    group_window = Window.partitionBy(*by)
    total_support = F.sum("support").over(group_window)
    macro_avgs = (
        avg(metric).over(group_window).alias(metric) for metric in CLASS_RATES
    )
    weighted_avgs = (
        safe_divide(
            F.sum(col("support") * col(metric)).over(group_window), total_support
        ).alias(metric)
        for metric in CLASS_RATES
    )

    def build_row(label: Column, support: Column, metrics) -> Column:
        return struct(label.alias("class_label"), support.alias("support"), *metrics)

    per_class_df = _with_class_rates(matrix_df, by).filter(
        "true_class = predicted_class"
    )
    report_df = per_class_df.select(
        *by,
        "true_class",
        build_row(col("true_class").cast("string"), col("support"), CLASS_RATES).alias(
            "own"
        ),
        build_row(lit("macro avg"), total_support, macro_avgs).alias("macro"),
        build_row(lit("weighted avg"), total_support, weighted_avgs).alias("weighted"),
        safe_divide(F.sum("hits").over(group_window), total_support).alias("accuracy"),
    )
    return report_df.selectExpr(
        *by,
        "inline(if(true_class = 0, array(own, macro, weighted), array(own)))",
        "accuracy",
    )


def one_vs_rest_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one-vs-rest labels per ``class_index``, with the class probability as ``score``."""
    per_class_df = explode_without_recompute(
        df, "probabilities", "class_index", "score"
    )
    return per_class_df.selectExpr(
        *by, "class_index", "score", "true_class = class_index AS positive"
    )
