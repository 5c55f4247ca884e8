"""Evaluation of the image network from the logits logged per fold, epoch and phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    desc,
    expr,
    max_by,
    when,
)

from riskloom.functions.arrays import elements
from riskloom.operators import multiclass, roc
from riskloom.operators.small import materialise_locally, with_best_flag
from riskloom.plans.images import write_test_evaluation
from riskloom.session import checkpoint_df
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_table

__all__ = [
    "image_class_probabilities",
    "image_epoch_metrics",
    "image_confusion_matrices",
    "image_fold_summary",
    "evaluate_image_test_set",
    "one_vs_rest_auc",
    "one_vs_rest_roc_curves",
]

N_CLASSES = 9
EPSILON = 1e-300
BY_EPOCH = ["fold", "epoch_no", "phase"]
BY_CLASS = ["fold", "phase", "class_index"]


def _read_labelled_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    outputs = read_table(spark, tables_dir, "image_logits")
    is_labelled = col("true_class").between(0, N_CLASSES - 1)
    valid_outputs = outputs.filter(is_labelled & multiclass.has_valid_logits(N_CLASSES))
    return multiclass.with_softmax(valid_outputs, N_CLASSES)


def _filter_last_epochs(outputs: DataFrame) -> DataFrame:
    last_epochs = materialise_locally(
        outputs.groupBy("fold", "phase").agg(F.max("epoch_no").alias("epoch_no"))
    )
    return outputs.join(broadcast(last_epochs), BY_EPOCH, "left_semi")


def image_class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the class probabilities, predicted class and confidence of each test output."""
    outputs = read_table(spark, tables_dir, "image_logits")
    test_df = outputs.filter(
        (col("phase") == "test") & multiclass.has_valid_logits(N_CLASSES)
    )
    key_columns = ["image_id", "fold", "epoch_no"]
    probabilities = (
        when(probability < EPSILON, 0.0).otherwise(probability)
        for probability in elements("probabilities", N_CLASSES)
    )
    return multiclass.with_softmax(
        test_df.dropDuplicates(key_columns), N_CLASSES
    ).select(
        *key_columns,
        "true_class",
        "predicted_class",
        array_max("probabilities").alias("confidence"),
        array(*probabilities).alias("probabilities"),
    )


def image_epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loss, accuracy and support-weighted metrics per fold, epoch and phase."""
    outputs = _read_labelled_outputs(spark, tables_dir)
    cells = multiclass.count_confusion_cells(
        outputs, BY_EPOCH, F.sum("loss").alias("loss")
    )
    metrics = multiclass.weighted_metrics(
        cells, BY_EPOCH, expr("sum(loss) / sum(n) AS loss")
    )
    return metrics.selectExpr(
        *BY_EPOCH,
        "n",
        "loss",
        "100 * accuracy AS accuracy_pct",
        "100 * precision_score AS precision_pct",
        "100 * recall_score AS recall_pct",
        "100 * f1 AS f1_pct",
    )


def image_confusion_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full confusion matrix for each fold, epoch and phase."""
    cells = multiclass.count_confusion_cells(
        _read_labelled_outputs(spark, tables_dir), BY_EPOCH
    )
    return multiclass.confusion_matrix(cells, BY_EPOCH, N_CLASSES)


def image_fold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fold's best validation accuracy and last-epoch metrics; flag the best fold."""
    phase_metrics = {
        "val_accuracy": ("val", "accuracy_pct"),
        "train_accuracy": ("train", "accuracy_pct"),
        "val_precision": ("val", "precision_pct"),
        "val_recall": ("val", "recall_pct"),
        "val_f1": ("val", "f1_pct"),
    }
    epochs = (
        image_epoch_metrics(spark, tables_dir)
        .filter(col("phase").isin("train", "val"))
        .groupBy("fold", "epoch_no")
        .agg(
            *(
                expr(f"max({metric}) FILTER (WHERE phase = '{phase}') AS {name}")
                for name, (phase, metric) in phase_metrics.items()
            )
        )
    )
    folds = (
        epochs.filter("val_accuracy IS NOT NULL")
        .groupBy("fold")
        .agg(
            expr("min_by(epoch_no, struct(-val_accuracy, epoch_no)) AS best_epoch"),
            F.max("epoch_no").alias("last_epoch"),
            F.max("val_accuracy").alias("best_val_accuracy"),
            *(max_by(name, "epoch_no").alias(name) for name in list(phase_metrics)[1:]),
        )
    )
    return with_best_flag(folds, [desc("best_val_accuracy"), "fold"])


def evaluate_image_test_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the test classification report for the fold with the highest validation accuracy.

    Also writes that fold's confusion matrix and each class's ROC curve and AUC.
    """
    outputs = _read_labelled_outputs(spark, tables_dir)
    accuracy = expr("count_if(true_class = predicted_class) / count(*) AS accuracy")
    val_metrics = (
        outputs.filter("phase = 'val'").groupBy("fold", "epoch_no").agg(accuracy)
    )
    best_fold = [
        row.fold for row in val_metrics.orderBy(desc("accuracy"), "fold").take(1)
    ]
    test_df = outputs.filter((col("phase") == "test") & col("fold").isin(best_fold))
    with Run(spark, output_dir) as run:
        report = write_test_evaluation(
            run, checkpoint_df(_filter_last_epochs(test_df)), N_CLASSES
        )
    return report.selectExpr(
        "class_label",
        "fold AS best_fold",
        "support",
        *multiclass.CLASS_RATES,
        "accuracy",
    )


def _read_final_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    outputs = _read_labelled_outputs(spark, tables_dir).filter(
        col("phase").isin("val", "test")
    )
    return multiclass.one_vs_rest_scores(
        _filter_last_epochs(outputs), ["fold", "phase"]
    )


def one_vs_rest_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact one-vs-rest AUC per class for each fold's last validation and test epoch."""
    return roc.exact_auc(_read_final_class_scores(spark, tables_dir), BY_CLASS)


def one_vs_rest_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each class's one-vs-rest ROC curve in 1% threshold steps, for plotting."""
    counts = roc.confusion_counts_at_thresholds(
        _read_final_class_scores(spark, tables_dir), BY_CLASS, range(1, 100)
    )
    return counts.selectExpr(
        *BY_CLASS,
        "threshold_pct",
        "tp",
        "fp",
        "try_divide(fp, fp + tn) AS fpr",
        "try_divide(tp, tp + fn) AS tpr",
    )
