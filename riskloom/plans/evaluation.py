"""Evaluate, ensemble and calibrate models using their out-of-fold scores."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from riskloom.functions.clinical import RISK_LEVELS, probability_band
from riskloom.functions.numbers import is_finite, logistic
from riskloom.models.store import ModelFolder
from riskloom.operators import binary_metrics, calibration, roc
from riskloom.operators.small import (
    materialise_locally,
    with_rank,
    create_local_df,
    with_best_flag,
)
from riskloom.schemas import LABEL
from riskloom.session import checkpoint_df
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_table

__all__ = [
    "evaluate_models",
    "roc_curves",
    "roc_auc_approx",
    "youden_thresholds",
    "f1_threshold_sweep",
    "cross_validated_auc",
    "probability_band_outcomes",
    "soft_vote",
    "evaluate_soft_vote",
    "isotonic_calibration",
    "sigmoid_calibration",
]

BY_MODEL = ["model_name"]
BY_FOLD = ["model_name", "fold"]


def _read_labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores_df = read_table(spark, tables_dir, "holdout_scores")
    return scores_df.filter(col(LABEL).isin(0, 1) & is_finite("probability")).select(
        *BY_FOLD, col("probability").alias("score"), (col(LABEL) == 1).alias("positive")
    )


def evaluate_models(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, rates and exact AUC per model, and flag the best model by AUC.

    Writes the metrics as one JSON list, and each model's confusion matrix.
    """
    unranked_df = binary_metrics.evaluate(
        _read_labelled_scores(spark, tables_dir), BY_MODEL
    )
    metrics_df = with_best_flag(unranked_df, [desc("auc"), "model_name"])
    metrics_df = metrics_df.withColumn("is_best", expr("is_best AND auc IS NOT NULL"))
    with Run(spark, output_dir) as run:
        ModelFolder(spark, run.folder).save_metrics(metrics_df)
        run.write(
            "confusion_matrices", binary_metrics.confusion_matrix(metrics_df, BY_MODEL)
        )
    return metrics_df


def roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's full ROC curve: the origin, then one point per distinct score."""
    points_df = roc.roc_points(_read_labelled_scores(spark, tables_dir), BY_MODEL)
    return points_df.drop("positives", "negatives")


def roc_auc_approx(
    spark: SparkSession, tables_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each model's AUC from a histogram instead of a full sort, with guaranteed bounds."""
    return roc.approximate_auc(
        _read_labelled_scores(spark, tables_dir), BY_MODEL, tolerance
    )


def youden_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the threshold that maximises Youden's J (``tpr - fpr``) for each model."""
    points_df = roc.roc_points(_read_labelled_scores(spark, tables_dir), BY_MODEL)
    return roc.youden_threshold(points_df, BY_MODEL)


def f1_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model at thresholds of 10% to 85%, flagging the best."""
    sweep_df = binary_metrics.f1_sweep(
        _read_labelled_scores(spark, tables_dir), BY_MODEL
    )
    return sweep_df.drop("tn", "accuracy")


def cross_validated_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact AUC per fold and rank models by mean AUC, as in a grid search."""
    # An ordered window frame makes the summation order deterministic, so equal models tie exactly.
    model_window = Window.partitionBy(*BY_MODEL).orderBy("auc")
    model_window = model_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_fold_df = materialise_locally(
        roc.exact_auc(_read_labelled_scores(spark, tables_dir), BY_FOLD)
        .selectExpr(*BY_FOLD, "positives + negatives AS n", "auc")
        .withColumn("mean_auc", avg("auc").over(model_window))
        .withColumn("std_auc", stddev_pop("auc").over(model_window))
    )
    models_df = per_fold_df.select(*BY_MODEL, "mean_auc").distinct()
    ranks_df = with_rank(
        models_df, [desc("mean_auc"), "model_name"], "model_rank"
    ).drop("mean_auc")
    return per_fold_df.join(ranks_df, BY_MODEL)


def probability_band_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare predicted and observed disease rates in each model's Low, Moderate and High bands."""
    band_aggs = [
        expr(f"""named_struct(
                'risk_band', '{band}',
                'n', count_if(band = '{band}'),
                'positives', count_if(band = '{band}' AND positive),
                'share_pct', 100 * count_if(band = '{band}') / count(*),
                'avg_probability', avg(score) FILTER (WHERE band = '{band}'))""")
        for band in RISK_LEVELS
    ]
    return (
        _read_labelled_scores(spark, tables_dir)
        .withColumn("band", probability_band(col("score")))
        .groupBy(*BY_MODEL)
        .agg(array(*band_aggs).alias("bands"))
        .select(*BY_MODEL, inline("bands"))
        .withColumn("cardio_rate", try_divide("positives", "n"))
    )


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the available model probabilities for each patient and derive the predicted class."""
    scores_df = read_table(spark, tables_dir, "holdout_scores").filter(
        is_finite("probability")
    )
    # collect_set deduplicates repeated rows, and sorting makes the summation order deterministic.
    votes = sort_array(collect_set(struct("model_name", "probability"))).probability
    mean = "aggregate(votes, 0D, (total, vote) -> total + vote) / size(votes)"
    return (
        scores_df.groupBy("patient_id")
        .agg(votes.alias("votes"), F.max(LABEL).alias(LABEL))
        .withColumn(
            "mean", expr(f"least(greatest({mean}, array_min(votes)), array_max(votes))")
        )
        .selectExpr(
            "patient_id",
            "size(votes) AS n_models",
            "mean AS probability",
            "int(mean > 0.5) AS prediction",
            LABEL,
        )
    )


def evaluate_soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the ensemble's confusion counts, rates and exact AUC, as for the base models."""
    ensemble_df = soft_vote(spark, tables_dir).filter(col(LABEL).isin(0, 1))
    scores_df = ensemble_df.selectExpr(
        "'ensemble' model_name", "probability score", f"{LABEL} = 1 positive"
    )
    return binary_metrics.evaluate(checkpoint_df(scores_df), BY_MODEL)


def isotonic_calibration(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic regression per model and fold, then average them into one curve per model.

    The fitted knots are written as ``isotonic_knots``, which ``calibration.isotonic_maps`` loads.
    """
    fitted_df = calibration.isotonic_knots(
        _read_labelled_scores(spark, tables_dir), BY_FOLD
    )
    with Run(spark, output_dir) as run:
        knots_df = run.write("isotonic_knots", fitted_df)
    # Decimal sums are order-independent, so rounding can't break monotonicity on flat segments.
    mean = avg(col("calibrated").cast("decimal(19, 18)")).cast("double")
    return (
        calibration.isotonic_at_percents(knots_df, BY_FOLD)
        .groupBy(*BY_MODEL, "score_pct")
        .agg(count("*").cast("int").alias("n_folds"), mean.alias("calibrated"))
    )


def sigmoid_calibration(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each model's sigmoid calibration, and return its curve in 1% steps."""
    sigmoids = calibration.fit_sigmoids(
        _read_labelled_scores(spark, tables_dir), "model_name"
    )
    with Run(spark, output_dir) as run:
        run.write_json(
            "sigmoids.json", {name: asdict(fit) for name, fit in sigmoids.items()}
        )
    params_df = create_local_df(
        spark,
        [(name, fit.slope, fit.intercept) for name, fit in sigmoids.items()],
        "model_name string, slope double, intercept double",
    )
    points_df = params_df.selectExpr(
        *BY_MODEL, "explode(sequence(0, 100)) score_pct", "slope", "intercept"
    )
    return points_df.withColumn(
        "calibrated", logistic(expr("slope * score_pct / 100 + intercept"))
    )
