"""End-to-end training tests on small parameter grids. ``test_default_settings`` runs full grids."""

import json

import numpy as np
import pytest
from riskloom.operators.patients import filter_trainable
from riskloom.plans import selection
from riskloom.sources.runs import read_latest
from riskloom.sources.tables import read_table
from tests.support import pairwise_auc, read_json

BOOSTING_GRID = {"n_rounds": [1, 12], "learning_rate": [0.3], "max_depth": [3]}
PARAM_GRIDS = {
    "logistic_regression": {"penalty": ["l1"], "c": [0.0001, 1.0]},
    "random_forest": {"n_trees": [1, 20], "max_depth": [5]},
    "gradient_boosting": BOOSTING_GRID,
    "weighted_boosting": BOOSTING_GRID,
}


def compute_min_objective(x, labels, penalty):
    """Return the minimum objective found by accelerated proximal gradient descent.

    The last weight is the intercept.
    """
    x = np.column_stack([x, np.ones(len(x))])
    step_size = 4 / np.linalg.norm(x, 2) ** 2
    is_penalised = np.arange(x.shape[1]) < x.shape[1] - 1
    weights = prev_weights = np.zeros(x.shape[1])
    for step in range(4_000):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        updated = lookahead - step_size * x.T @ (
            1 / (1 + np.exp(-x @ lookahead)) - labels
        )
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * is_penalised, 0
        )
        prev_weights = weights
        weights = (
            soft_thresholded
            if penalty == "l1"
            else updated / (1 + step_size * is_penalised)
        )
    return compute_objective(x[:, :-1], labels, penalty, weights)


def compute_objective(x, labels, penalty, weights):
    log_odds = x @ weights[:-1] + weights[-1]
    coefficients = weights[:-1]
    penalty_term = (
        np.abs(coefficients).sum()
        if penalty == "l1"
        else coefficients @ coefficients / 2
    )
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty_term


def assert_metrics_match_written_scores(spark, metrics, output_dir):
    scores = read_latest(spark, output_dir, "test_scores").toPandas()
    for row in metrics:
        model_scores = scores[scores.model_name == row.model_name]
        assert row.tp == ((model_scores.score > 0.5) & model_scores.positive).sum() > 0
        assert row.tp + row.fp + row.fn + row.tn == len(model_scores)
        assert (
            0.7
            < row.auc
            == pytest.approx(pairwise_auc(model_scores.positive, model_scores.score))
        )
    assert [row for row in metrics if row.is_best] == [
        max(metrics, key=lambda row: row.auc)
    ]
    return scores


def test_selects_informative_features_regardless_of_partitioning(
    spark, sample_tables, tmp_path
):
    ranked = selection.select_features_by_importance(spark, sample_tables).collect()
    selected = {row.feature_name for row in ranked if row.selected}
    assert len(selected) == 7
    assert {"ap_hi", "age"} <= selected and not {"alco", "active", "gender"} & selected
    assert sum(row.importance for row in ranked) == pytest.approx(1)

    repartitioned_df = read_table(spark, sample_tables, "patients").repartition(3)
    repartitioned_df.write.parquet(f"{tmp_path}/patients.parquet")
    assert (
        selection.select_features_by_importance(spark, str(tmp_path)).collect()
        == ranked
    )


def test_rfe_drops_least_important_features_first(spark, sample_tables, tmp_path):
    ranked_df = selection.recursive_feature_elimination(
        spark, sample_tables, str(tmp_path), 12
    )
    rows = ranked_df.collect()
    assert [row.ranking for row in rows] == [*[1] * 12, 2, 3] and rows[
        -1
    ].feature_name == "alco"
    assert sum(row.importance for row in rows if row.selected) == pytest.approx(1)
    saved_features = read_json(tmp_path, "run-000001/feature_names.json")
    assert saved_features == [row.feature_name for row in rows[:12]]
