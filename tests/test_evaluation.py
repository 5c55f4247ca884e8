from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.operators import calibration, roc
from riskloom.plans import evaluation
from riskloom.sources.runs import read_latest
from tests.support import pairwise_auc, read_json, read_rows


def load_valid_scores(tables_dir, *keys):
    """Return arrays of valid holdout scores and labels, grouped by the given keys."""
    groups = defaultdict(list)
    for row in read_rows(tables_dir, "holdout_scores"):
        if row["cardio"] in (0, 1) and np.isfinite(np.float64(row["probability"])):
            groups[tuple(row[key] for key in keys)].append(
                (row["probability"], row["cardio"])
            )
    return {group: np.array(rows).T for group, rows in groups.items()}


def test_auc_bounds_contain_exact_auc_across_score_distributions(spark, as_if_large):
    rng = np.random.default_rng(5)
    labels = rng.random(3_000) < 0.4
    signal = 1 / (1 + np.exp(-rng.normal(labels)))
    scores_by_model = {
        "spread": signal,
        "crowded": 0.5 + signal * 1e-12,
        "partly crowded": np.where(signal > 0.6, 0.6 + signal * 1e-9, signal),
        "tied": signal.round(1),
        "beyond one": signal * 50 - 20,
    }
    rows = [
        (model, score, label)
        for model, scores in scores_by_model.items()
        for score, label in zip(scores.tolist(), labels.tolist())
    ]
    scores = spark.createDataFrame(rows, "model string, score double, positive boolean")
    results = roc.approximate_auc(scores, ["model"]).collect()
    assert len(results) == len(scores_by_model)
    for row in results:
        exact_auc = pairwise_auc(labels, scores_by_model[row.model])
        assert (row.positives, row.negatives) == (labels.sum(), (~labels).sum())
        assert row.auc_low - 1e-12 <= exact_auc <= row.auc_high + 1e-12
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.002


def test_auc_and_bounds_are_null_for_single_class(spark, awkward):
    row = (
        evaluation.roc_auc_approx(spark, awkward)
        .where("model_name = 'one_class'")
        .first()
    )
    assert row.positives > 0 and row[2:] == (0, None, None, None)


def brute_force_isotonic(scores, labels):
    """Return the distinct scores and their isotonic fit, using the max-min of interval means."""
    knots, group = np.unique(scores, return_inverse=True)
    sums, sizes = (
        np.cumsum([0, *np.bincount(group, weights)]) for weights in (labels, None)
    )
    return knots, [
        max(
            ((sums[i + 1 :] - sums[a]) / (sizes[i + 1 :] - sizes[a])).min()
            for a in range(i + 1)
        )
        for i in range(len(knots))
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample_tables"])
def test_isotonic_calibration_averages_per_fold_fits(
    spark, as_if_large, request, tmp_path, tables
):
    tables_dir = request.getfixturevalue(tables)
    grid = np.arange(101) / 100
    expected = {
        group: np.interp(grid, *brute_force_isotonic(*columns))
        for group, columns in load_valid_scores(
            tables_dir, "model_name", "fold"
        ).items()
    }
    curves = evaluation.isotonic_calibration(
        spark, tables_dir, str(tmp_path)
    ).toPandas()
    assert set(curves.model_name) == {model for model, _ in expected}
    for model, curve in curves.sort_values("score_pct").groupby("model_name"):
        fold_curves = [
            values for (name, _), values in expected.items() if name == model
        ]
        assert curve.calibrated.tolist() == pytest.approx(
            np.mean(fold_curves, axis=0), abs=1e-12
        )
        assert curve.calibrated.is_monotonic_increasing
        assert set(curve.n_folds) == {len(fold_curves)}

    knots_df = read_latest(spark, str(tmp_path), "isotonic_knots")
    group, saved_map = min(
        calibration.isotonic_maps(knots_df, ["model_name", "fold"]).items()
    )
    calibrated = spark.range(101).select(saved_map.apply(col("id") / 100)).collect()
    assert [value for (value,) in calibrated] == pytest.approx(expected[group])


@pytest.mark.parametrize("tables", ["awkward", "sample_tables"])
def test_sigmoid_calibration_minimises_cross_entropy(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    groups = {
        name: data
        for (name,), data in load_valid_scores(tables_dir, "model_name").items()
    }
    rows = (
        evaluation.sigmoid_calibration(spark, tables_dir)
        .where("score_pct = 30")
        .collect()
    )
    assert {row.model_name for row in rows} == {
        n for n, (s, _) in groups.items() if np.ptp(s) > 0
    }
    for row in rows:
        scores, labels = groups[row.model_name]
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        errors = 1 / (1 + np.exp(-row.slope * scores - row.intercept)) - targets
        assert (errors.mean(), (errors * scores).mean()) == pytest.approx(
            (0, 0), abs=1e-7
        )
        assert row.calibrated == pytest.approx(
            1 / (1 + np.exp(-row.slope * 0.3 - row.intercept))
        )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_auc_approx,
        evaluation.isotonic_calibration,
        evaluation.sigmoid_calibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_evaluate_models_writes_metrics_and_confusion_matrices(
    spark, tiny_tables, tmp_path
):
    metrics = evaluation.evaluate_models(spark, tiny_tables, str(tmp_path)).collect()
    entries = read_json(tmp_path, "run-000001/model_metrics.json")
    assert [(e["model_name"], e["precision"]) for e in entries] == [
        (row.model_name, row.precision_score) for row in metrics
    ]
    cells = read_latest(spark, str(tmp_path), "confusion_matrices").collect()
    fn_counts = {
        row.model_name: row.n for row in cells if (row.actual, row.predicted) == (1, 0)
    }
    assert fn_counts == {row.model_name: row.fn for row in metrics}
