"""Test the evaluation jobs on small inputs with hand-computed expected results."""

from math import log, nan

import pytest

from tests.support import approx_rows


def scores(model, *pairs):
    return [(n, model, 1, label, score) for n, (label, score) in enumerate(pairs)]


SCORES = [
    *scores(
        "tied",
        (1, 0.9),
        (1, 0.6),
        (0, 0.6),
        (0, 0.15),
        (None, 0.99),
        (1, nan),
        (0, None),
    ),
    *scores("inverted", (0, 0.8), (1, 0.3)),
    *scores("one class", (0, 0.05)),
]


def test_tied_scores_share_one_roc_point(run_job):
    assert run_job("roc_curves", holdout_scores=SCORES) == [
        ("inverted", 0, None, 0, 0, 0, 0),
        ("inverted", 1, 0.8, 0, 1, 1, 0),
        ("inverted", 2, 0.3, 1, 1, 1, 1),
        ("tied", 0, None, 0, 0, 0, 0),
        ("tied", 1, 0.9, 1, 0, 0, 0.5),
        ("tied", 2, 0.6, 2, 1, 0.5, 1),
        ("tied", 3, 0.15, 2, 2, 1, 1),
    ]


def test_youden_threshold_is_highest_on_ties_and_null_if_no_better_than_chance(run_job):
    assert run_job("youden_thresholds", holdout_scores=SCORES) == [
        ("inverted", None, 0, 0, 0),
        ("tied", 0.9, 0.5, 0, 0.5),
    ]


def test_f1_sweep_uses_inclusive_thresholds_and_picks_lowest_on_ties(run_job):
    sweep = {
        row[:2]: row[2:] for row in run_job("f1_threshold_sweep", holdout_scores=SCORES)
    }
    assert len(sweep) == 3 * 16
    assert sweep["tied", 15] == pytest.approx((2, 2, 0, 0.5, 1, 2 / 3, False))
    assert sweep["tied", 60][:3] == (2, 1, 0) and sweep["tied", 65][:3] == (1, 0, 1)
    assert sweep["one class", 10] == (0, 0, 0, 0, 0, 0, True)
    assert [key for key in sweep if sweep[key][-1]] == [
        ("inverted", 10),
        ("one class", 10),
        ("tied", 20),
    ]


def test_probability_bands_include_lower_bound_and_may_be_empty(run_job):
    bands = run_job("probability_band_outcomes", holdout_scores=SCORES)
    assert bands[2] == ("inverted", "Moderate", 1, 1, 50, 0.3, 1)
    assert bands[6:] == approx_rows(
        ("tied", "High", 3, 2, 75, 0.7, 2 / 3),
        ("tied", "Low", 1, 0, 25, 0.15, 0),
        ("tied", "Moderate", 0, 0, 0, None, None),
    )


def test_soft_vote_deduplicates_votes_and_predicts_negative_on_ties(run_job):
    votes = [
        *scores("a", (1, 0.75), (None, 0.75), (0, nan), (0, 0.5), (1, 1.0)) * 2,
        *scores("b", (None, 0.25), (1, None)),
    ]
    assert run_job("soft_vote", holdout_scores=votes) == [
        (0, 2, 0.5, 0, 1),
        (1, 1, 0.75, 1, None),
        (3, 1, 0.5, 0, 0),
        (4, 1, 1.0, 1, 1),
    ]
    (row,) = run_job("evaluate_soft_vote", holdout_scores=votes)
    assert (row.tp, row.fp, row.fn, row.tn, row.auc) == (1, 0, 1, 1, 0.75)


def make_logits(*classes):
    """Return large logits whose softmax is uniform over the given classes and zero elsewhere."""
    return [3_000.0 if index in classes else 2_000.0 for index in range(9)]


LOGITS = [
    *[(1, 1, 2, "test", 0, make_logits(0))] * 2,
    (2, 1, 2, "test", 1, make_logits(0, 1)),
    (3, 1, 2, "test", 0, make_logits(0, 1)),
    (4, 1, 2, "test", None, make_logits(8)),
    (5, 1, 2, "test", 2, [nan] * 9),
    (6, 1, 2, "test", 2, [0.0] * 8),
    (7, 1, 1, "val", 3, make_logits(3)),
    (7, 1, 2, "val", 3, make_logits(4)),
    (8, 2, 1, "val", 3, make_logits(3)),
    (8, 2, 2, "val", 3, make_logits(3)),
    (9, 2, 2, "train", 3, make_logits(3)),
]


def test_softmax_is_stable_for_large_logits_and_ties_resolve_to_lowest_class(run_job):
    assert run_job("image_class_probabilities", image_logits=LOGITS) == [
        (1, 1, 2, 0, 0, 1.0, [1.0] + [0.0] * 8),
        (2, 1, 2, 1, 0, 0.5, [0.5, 0.5] + [0.0] * 7),
        (3, 1, 2, 0, 0, 0.5, [0.5, 0.5] + [0.0] * 7),
        (4, 1, 2, None, 8, 1.0, [0.0] * 8 + [1.0]),
    ]


def test_epoch_metrics_count_duplicates_and_do_not_clip_loss(run_job):
    metrics = {
        row[:3]: row[3:] for row in run_job("image_epoch_metrics", image_logits=LOGITS)
    }
    assert metrics[1, 2, "test"] == pytest.approx(
        (4, log(2) / 2, 75, 56.25, 75, 75 * 6 / 7)
    )
    assert metrics[1, 2, "val"] == (1, 1_000, 0, 0, 0, 0)


def test_confusion_matrices_include_zero_count_cells(run_job):
    cells = run_job("image_confusion_matrices", image_logits=LOGITS)
    assert len(cells) == 6 * 81
    assert [row[3:] for row in cells if row.n and row.phase == "test"] == [
        (0, 0, 3),
        (1, 0, 1),
    ]


def test_fold_summary_picks_first_best_epoch_and_fold_but_reports_last_epoch_metrics(
    run_job,
):
    assert run_job("image_fold_summary", image_logits=LOGITS) == [
        (1, 1, 2, 100, None, 0, 0, 0, True),
        (2, 1, 2, 100, 100, 100, 100, 100, False),
    ]


def test_classification_report_averages_over_all_nine_classes(run_job):
    report = run_job("evaluate_image_test_set", image_logits=LOGITS)
    assert [*report[:3], *report[9:]] == approx_rows(
        ("0", 1, 3, 0.75, 1, 6 / 7, 0.75),
        ("1", 1, 1, 0, 0, 0, 0.75),
        ("2", 1, 0, 0, 0, 0, 0.75),
        ("macro avg", 1, 4, 0.75 / 9, 1 / 9, 6 / 63, 0.75),
        ("weighted avg", 1, 4, 9 / 16, 0.75, 9 / 14, 0.75),
    )


def test_one_vs_rest_handles_ties_and_missing_classes(run_job):
    aucs = run_job("one_vs_rest_auc", image_logits=LOGITS)
    assert len(aucs) == 3 * 9
    assert [row[2:] for row in aucs[:3]] == approx_rows(
        (0, 3, 1, 5 / 6), (1, 1, 3, 5 / 6), (2, 0, 4, None)
    )
    curves = run_job("one_vs_rest_roc_curves", image_logits=LOGITS)
    points = {row[2:4]: row[4:] for row in curves if row.phase == "test"}
    assert [points[0, 50], points[0, 51], points[2, 1]] == approx_rows(
        (3, 1, 1, 1), (2, 0, 0, 2 / 3), (0, 0, 0, None)
    )
