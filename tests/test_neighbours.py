from collections import defaultdict

import numpy as np
import pytest
from riskloom.plans import preparation
from riskloom.schemas import MEASURES
from tests.support import read_json, read_rows, load_trainable_patients, write_tables


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def get_validated_distances(rows, ids, points):
    """Validate neighbour distances against brute force and return them by point and rank."""
    index_by_id = {key: i for i, key in enumerate(ids)}
    distance_matrix = pairwise_distances(points)
    distances_by_id = defaultdict(list)
    for row in sorted(rows):
        expected_distance = distance_matrix[
            index_by_id[row.id], index_by_id[row.neighbour_id]
        ]
        assert row.distance == pytest.approx(expected_distance, rel=1e-9, abs=0)
        assert row.neighbour_rank == len(distances_by_id[row.id]) + 1
        distances_by_id[row.id].append(row.distance)
    assert len({(row.id, row.neighbour_id) for row in rows}) == len(rows)
    return np.array([distances_by_id[key] for key in ids])


def brute_force_knn_distances(points, k=5):
    return np.sort(pairwise_distances(points), axis=1)[:, : min(k, len(points) - 1)]


@pytest.fixture(scope="module")
def difficult_points():
    """Return Gaussian points, a grid with tied distances, outliers and one duplicated point.

    The duplicates make up a third of the dataset.
    """
    rng = np.random.default_rng(3)
    parts = [
        rng.normal(size=(900, 4)),
        rng.integers(0, 4, (400, 4)),
        rng.normal(size=(3, 4)) * 1e4,
        np.full((650, 4), 0.25),
    ]
    return rng.permutation(np.concatenate(parts))


@pytest.fixture(scope="module")
def minority(sample_tables):
    """Return the IDs, unscaled measures and standardised measures of the minority class."""
    patients = load_trainable_patients(sample_tables)
    measures = patients[list(MEASURES)]
    is_minority = patients.cardio == patients.cardio.value_counts().idxmin()
    standardised = (measures - measures.mean()) / measures.std()
    return (
        patients.index[is_minority],
        measures[is_minority],
        standardised[is_minority].to_numpy(),
    )


def test_prepared_sets_are_scaled_and_balanced_without_leakage(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "output"
    prepared = preparation.prepare_training_sets(
        spark, awkward, str(output_dir)
    ).toPandas()
    real = prepared[~prepared.synthetic]
    training = prepared[prepared.split == "train"]
    features = np.stack(real[real.split == "train"].features)
    assert np.isfinite(np.stack(prepared.features)).all()
    assert features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert features.std(axis=0, ddof=1) == pytest.approx([1, 0, *[1] * 12])
    assert (real.split == "test").sum() == np.ceil(len(real) / 5)
    assert training.cardio.mean() == 0.5
    assert prepared[prepared.synthetic].id.isna().all()
    assert read_json(output_dir, "run-000001/report.json")["training_rows"] == len(
        training
    )
    assert list(read_json(output_dir, "run-000001/medians.json")) == list(MEASURES)

    holdout_ids = set(real[real.split == "test"].id)
    perturbed = [
        (
            patient | dict.fromkeys(MEASURES, 9_999)
            if patient["id"] in holdout_ids
            else patient
        )
        for patient in read_rows(awkward, "patients")
    ]
    rerun_df = preparation.prepare_training_sets(
        spark, write_tables(tmp_path, patients=perturbed)
    )
    actual = np.stack(rerun_df.where("split = 'train'").toPandas().features)
    assert np.sort(actual, axis=0) == pytest.approx(
        np.sort(np.stack(training.features), axis=0)
    )
