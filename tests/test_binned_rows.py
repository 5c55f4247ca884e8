from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models import binned_rows
from riskloom.models.binned_rows import BoostingState, Splits

BIN_COUNTS = [32, 2, 30, 3, 1, 17]


def get_leaf_indices(splits, bins):
    nodes = np.zeros(bins.shape[1], int)
    for _ in range(splits.depth):
        row_bins = bins[splits.features[nodes], np.arange(len(nodes))]
        nodes = 2 * nodes + 1 + (row_bins > splits.bins[nodes])
    return nodes - len(splits.bins)


@pytest.mark.parametrize(("n_rows", "n_passes"), [(1_001, 6), (20_001, 2)])
def test_large_blocks_build_same_histograms_in_fewer_passes(n_rows, n_passes):
    def make_random_splits(depth):
        features = rng.integers(0, len(BIN_COUNTS), 2**depth - 1)
        return Splits(
            features, rng.integers(0, np.take(BIN_COUNTS, features)).astype(np.uint8)
        )

    rng = np.random.default_rng(5)
    bins = np.array(
        [rng.integers(0, n_bins, n_rows) for n_bins in BIN_COUNTS], np.uint8
    )
    labels = rng.integers(0, 2, n_rows, np.uint8)
    folds = rng.integers(1, 4, n_rows, np.int16)
    base_log_odds = rng.normal(size=n_rows).astype(np.float32)
    columns = {
        "bins": bins,
        "labels": labels,
        "folds": folds,
        "log_odds": base_log_odds,
    }
    batch = pa.record_batch(
        {name: [array.tobytes()] for name, array in columns.items()}
    )
    (block,) = binned_rows._unpack_blocks(batch)
    completed_tree = make_random_splits(9)
    leaf_values = rng.normal(size=512)
    current_tree = make_random_splits(2)
    state = BoostingState(
        2, 3.0, 1.0, [(completed_tree, leaf_values)], 1, current_tree, np.array([1, 2])
    )

    probs = 1 / (
        1 + np.exp(-base_log_odds - leaf_values[get_leaf_indices(completed_tree, bins)])
    )
    grad_hess = (
        np.array([probs - labels, probs * (1 - probs)])
        * (1 + 2 * labels)
        * (folds != 2)
    )
    expected = [
        np.transpose(
            [
                np.bincount(
                    feature_bins, stat * (get_leaf_indices(current_tree, bins) == node)
                )
                for stat in grad_hess
            ]
        )
        for node in state.summed
        for feature_bins in bins
    ]
    histograms = binned_rows._histograms(block, [state], np.cumsum([0, *BIN_COUNTS]))
    assert histograms == pytest.approx(np.concatenate(expected).ravel(), abs=1e-4)
    assert len(list(binned_rows._bundle_features(block, BIN_COUNTS))) == n_passes
