import numpy as np
import pandas as pd
import pytest

from riskloom.models import large_forests, tree_nodes

N_ROWS = 12_000
FEATURE_NAMES = ["first", "second", "noise", "constant"]
DEEP_FOREST_PARAMS = {"n_trees": 4, "max_depth": 30}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(N_ROWS, 4)), columns=FEATURE_NAMES).assign(
        constant=1.0
    )
    pdf["cardio"] = (rng.logistic(size=N_ROWS) < 6 * pdf["first"] + 3 * pdf.second) * 1
    pdf["id"], pdf["fold"] = pdf.index, pdf.index % 2 + 1
    pdf.to_parquet(path := tmp_path_factory.mktemp("forests") / "rows.parquet")
    return spark.read.parquet(str(path))


def test_every_split_minimises_weighted_gini_impurity():
    rng = np.random.default_rng(0)
    sample = np.array(
        [rng.integers(0, high, 300) for high in (8, 5, 2, 2, 3)], np.uint8
    )
    sample[-1] += 1
    rules = tree_nodes.SplitRules(
        3, 3, max_depth=30, min_leaf_rows=4, positive_weight=2.0
    )
    tree = rules.grow(tree_nodes.new_leaves(0, np.ones((1, 2))), sample, rng)

    def impurity(data):
        weights = np.bincount(data[-2], data[-1], 2) * [1, 2]
        return 2 * weights.prod() / weights.sum() if data[-1].sum() >= 4 else np.inf

    def split_rows(data, feature, split_bin):
        return [data[:, data[feature] <= split_bin], data[:, data[feature] > split_bin]]

    node_samples = [sample]
    for node, data in zip(tree, node_samples):
        assert node["counts"].tolist() == np.bincount(data[-2], data[-1], 2).tolist()
        costs = [
            sum(map(impurity, split_rows(data, *split))) for split in np.ndindex(3, 8)
        ]
        children = (
            split_rows(data, node["feature"], node["bin"])
            if node["feature"] >= 0
            else []
        )
        assert sum(map(impurity, children or [data])) == pytest.approx(
            min(impurity(data), *costs)
        )
        node_samples += children
    assert len(node_samples) == len(tree) > 50


def test_histogram_counts_only_rows_in_open_nodes():
    sample = np.array(
        [[3, 4, 5, 6], [7, 8, 9, 9], [0, 1, 1, 1], [1, 2, 3, 4]], np.uint8
    )
    rules = tree_nodes.SplitRules(
        2, 1, max_depth=30, min_leaf_rows=1, positive_weight=1.0
    )
    selection = tree_nodes.select_open_node_rows(
        np.array([True, False, True]), np.arange(4), np.array([0, 1, 2, 2])
    )
    (counts,) = rules.histogram(sample, *selection, np.array([[0], [1]]))
    assert np.argwhere(counts).tolist() == [[0, 0, 3], [1, 1, 9]]
    assert counts[counts > 0].tolist() == [1, 7]


def test_folds_with_identical_splits_scan_each_sampled_row_once(monkeypatch):
    rng = np.random.default_rng(2)
    scanned = []
    histogram = tree_nodes.SplitRules.histogram
    rows = np.array([rng.integers(0, high, 900) for high in (32, 2, 3, 1)], np.uint8)
    rows[2].sort()

    def histogram_spy(rules, sample, positions, *args):
        scanned.extend(positions.tolist())
        return histogram(rules, sample, positions, *args)

    monkeypatch.setattr(tree_nodes.SplitRules, "histogram", histogram_spy)
    rules = tree_nodes.SplitRules(1, 1, 5, 1, 1.0)
    root = tree_nodes.new_leaves(0, np.zeros((1, 2)))
    folds = [0, 2, None]
    block = large_forests._Block(0, rows)
    plans = [
        (large_forests.TreeSpec(rules, fold, 7), root, np.ones(1, bool))
        for fold in folds
    ]
    actual = dict(large_forests._histograms([block], dict(enumerate(plans))))
    assert sorted(scanned) == np.flatnonzero(block.drawn[-1]).tolist()
    for tree_id, fold in enumerate(folds):
        expected = np.bincount(
            rows[0] + 32 * rows[1], block.drawn[-1] * (rows[2] != fold), 64
        )
        assert actual[tree_id].ravel().tolist() == expected.tolist()


def test_trees_with_different_splits_scan_rows_in_shared_nodes_once(monkeypatch):
    rng = np.random.default_rng(4)
    scanned = []
    histogram = tree_nodes.SplitRules.histogram
    rows = np.array([rng.integers(0, high, 900) for high in (32, 2, 3, 1)], np.uint8)
    rows[2].sort()

    def histogram_spy(rules, sample, positions, *args):
        scanned.extend(positions[rows[0, positions] <= 15].tolist())
        return histogram(rules, sample, positions, *args)

    monkeypatch.setattr(tree_nodes.SplitRules, "histogram", histogram_spy)
    rules = tree_nodes.SplitRules(1, 1, 5, 1, 1.0)
    split_bins = {0: 20, 2: 25, None: 20}
    plans = []
    for fold, split_bin in split_bins.items():
        tree = tree_nodes.new_leaves(2, np.ones((7, 2)))
        tree["feature"][:3], tree["bin"][:3], tree["level"][:3] = (
            0,
            (15, 7, split_bin),
            (0, 1, 1),
        )
        plans.append((large_forests.TreeSpec(rules, fold, 7), tree, tree["level"] == 2))
    block = large_forests._Block(0, rows)
    actual = dict(large_forests._histograms([block], dict(enumerate(plans))))
    assert sorted(scanned) == np.flatnonzero(block.drawn[-1] * (rows[0] <= 15)).tolist()
    for tree_id, (fold, split_bin) in enumerate(split_bins.items()):
        cells = (
            rows[0] + 32 * np.searchsorted([7, 15, split_bin], rows[0]) + 128 * rows[1]
        )
        expected = np.bincount(cells, block.drawn[-1] * (rows[2] != fold), 256)
        assert actual[tree_id].ravel().tolist() == expected.tolist()
