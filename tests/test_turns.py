import numpy as np
import pytest

from riskloom.models import tree_nodes
from riskloom.models.turns import SplitMasks, build_route


@pytest.mark.parametrize("depth", [0, 1, 8, 30])
def test_bitmask_leaf_lookup_matches_naive_traversal(depth):
    rng = np.random.default_rng(1)
    binned_features = np.array(
        [rng.integers(0, n_bins, 1_003) for n_bins in (32, 9, 2, 2, 1)], np.uint8
    )
    binned_features[-1] = 1
    rules = tree_nodes.SplitRules(3, 2, depth, min_leaf_rows=1, positive_weight=1.0)
    tree = rules.grow(tree_nodes.new_leaves(0, np.ones((1, 2))), binned_features, rng)
    left_children = tree_nodes.left_children(tree)
    leaf_finder = tree_nodes.LeafFinder(tree)

    def traverse_to_leaf(row):
        node = 0
        while tree["feature"][node] != tree_nodes.LEAF:
            node = left_children[node] + (
                row[tree["feature"][node]] > tree["bin"][node]
            )
        return node

    expected = list(map(traverse_to_leaf, binned_features.T))
    split_masks = SplitMasks(binned_features)
    assert tree["level"][-1] >= min(depth, 12)
    assert leaf_finder.leaves(split_masks).tolist() == expected
    assert (
        leaf_finder.leaves(split_masks, np.arange(0, 1_003, 7)).tolist()
        == expected[::7]
    )
    assert leaf_finder.leaves(SplitMasks(binned_features[:, :0])).tolist() == []


def test_values_at_threshold_and_missing_values_go_left():
    split_masks = SplitMasks(np.array([[0.5, 0.6, np.nan, np.inf, -np.inf]]))
    assert split_masks.frontier(
        build_route(np.array([0]), np.array([0.5]))
    ).tolist() == [0, 1, 0, 1, 0]
