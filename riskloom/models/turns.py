"""Bitwise traversal of many trees over a batch of rows, packed eight rows per byte."""

from __future__ import annotations

from functools import cache

import numpy as np

Split = tuple[int, float]
# A complete tree's (feature, threshold) pairs in preorder: root, left subtree, right subtree.
Route = list[Split]


@cache
def _preorder_indices(n_inner: int) -> np.ndarray:
    def visit(node: int) -> list[int]:
        return (
            [node, *visit(2 * node + 1), *visit(2 * node + 2)] if node < n_inner else []
        )

    return np.array(visit(0), np.intp)


def build_route(features: np.ndarray, thresholds: np.ndarray) -> Route:
    """Convert the splits of a complete tree from level order to preorder."""
    order = _preorder_indices(len(features))
    return list(zip(features.take(order).tolist(), thresholds.take(order).tolist()))


class SplitMasks(dict):
    """Cache of bitmasks by split, where a row's bit is set if its value exceeds the threshold.

    Masks are cached because trees share most of their splits. ``columns`` has shape
    ``(n_features, n_rows)``.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = np.ascontiguousarray(columns)

    def __missing__(self, split: Split) -> bytes:
        feature, threshold = split
        return self.setdefault(
            split, np.packbits(self.columns[feature] > threshold).tobytes()
        )

    def frontier(self, route: Route) -> np.ndarray:
        """Return each row's zero-based node index within the level below the last splits."""
        n_rows = self.columns.shape[1]
        node_idx = np.zeros(n_rows, np.min_scalar_type(len(route)))
        masks = np.frombuffer(bytearray().join(map(self.__getitem__, route)), np.uint8)
        masks = masks.reshape(len(route), (n_rows + 7) // 8)
        while len(masks):
            # Bitwise select: for each row, keep the mask bits of the subtree it descends into.
            right_start = len(masks) // 2 + 1
            goes_right, masks, right_masks = (
                masks[0],
                masks[1:right_start],
                masks[right_start:],
            )
            right_masks ^= masks
            right_masks &= goes_right
            masks ^= right_masks
            node_idx += node_idx
            node_idx += np.unpackbits(goes_right, count=n_rows)
        return node_idx
