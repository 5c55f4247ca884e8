"""Shingling, bottom-k sketches (Broder, 1997) and Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskloom.llm.arrays import sizes_to_offsets, changes, rolling_hashes
from riskloom.llm.words import split_words


class Retained(NamedTuple):
    value: np.ndarray
    reach: np.ndarray
    slack: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent``.

    Matching ignores ASCII case. A text shorter than ``shingle_words`` words is a single shingle,
    and a text without words has none. ``miss_chance`` is an approximate upper bound on the
    probability that sketching misses a given matching pair.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 256
    miss_chance: float = 1e-9

    def hashed_sets(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. The smallest k form its sketch."""
        words = split_words(texts)
        word_hashes = words.hashes(fold_case=True)
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        hash_sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.shingle_words:
                hash_sets.append(
                    rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                hash_sets.append(sorted_hashes[changes(sorted_hashes)])
        return hash_sets

    def retained(self, hashes: np.ndarray, levels: np.ndarray) -> Retained:
        """Return a text's bottom-k hashes per frequency level that pass the prefix filter.

        Shingles are ordered by ascending frequency level, then by hash. Given the first hash that
        two texts both retain, their overlap from that position onwards is bounded by ``reach``, the
        number of remaining shingles. Any earlier overlap consists of shingles dropped from the
        sketch of a level with more than k shingles, and is bounded by the two texts' ``slack``.
        Level 1 shingles are unique to the text.
        """
        order = np.argsort(levels, kind="stable")
        ranks, levels, level_sizes = (
            np.arange(len(order)),
            levels[order],
            np.bincount(levels),
        )
        miss_fraction = 1 - self.miss_chance ** (1 / self.sketch_size)
        max_missed = np.ceil(
            miss_fraction * level_sizes * (level_sizes > self.sketch_size)
        ).astype(np.int64)
        max_missed[:2] = 0
        max_unshared = len(order) * (100 / self.percent - 1)
        min_suffix_length = len(
            order
        ) * self.percent / 100 - max_unshared * miss_fraction / (1 - miss_fraction)
        suffix_lengths = len(order) - ranks
        in_sketch = ranks - sizes_to_offsets(level_sizes)[levels] < self.sketch_size
        is_retained = in_sketch & (levels > 1) & (suffix_lengths >= min_suffix_length)
        slack = sizes_to_offsets(max_missed)[levels[is_retained]]
        return Retained(
            hashes[order[is_retained]].view(np.int64),
            suffix_lengths[is_retained],
            slack,
        )

    def suffices(self, overlap, left_size, right_size):
        """Check whether the overlap meets the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def sketches_agree(self, left_col: str, right_col: str) -> Column:
        """Check the union sketch's Jaccard estimate against the threshold, with a Hoeffding margin."""
        k = self.sketch_size
        threshold = self.percent / 100 - math.sqrt(
            -math.log(self.miss_chance) / (2 * k)
        )

        def is_match(*sketches: bytes) -> bool:
            left, right = (np.frombuffer(sketch, np.uint32) for sketch in sketches)
            merged = np.sort(
                np.concatenate([left[changes(left)], right[changes(right)]])
            )
            is_first = changes(merged)
            is_first_in_sketch = is_first[np.cumsum(is_first) <= k]
            return bool(
                np.sum(~is_first_in_sketch) >= threshold * np.sum(is_first_in_sketch)
            )

        return _pairwise(is_match, left_col, right_col)

    def texts_agree(self, left_col: str, right_col: str) -> Column:
        """Check the Jaccard threshold exactly, using the full sets of unhashed shingles."""

        def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        def is_match(*texts: bytes) -> bool:
            left, right = map(build_shingles, texts)
            return self.suffices(len(left & right), len(left), len(right))

        return _pairwise(is_match, left_col, right_col)


def _pairwise(predicate, left_col: str, right_col: str) -> Column:
    @arrow_udf("boolean")
    def compare_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [predicate(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.bool_()
        )

    return compare_pairs(left_col, right_col)
