"""Deterministic samples and exact-size hold-out sets and folds, based on keys, labels and a seed.

A stratified random split orders each class by a hash of the key and divides it into blocks. Only
the hashes at the split points are needed, and a few histogram passes over key and label find them.
Rows are then assigned by comparing their hash with the split points, so they are never sorted or
shuffled, regardless of class size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, shiftright, when

from riskloom.functions.draws import draw, uniform
from riskloom.operators.ordering import with_row_number
from riskloom.operators.small import collect_bounded
from riskloom.schemas import KEY, SEED

TRAIN, TEST = "train", "test"

# Each histogram pass resolves this many bits of a split point's hash.
_BITS_PER_PASS = 10

BlockSizes = Callable[[Sequence[int]], list[list[int]]]


@dataclass
class _SplitPointSearch:
    """Search state for one split point: the row at ``rank`` among ``size`` rows in a hash range."""

    stratum: Any
    rank: int
    size: int
    hashes: range = range(-(2**63), 2**63)

    def narrow(self, histogram: Mapping[int, int], shift_bits: int) -> None:
        """Narrow the range to the bucket containing ``rank``, given row counts by bucket start."""
        starts = sorted(start for start in histogram if start in self.hashes)
        cumulative_counts = list(accumulate(histogram[start] for start in starts))
        bucket_index = bisect_right(cumulative_counts, self.rank)
        self.hashes = range(starts[bucket_index], starts[bucket_index] + 2**shift_bits)
        self.size = histogram[starts[bucket_index]]
        self.rank -= cumulative_counts[bucket_index] - self.size


def _build_hash_histograms(
    hashes_df: DataFrame, shift_bits: int
) -> dict[Any, dict[int, int]]:
    counts_df = hashes_df.groupBy("_stratum", shiftright("_draw", shift_bits)).count()
    histograms = defaultdict(dict)
    for stratum, prefix, n in collect_bounded(counts_df):
        histograms[stratum][prefix << shift_bits] = n
    return dict(sorted(histograms.items()))


def _find_block_boundaries(
    hashes_df: DataFrame, get_block_sizes: BlockSizes
) -> dict[Any, list[int]]:
    """Return the starting hash of every block after the first, per class."""
    shift_bits = 64 - _BITS_PER_PASS
    histograms = _build_hash_histograms(hashes_df, shift_bits)
    boundaries = {stratum: [] for stratum in histograms}
    sizes_per_stratum = get_block_sizes(
        [sum(histogram.values()) for histogram in histograms.values()]
    )
    searches = [
        _SplitPointSearch(stratum, rank, sum(block_sizes))
        for stratum, block_sizes in zip(boundaries, sizes_per_stratum)
        for rank in accumulate(block_sizes)
        if rank < sum(block_sizes)
    ]
    while True:
        for search in searches:
            search.narrow(histograms[search.stratum], shift_bits)
        if shift_bits == 0 or not any(search.rank for search in searches):
            break
        prefixes = [search.hashes.start >> shift_bits for search in searches]
        candidates_df = hashes_df.filter(shiftright("_draw", shift_bits).isin(prefixes))
        has_few_candidates = (
            max(search.size for search in searches) <= 2**_BITS_PER_PASS
        )
        shift_bits = 0 if has_few_candidates else max(shift_bits - _BITS_PER_PASS, 0)
        histograms = _build_hash_histograms(candidates_df, shift_bits)

    for search in searches:
        boundaries[search.stratum].append(search.hashes.start)
    return boundaries


def _assign_stratified_blocks(
    rows: DataFrame,
    key_hash: Column,
    label_col: str | None,
    get_block_sizes: BlockSizes,
) -> DataFrame:
    """Add a 0-based ``_block``. ``get_block_sizes`` maps class sizes to per-class block sizes."""
    hashed_df = rows.withColumns(
        {"_stratum": col(label_col) if label_col else lit(0), "_draw": key_hash}
    )
    hashed_df = hashed_df.filter("_stratum IS NOT NULL")
    stratum_hashes_df = hashed_df.select("_stratum", "_draw").persist()
    try:
        boundaries = _find_block_boundaries(stratum_hashes_df, get_block_sizes)
    finally:
        stratum_hashes_df.unpersist()

    map_type = f"map<{dict(hashed_df.dtypes)['_stratum']}, array<bigint>>"
    boundary_map = create_map(
        *(lit(part) for entry in boundaries.items() for part in entry)
    )
    n_boundaries = max(map(len, boundaries.values()), default=0)
    block_index = " + ".join(
        ["0", *(f"if(_draw >= get(_starts, {i}), 1, 0)" for i in range(n_boundaries))]
    )
    with_boundaries_df = hashed_df.withColumn(
        "_starts", boundary_map.cast(map_type)[col("_stratum")]
    )
    return with_boundaries_df.select(*rows.columns, expr(block_index).alias("_block"))


def sample_by_key(
    rows: DataFrame, fraction: float, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, deterministically by key and seed."""
    return rows.filter(uniform(key, "sample", seed) < fraction)


def hold_out(
    rows: DataFrame,
    label_col: str | None = None,
    test_percent: int = 20,
    key: str = KEY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_percent`` of the rows, rounded up, else 'train'.

    If ``label_col`` is given, the split is stratified: every class is within one row of its
    proportional share, and unlabelled rows are dropped.
    """

    def get_block_sizes(class_sizes: Sequence[int]) -> list[list[int]]:
        total = sum(class_sizes)
        n_test = -(-total * test_percent // 100)
        cumulative_test_sizes = [
            0,
            *(n_test * end // total for end in accumulate(class_sizes)),
        ]
        test_sizes = [end - start for start, end in pairwise(cumulative_test_sizes)]
        return [
            [test_size, size - test_size]
            for test_size, size in zip(test_sizes, class_sizes)
        ]

    assigned_df = _assign_stratified_blocks(
        rows, draw(key, "hold-out", seed), label_col, get_block_sizes
    )
    split = when(col("_block") == 0, TEST).otherwise(TRAIN)
    return assigned_df.withColumn("split", split).drop("_block")


def assign_shuffled_folds(
    rows: DataFrame, label_col: str, n_folds: int, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add a random, stratified 1-based ``fold``; sizes differ by at most one per class and overall."""

    def get_block_sizes(class_sizes: Sequence[int]) -> list[list[int]]:
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        return [
            [
                len(range((fold - offset) % n_folds, size, n_folds))
                for fold in range(n_folds)
            ]
            for offset, size in zip(accumulate(class_sizes, initial=0), class_sizes)
        ]

    assigned_df = _assign_stratified_blocks(
        rows, draw(key, "folds", seed), label_col, get_block_sizes
    )
    return assigned_df.withColumn("fold", col("_block") + 1).drop("_block")


def assign_ordered_folds(
    rows: DataFrame, by: Sequence[str], n_folds: int, key: str = KEY
) -> DataFrame:
    """Add ``class_pos`` in key order and assign ``fold`` in contiguous blocks, larger ones first."""
    numbered_df = with_row_number(rows, [key], "class_pos", by=by, size_name="_size")
    base_size = f"(_size DIV {n_folds})"
    remainder = f"(_size % {n_folds})"
    block_index = f"""if(class_pos <= {remainder} * ({base_size} + 1),
                   (class_pos - 1) DIV ({base_size} + 1),
                   (class_pos - 1 - {remainder}) DIV greatest({base_size}, 1))"""
    return numbered_df.withColumn("fold", expr(f"int({block_index} + 1)")).drop("_size")
