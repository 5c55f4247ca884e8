"""Distributed part of gradient boosting: binned training blocks and their gradient histograms.

A block packs consecutive rows into a single record, along with each row's current log-odds under
every model. A *slot* is a bin's global index across all features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from math import ceil, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit, posexplode

from riskloom.functions.arrays import group_batches, take_unchecked, to_matrix
from riskloom.models.scans import sum_over_blocks
from riskloom.models.training_set import TrainingSet
from riskloom.models.turns import SplitMasks, build_route
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.small import collect_bounded
from riskloom.schemas import LABEL, SEED
from riskloom.session import get_shared_dir

BLOCK_ROWS = 80_000
MAX_ROWS_PER_TASK = 1_000_000

# Feature bundling only pays off when rows far outnumber the joint bins.
_MAX_JOINT_BINS = 1_024
_MIN_ROWS_TO_BUNDLE = 16_000
_ROWS_IN_CACHE = 10_000
_BLOCK_SCHEMA = "bins binary, labels binary, folds binary, log_odds binary"


class Splits(NamedTuple):
    """A tree's current internal nodes in level order. Rows with a bin above ``bins`` go right."""

    features: np.ndarray = np.empty(0, np.intp)
    bins: np.ndarray = np.empty(0, np.uint8)

    @property
    def depth(self) -> int:
        return len(self.bins).bit_length()


class BoostingState(NamedTuple):
    """The state that tasks need for a model that is still training.

    ``finished`` holds the splits and leaf values of trees not yet applied to the blocks' log-odds.
    ``summed`` lists the frontier nodes of the ``growing`` tree that need histograms.
    """

    without_fold: int | None
    positive_weight: float
    subsample: float
    finished: list[tuple[Splits, np.ndarray]]
    tree_no: int
    growing: Splits
    summed: np.ndarray


Models = Sequence[BoostingState | None]


class BinnedRows:
    """A training set as cached, checkpointed blocks. ``edges`` holds each feature's bin edges."""

    def __init__(
        self, data: TrainingSet, max_bins: int, base_log_odds: Sequence[float]
    ):
        self.edges = edges = bin_edges(data, max_bins)
        self.first_slots = np.cumsum(
            [0, *(len(feature_edges) + 1 for feature_edges in edges)]
        )
        initial_log_odds = np.array(base_log_odds, np.float32)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.Table.from_batches, group_batches(batches, BLOCK_ROWS)):
                parts = {
                    "bins": bin_features(batch["features"], edges),
                    "labels": batch[LABEL].to_numpy().astype(np.uint8),
                    "folds": batch["fold"].to_numpy().astype(np.int16),
                    "log_odds": np.repeat(initial_log_odds, len(batch)),
                }
                yield _to_record_batch(
                    {name: part.tobytes() for name, part in parts.items()}
                )

        get_shared_dir(data.rows.sparkSession)
        blocks_df = _repartition_for_full_waves(data).mapInArrow(
            pack_blocks, _BLOCK_SCHEMA
        )
        self._blocks = _kept(
            blocks_df.rdd.map(Row.asDict).map(_to_record_batch), checkpoint=True
        )

    def close(self) -> None:
        self._blocks.unpersist()

    def histograms(self, models: Models) -> list[np.ndarray]:
        """Sum gradients and Hessians by node and slot for every growing tree in a single scan."""
        slot_offsets = self.first_slots

        def sum_histograms(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                _histograms(block, models, slot_offsets)
                for block in _unpack_blocks(batch)
            )

        total = sum_over_blocks(self._blocks, sum_histograms)
        node_histograms = (
            total.reshape(-1, slot_offsets[-1], 2).transpose(2, 0, 1).copy()
        )
        node_counts = [len(model.summed) for model in models if model]
        return np.split(node_histograms, np.cumsum(node_counts)[:-1], axis=1)

    def absorb_finished_trees(self, models: Models, checkpoint: bool) -> None:
        """Apply finished trees to the blocks' log-odds, keeping only the models still training."""

        def update_log_odds(block: _Block) -> pa.RecordBatch:
            log_odds = [
                block.log_odds(index, model)
                for index, model in enumerate(models)
                if model
            ]
            return _to_record_batch(block.parts | {"log_odds": b"".join(log_odds)})

        updated_blocks = _kept(
            self._blocks.flatMap(_unpack_blocks).map(update_log_odds), checkpoint
        )
        self.close()
        self._blocks = updated_blocks


def _to_record_batch(parts: dict[str, bytes | pa.Buffer]) -> pa.RecordBatch:
    return pa.record_batch({name: [bytes(part)] for name, part in parts.items()})


def _kept(blocks: RDD, checkpoint: bool) -> RDD:
    """Eagerly cache blocks in the byte format that tasks receive, optionally checkpointing them."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if checkpoint:
        blocks.checkpoint()
    blocks.count()
    return blocks


def full_wave_task_count(data: TrainingSet) -> int:
    """Return the smallest multiple of the core count that respects ``MAX_ROWS_PER_TASK``.

    Training runs hundreds of scans, so task startup overhead and idle cores add up.
    """
    cores = data.rows.sparkSession.sparkContext.defaultParallelism
    return cores * ceil(sum(data.counts.values()) / (cores * MAX_ROWS_PER_TASK))


def _repartition_for_full_waves(data: TrainingSet) -> DataFrame:
    """Repartition evenly into ``full_wave_task_count`` partitions, unless the dataset is small."""
    n_rows = sum(data.counts.values())
    key = data.rows.columns[0]
    n_tasks = full_wave_task_count(data)
    if n_rows <= max(BLOCK_ROWS, n_tasks * _MIN_ROWS_TO_BUNDLE):
        return data.rows
    repartitioned_df = data.rows.repartition(n_tasks, key)
    return repartitioned_df.sortWithinPartitions("fold", key, "features")


def bin_edges(data: TrainingSet, max_bins: int) -> list[np.ndarray]:
    """Return each feature's inclusive upper bin edges, omitting that of the last bin.

    Edges come from value counts over all rows. Low-cardinality features get one bin per value,
    and the rest get approximately equal-frequency bins.
    """
    if max_bins not in data.known_edges:
        data.known_edges[max_bins] = _edges_from_counts(data, max_bins)
    return data.known_edges[max_bins]


def _edges_from_counts(data: TrainingSet, max_bins: int) -> list[np.ndarray]:
    values_df = data.rows.select(posexplode("features").alias("feature", "value"))
    counts_df = values_df.groupBy("feature", "value").agg(
        count("*").alias("n"), lit(1).alias("one")
    )
    cumulative_df = with_running_totals(counts_df, ["value"], ["n", "one"], ["feature"])
    crosses_quantile = (
        f"running_n * {max_bins} DIV total_n > (running_n - n) * {max_bins} DIV total_n"
    )
    edges_df = cumulative_df.filter(
        f"running_n < total_n AND (total_one <= {max_bins} OR {crosses_quantile})"
    )
    edges = [[] for _ in range(data.n_features)]
    for feature, value in sorted(collect_bounded(edges_df.select("feature", "value"))):
        edges[feature].append(value)
    return list(map(np.array, edges))


def bin_features(
    features: pa.Array | pa.ChunkedArray, edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the bin index of every value as a matrix of shape (n_features, n_rows)."""
    columns = to_matrix(features, len(edges)).T
    return np.array(list(map(np.searchsorted, edges, columns)), np.uint8)


class _Block:
    """A task-local view of one block. ``bins`` has shape (n_features, n_rows)."""

    def __init__(self, parts: dict[str, pa.Buffer]):
        self.parts = parts
        self.labels = np.frombuffer(parts["labels"], np.uint8)
        self.folds = np.frombuffer(parts["folds"], np.int16)
        self.n_rows = len(self.labels)
        self.bins = np.frombuffer(parts["bins"], np.uint8).reshape(-1, self.n_rows)
        self._log_odds = np.frombuffer(parts["log_odds"], np.float32).reshape(
            -1, self.n_rows
        )
        self._turns = SplitMasks(self.bins)
        self._frontiers = {}

    def frontier(self, splits: Splits) -> np.ndarray:
        """Return each row's frontier node, cached because different folds often share splits."""
        key = splits.features.tobytes(), splits.bins.tobytes()
        if key not in self._frontiers:
            self._frontiers[key] = self._turns.frontier(build_route(*splits))
        return self._frontiers[key]

    def log_odds(
        self, model_index: int, model: BoostingState, rows=slice(None)
    ) -> np.ndarray:
        """Return the model's log-odds for ``rows``, including all of its finished trees."""
        log_odds = take_unchecked(self._log_odds[model_index], rows)
        for splits, leaf_values in model.finished:
            scores = take_unchecked(
                leaf_values, take_unchecked(self.frontier(splits), rows)
            )
            scores += log_odds
            log_odds = scores.astype(np.float32)
        return log_odds


def _iter_row_chunks(row_mask: np.ndarray) -> Iterator[slice | np.ndarray]:
    """Yield selected rows in cache-sized chunks, as slices where contiguous to avoid a copy."""
    row_indices = np.flatnonzero(row_mask)
    for start in range(0, len(row_indices), _ROWS_IN_CACHE):
        rows = row_indices[start : start + _ROWS_IN_CACHE]
        yield slice(rows[0], rows[-1] + 1) if rows[-1] - rows[0] < len(rows) else rows


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
    for index in range(len(batch)):
        yield _Block(
            {name: batch[name][index].as_buffer() for name in batch.schema.names}
        )


def _bundle_features(
    block: _Block, bin_counts: list[int]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield bundles of features with few bin combinations, along with each row's joint bin.

    A single pass over the rows can then build the histograms for a whole bundle.
    """
    max_joint_bins = _MAX_JOINT_BINS if block.n_rows >= _MIN_ROWS_TO_BUNDLE else 0
    bundles = []
    for feature in sorted(
        range(len(bin_counts)), key=lambda feature: -bin_counts[feature]
    ):
        candidates = (
            b
            for b in bundles
            if prod(bin_counts[f] for f in [*b, feature]) <= max_joint_bins
        )
        if bundle := next(candidates, None):
            bundle.append(feature)
        else:
            bundles.append([feature])
    for bundle in bundles:
        joint_bins = np.zeros(block.n_rows, np.uint16)
        for feature in bundle:
            joint_bins = joint_bins * bin_counts[feature] + block.bins[feature]
        yield bundle, joint_bins


def _gradient_hessian_pairs(
    labels: np.ndarray, log_odds: np.ndarray, positive_weight: float
) -> np.ndarray:
    """Pack each gradient and Hessian into a complex number, so one scatter-add sums both."""
    grad_hess = np.empty(len(labels), complex)
    probs = np.exp(-log_odds, dtype=float)
    probs += 1
    np.reciprocal(probs, out=probs)
    np.subtract(probs, labels, out=grad_hess.real)
    np.multiply(probs, 1 - probs, out=grad_hess.imag)
    if positive_weight != 1:
        grad_hess *= np.array([1, positive_weight], complex).take(labels)
    return grad_hess


def _histograms(block: _Block, models: Models, slot_offsets: np.ndarray) -> np.ndarray:
    bin_counts = np.diff(slot_offsets).tolist()
    bundles, bins_by_bundle = zip(*_bundle_features(block, bin_counts))
    offsets = np.cumsum(
        [0, *(prod(bin_counts[feature] for feature in b) for b in bundles)]
    )
    node_stride = int(offsets[-1])
    # Pack each row's histogram indices for all bundles into 64-bit words to fetch them in one lookup.
    index_dtype = np.min_scalar_type(
        node_stride * max(len(model.summed) for model in models if model)
    )
    lanes_per_word = 8 // index_dtype.itemsize
    lanes = np.zeros(
        (block.n_rows, lanes_per_word * ceil(len(bundles) / lanes_per_word)),
        index_dtype,
    )
    for lane, (joint_bins, offset) in enumerate(zip(bins_by_bundle, offsets)):
        lanes[:, lane] = joint_bins + offset
    words = lanes.view(np.uint64)
    packed_stride = np.full(lanes_per_word, node_stride, index_dtype).view(np.uint64)
    model_histograms = []
    for model_index, model in enumerate(models):
        if model is None:
            continue
        # Only one node per sibling pair is aggregated, so its parent's index identifies it.
        nodes = block.frontier(model.growing)
        n_nodes = len(model.summed)
        row_mask = np.zeros(block.n_rows, bool)
        for node in model.summed.tolist():
            row_mask |= nodes == node
        if model.without_fold is not None:
            row_mask &= block.folds != model.without_fold
        if model.subsample < 1:
            # Seed by tree and block so that every scan for a tree samples the same rows.
            rng = np.random.default_rng([SEED, model.tree_no, zlib.crc32(block.bins)])
            row_mask &= rng.random(block.n_rows) < model.subsample
        histogram = np.zeros(n_nodes * node_stride, complex)
        for rows in _iter_row_chunks(row_mask):
            log_odds = block.log_odds(model_index, model, rows)
            grad_hess = _gradient_hessian_pairs(
                take_unchecked(block.labels, rows), log_odds, model.positive_weight
            )
            packed_indices = take_unchecked(words, rows)
            if n_nodes > 1:
                packed_indices = packed_indices.copy()
                node_offsets = (take_unchecked(nodes, rows) // 2) * packed_stride
                for word in packed_indices.T:
                    word += node_offsets
            for bundle_values in packed_indices.view(index_dtype).T[: len(bundles)]:
                np.add.at(histogram, bundle_values.astype(np.intp), grad_hess)
        feature_histograms = {}
        for bundle, bundle_values in zip(
            bundles, np.split(histogram.reshape(n_nodes, node_stride), offsets[1:-1], 1)
        ):
            for feature in bundle[:-1]:
                bundle_values = bundle_values.reshape(n_nodes, bin_counts[feature], -1)
                feature_histograms[feature], bundle_values = bundle_values.sum(
                    axis=2
                ), bundle_values.sum(axis=1)
            feature_histograms[bundle[-1]] = bundle_values
        model_histograms.append(
            np.hstack(
                [feature_histograms[feature] for feature in range(len(bin_counts))]
            ).ravel()
        )
    return np.concatenate(model_histograms).view(float)
