"""Distributed random forests that scale to any row count without holding full trees on one machine.

Each tree is trained in two phases (Panda et al., 2009):

- The *trunk* (top levels) grows one level per scan. Tasks aggregate their rows into histograms,
  which Spark groups by tree to choose the splits. Only trunks are collected to the driver; a
  shallow tree consists of its trunk alone.
- Once a node of a deep tree has few enough rows, they are shuffled to one task, which trains the
  whole *branch* (subtree) below it. Branches stay in a DataFrame and are joined with rows to score.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import batched, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from riskloom.functions.arrays import group_batches, map_column_batches, take_unchecked
from riskloom.models import tree_nodes as trees
from riskloom.models.binned_rows import (
    BLOCK_ROWS,
    bin_edges,
    bin_features,
    full_wave_task_count,
)
from riskloom.models.training_set import TrainingSet
from riskloom.models.tree_nodes import (
    LeafFinder,
    SplitRules,
    to_byte_planes,
    from_byte_planes,
    pack_matrix,
    unpacked,
)
from riskloom.models.turns import SplitMasks
from riskloom.schemas import LABEL, SEED
from riskloom.session import checkpoint_df, release_shuffles

# Trees up to this depth are trained with histogram scans only.
MAX_TRUNK_DEPTH = 10
MAX_BRANCH_ROWS = 150_000
TRUNKS_PER_SCAN = 300
# Limits on the (row, tree) pairs per shuffle. Each pair takes a few bytes.
DRAWS_PER_SHUFFLE = 120_000_000
VOTES_PER_SHUFFLE = 25_000_000

_MIN_BRANCHES = 3
# Gains and votes are summed as fixed-point integers in these units, so totals are order-independent.
_GAIN_UNIT, _VOTE_UNIT = 2.0**-20, 2.0**-40
_ROUTED_ROWS_SCHEMA = "tree bigint, node bigint, block bigint, rows binary"


class TreeSpec(NamedTuple):
    """Specification of one tree to train. ``number`` seeds its row and feature sampling."""

    rules: SplitRules
    without_fold: int | None
    number: int

    def draw_rows(self, block: _Block) -> np.ndarray:
        """Return the bootstrap sample of a block, excluding the held-out fold."""
        train_indices = [
            indices
            for fold, indices in block.draw(self.number).items()
            if fold != self.without_fold
        ]
        return block.drawn.take(
            np.concatenate([np.zeros(0, np.intp), *train_indices]), axis=1
        )

    def draw_features(self, trunk: np.ndarray, is_open: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([SEED, self.number, 1, len(trunk)])
        return self.rules.draw_features(np.count_nonzero(is_open), rng)


class _Block:
    """A task-local block of binned rows, built from a matrix that ends with the label and fold."""

    def __init__(self, block_id: int, rows: np.ndarray):
        self.number = block_id
        self.drawn = rows[:-1].copy()
        self.turns = SplitMasks(self.drawn)
        folds = from_byte_planes(rows[-2:], np.dtype("<u2")).astype(int)
        # The training set is sorted by fold, so each fold is a contiguous range of rows.
        self._starts = np.flatnonzero(np.diff(folds, prepend=-1))
        self._folds = folds[self._starts]

    def draw(self, tree_seed: int) -> dict[int, np.ndarray]:
        """Write a tree's bootstrap counts to ``drawn`` and return the sampled indices by fold."""
        rng = np.random.default_rng([SEED, tree_seed, 0, self.number])
        uniform_draws = rng.integers(0, 2**16, self.drawn.shape[1], np.uint16)
        self.drawn[-1] = _poisson_quantiles().take(uniform_draws)
        indices = np.flatnonzero(self.drawn[-1] > 0)
        indices_by_fold = np.split(indices, indices.searchsorted(self._starts[1:]))
        return dict(zip(self._folds.tolist(), indices_by_fold))


class _HistogramAccumulator:
    """Accumulates histograms for trunks that share a bootstrap sample but hold out different folds.

    Open nodes with the same split path and candidate features are deduplicated and counted under
    the first trunk that has them. A fold held out by only some of their trunks is counted separately.
    """

    def __init__(self, plans: Sequence[tuple[TreeSpec, np.ndarray, np.ndarray]]):
        self._rules = plans[0][0].rules
        self._wanted = []
        node_lookups = []
        node_ids = {}
        for spec, trunk, is_open in plans:
            candidate_features, n_seen = spec.draw_features(
                trunk, is_open
            ).tolist(), len(node_ids)
            keys = zip(
                compress(trees.node_paths(trunk), is_open.tolist()),
                map(tuple, candidate_features),
            )
            nodes = np.full(len(trunk), -1)
            nodes[is_open] = [node_ids.setdefault(key, len(node_ids)) for key in keys]
            self._wanted.append((spec.without_fold, nodes[is_open]))
            if len(node_ids) > n_seen:
                node_lookups.append(
                    (LeafFinder(trunk), np.where(nodes >= n_seen, nodes, -1))
                )

        # Start with one histogram slot per node. ``_owners`` maps each slot to its node.
        self._n_nodes = len(node_ids)
        self._owners = np.arange(len(node_ids))
        self._apart = {}
        held_out = {fold: np.zeros(len(node_ids), bool) for fold, _ in self._wanted}
        for fold, nodes in self._wanted:
            held_out[fold][nodes] = True
        is_shared = sum(held_out.values()) > 1
        self._cells = {None: node_lookups}
        for fold in held_out.keys() - {None}:
            shared_nodes = np.flatnonzero(held_out[fold] & is_shared)
            start = len(self._owners)
            slots = np.append(
                np.where(held_out[fold], -1, np.arange(len(node_ids))), -1
            )
            slots[shared_nodes] = np.arange(start, start + len(shared_nodes))
            self._owners, self._apart[fold] = np.append(self._owners, shared_nodes), (
                shared_nodes,
                slots,
            )
            self._cells[fold] = [
                (leaf_finder, slots[nodes]) for leaf_finder, nodes in node_lookups
            ]
        self._tried = np.array(
            [candidate_features for _, candidate_features in node_ids]
        )[self._owners]
        shape = (self._rules.n_tried, 2, len(self._owners), trees.N_BINS)
        self._counts = np.zeros(shape, np.uint32)

    def add(self, block: _Block, indices_by_fold: dict[int, np.ndarray]) -> None:
        for i, (leaf_finder, _) in enumerate(self._cells[None]):
            reached = leaf_finder.top(block.turns)
            for fold, indices in indices_by_fold.items():
                _, slot_by_node = self._cells.get(fold, self._cells[None])[i]
                if slot_by_node.max() >= 0:
                    slots = leaf_finder.look_up(
                        slot_by_node, block.turns, reached, indices
                    )
                    if slots.min(initial=0) < 0:
                        valid = np.flatnonzero(slots >= 0)
                        indices = take_unchecked(indices, valid)
                        slots = take_unchecked(slots, valid)
                    self._rules.histogram(
                        block.drawn, indices, slots, self._tried, self._counts
                    )

    def histograms(self) -> Iterator[np.ndarray]:
        """Yield one histogram per trunk, in plan order."""
        total = self._counts[:, :, : self._n_nodes].copy()
        for shared_nodes, slots in self._apart.values():
            total[:, :, shared_nodes] += self._counts.take(slots[shared_nodes], axis=2)
        for fold, nodes in self._wanted:
            counts = total.take(nodes, axis=2)
            if fold is not None:
                slots = self._apart[fold][1][nodes]
                counts[:, :, slots >= 0] -= self._counts.take(slots[slots >= 0], axis=2)
            yield counts


def _histograms(
    blocks: Sequence[_Block], plans: dict[int, tuple[TreeSpec, np.ndarray, np.ndarray]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's ID and the histogram of its open nodes.

    Trees with the same seed sample the same rows and share counts wherever their splits match.
    """
    trees_by_seed: dict[int, dict[SplitRules, list[int]]] = {}
    for tree, (spec, _, _) in plans.items():
        trees_by_seed.setdefault(spec.number, {}).setdefault(spec.rules, []).append(
            tree
        )
    for tree_seed, trees_by_rules in trees_by_seed.items():
        accumulators = [
            _HistogramAccumulator([plans[tree] for tree in group])
            for group in trees_by_rules.values()
        ]
        for block in blocks:
            indices_by_fold = block.draw(tree_seed)
            for accumulator in accumulators:
                accumulator.add(block, indices_by_fold)
        for group, accumulator in zip(trees_by_rules.values(), accumulators):
            yield from zip(group, accumulator.histograms())


@cache
def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([1 / math.factorial(k) for k in range(12)]) / math.e
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def pack_tree(tree: np.ndarray) -> bytes:
    return pack_matrix(to_byte_planes(tree))


def unpack_tree(content: bytes) -> np.ndarray:
    return from_byte_planes(unpacked(content), trees.NODE_DTYPE)


def _repartition_and_group(df: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Repartition before grouping, as Spark would size these groups by bytes and use too few tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_tasks, cores), *keys).groupBy(*keys)


def _route_to_branches(
    tree: int,
    trunk: np.ndarray,
    is_selected: np.ndarray,
    block_id: int,
    rows: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Group a block's rows by trunk leaf and emit one record per selected, non-empty leaf."""
    leaf_ids = LeafFinder(trunk).leaves(SplitMasks(rows))
    sizes = np.bincount(leaf_ids, minlength=len(trunk))
    order = np.argsort(leaf_ids.astype(np.min_scalar_type(len(trunk))), kind="stable")
    end_offsets, records = np.cumsum(sizes), []
    for node in np.flatnonzero(is_selected & (sizes > 0)).tolist():
        node_rows = rows.take(
            order[end_offsets[node] - sizes[node] : end_offsets[node]], axis=1
        )
        records.append(
            {
                "tree": tree,
                "node": node,
                "block": block_id,
                "rows": pack_matrix(node_rows),
            }
        )
    if records:
        yield pa.RecordBatch.from_pylist(records)


@dataclass(frozen=True, eq=False)
class LargeForest:
    """A trained random forest with trunks on the driver and branches in a DataFrame.

    ``branches`` holds the packed ``nodes`` of each subtree, keyed by ``tree`` and trunk leaf ``node``.
    """

    edges: list[np.ndarray]
    positive_weight: float
    importances: list[float]
    trunks: list[np.ndarray]
    branches: DataFrame | None
    uid: str = field(default_factory=lambda: f"LargeForest_{uuid.uuid4().hex}")

    @property
    def n_features(self) -> int:
        return len(self.edges)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        if self.branches is None:
            return rows.withColumn(
                output_col, map_column_batches(self.batch_output(), "features")
            )
        indexed_df = checkpoint_df(
            rows.withColumn("_row", monotonically_increasing_id())
        )
        batch_size = max(1, VOTES_PER_SHUFFLE // (indexed_df.count() or 1))
        vote_dfs = [
            self._votes(indexed_df, tree_ids)
            for tree_ids in batched(range(len(self.trunks)), batch_size)
        ]
        mean = (F.sum("votes") * _VOTE_UNIT / len(self.trunks)).alias("_mean")
        means_df = (
            reduce(DataFrame.union, vote_dfs).groupBy("_row").agg(mean).hint("merge")
        )
        return (
            indexed_df.join(means_df, "_row")
            .withColumn(output_col, col("_mean"))
            .drop("_row", "_mean")
        )

    def batch_output(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that tasks apply to feature batches to compute the mean trunk vote."""
        edges = self.edges
        weight = self.positive_weight
        packed_trunks = list(map(pack_tree, self.trunks))
        predictors = []

        def predict_batch(features: pa.Array) -> np.ndarray:
            if not predictors:
                for trunk in map(unpack_tree, packed_trunks):
                    predictors.append((LeafFinder(trunk), trees.chances(trunk, weight)))
            masks = SplitMasks(bin_features(features, edges))
            total = np.zeros(len(features))
            for leaf_finder, probabilities in predictors:
                total += leaf_finder.look_up(
                    probabilities, masks, leaf_finder.top(masks)
                )
            return total / len(packed_trunks)

        return predict_batch

    def _votes(self, indexed_df: DataFrame, tree_ids: Sequence[int]) -> DataFrame:
        """Sum the given trees' ``votes`` per ``_row``. Row IDs must be consecutive within a partition."""
        edges, weight = self.edges, self.positive_weight
        trunks = {tree: self.trunks[tree] for tree in tree_ids}

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(pa.Table.from_batches, group_batches(batches, BLOCK_ROWS)):
                offsets = to_byte_planes(np.arange(len(block), dtype=np.uint32))
                rows = np.vstack([bin_features(block["features"], edges), offsets])
                first_row_id = block[0][0]
                for tree, trunk in trunks.items():
                    yield from _route_to_branches(
                        tree,
                        trunk,
                        np.ones(len(trunk), bool),
                        first_row_id.as_py(),
                        rows,
                    )

        def score_branch(
            key: tuple, routed: pa.Table, branch_table: pa.Table
        ) -> pa.Table:
            tree, node = (part.as_py() for part in key)
            branch = (
                unpack_tree(branch_table["nodes"][0].as_py())
                if len(branch_table)
                else trunks[tree][[node]]
            )
            node_votes = np.rint(trees.chances(branch, weight) / _VOTE_UNIT).astype(
                np.int64
            )
            leaf_finder = LeafFinder(branch)
            votes = [
                pack_matrix(
                    np.vstack(
                        [
                            rows[-4:],
                            to_byte_planes(
                                node_votes[leaf_finder.leaves(SplitMasks(rows))]
                            ),
                        ]
                    )
                )
                for rows in map(unpacked, routed["rows"].to_pylist())
            ]
            return pa.table(
                {"block": routed["block"], "votes": pa.array(votes, pa.binary())}
            )

        def sum_votes(key: tuple, block_votes: pa.Table) -> pa.Table:
            total = np.zeros(0, np.int64)
            for planes in map(unpacked, block_votes["votes"].to_pylist()):
                offsets = from_byte_planes(planes[:4], np.uint32)
                if offsets[-1] >= len(total):
                    total = np.pad(total, (0, int(offsets[-1]) + 1 - len(total)))
                total[offsets] += from_byte_planes(planes[4:], np.int64)
            return pa.table(
                {"_row": key[0].as_py() + np.arange(len(total)), "votes": total}
            )

        routed_df = indexed_df.select("_row", "features").mapInArrow(
            route_rows, _ROUTED_ROWS_SCHEMA
        )
        branches_df = self.branches.filter(
            col("tree").between(tree_ids[0], tree_ids[-1])
        )
        cogrouped = _repartition_and_group(routed_df, 1, "tree", "node").cogroup(
            _repartition_and_group(branches_df, 1, "tree", "node")
        )
        branch_votes_df = cogrouped.applyInArrow(
            score_branch, "block bigint, votes binary"
        )
        votes_df = _repartition_and_group(branch_votes_df, 1, "block").applyInArrow(
            sum_votes, "_row bigint, votes bigint"
        )
        with release_shuffles(votes_df):
            return checkpoint_df(votes_df)


class ForestTrainer:
    """Trains forests from a training set stored as reusable, checkpointed blocks of binned rows."""

    def __init__(self, data: TrainingSet):
        self._edges = edges = bin_edges(data, trees.N_BINS)
        self._n_rows = sum(data.counts.values())
        self._n_partitions = data.n_partitions
        self._branch_rows = min(MAX_BRANCH_ROWS, self._n_rows // _MIN_BRANCHES)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(pa.Table.from_batches, group_batches(batches, BLOCK_ROWS)):
                labels = block[LABEL].to_numpy().astype(np.uint8)
                folds = to_byte_planes(block["fold"].to_numpy().astype("<u2"))
                rows = np.vstack(
                    [bin_features(block["features"], edges), labels, folds]
                )
                yield pa.record_batch({"rows": [pack_matrix(rows)]})

        blocks_df = data.rows.mapInArrow(pack_blocks, "rows binary")
        self._blocks = checkpoint_df(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )
        # Each scan task emits a histogram per tree, so use a few evenly sized partitions.
        n_tasks = full_wave_task_count(data)
        self._scanned = self._blocks
        if n_tasks < data.n_partitions:
            block_index = (
                col("block").bitwiseAND(2**32 - 1) * data.n_partitions
                + spark_partition_id()
            )
            assigned_df = self._blocks.withColumn(
                "task", (block_index % n_tasks).cast("int")
            )
            self._scanned = checkpoint_df(assigned_df.repartitionById(n_tasks, "task"))

    def forests(self, forest_specs: Sequence[Sequence[TreeSpec]]) -> list[LargeForest]:
        """Train one forest per list of tree specs. Specs in a list must have the same split rules."""
        trunks_by_spec = self._trunks(
            [spec for specs in forest_specs for spec in specs]
        )
        forests = []
        for specs in forest_specs:
            trunks, branch_dfs = [trunks_by_spec[spec] for spec in specs], []
            for branches_df in self._branches(specs, trunks):
                with release_shuffles(branches_df):
                    branch_dfs.append(checkpoint_df(branches_df))
            importances = _feature_importances(
                specs, trunks, [row for df in branch_dfs for row in _feature_gains(df)]
            )
            branches_df = (
                reduce(DataFrame.union, branch_dfs).drop("gains")
                if branch_dfs
                else None
            )
            weight = specs[0].rules.positive_weight
            forests.append(
                LargeForest(self._edges, weight, importances, trunks, branches_df)
            )
        return forests

    def importances(self, specs: Sequence[TreeSpec]) -> list[float]:
        """Compute a forest's feature importances. Branches are fully trained but not stored."""
        trunks = list(self._trunks(specs).values())
        gains = [
            row
            for branches_df in self._branches(specs, trunks)
            for row in _feature_gains(branches_df)
        ]
        return _feature_importances(specs, trunks, gains)

    def _trunks(self, specs: Sequence[TreeSpec]) -> dict[TreeSpec, np.ndarray]:
        """Train the trunks. Shallow trees that differ only in depth are pruned from the deepest one."""

        def with_max_depth(spec: TreeSpec, depth: int) -> TreeSpec:
            return spec._replace(rules=spec.rules._replace(max_depth=depth))

        requested = set(specs)
        source_specs = {}
        trained = {}
        for spec in specs:
            depths = range(MAX_TRUNK_DEPTH, spec.rules.max_depth, -1)
            deeper_specs = (with_max_depth(spec, depth) for depth in depths)
            source_specs[spec] = next(
                (candidate for candidate in deeper_specs if candidate in requested),
                spec,
            )
        sorted_specs = sorted(
            dict.fromkeys(source_specs.values()), key=lambda spec: spec.number
        )
        for spec_batch in batched(sorted_specs, TRUNKS_PER_SCAN):
            trunks = [trees.new_leaves(0, np.zeros((1, 2))) for _ in spec_batch]
            open_masks, level = {
                tree: np.ones(1, bool) for tree in range(len(spec_batch))
            }, 0
            while open_masks:
                plans = {
                    tree: (spec_batch[tree], trunks[tree], mask)
                    for tree, mask in open_masks.items()
                }
                open_masks, level = {}, level + 1
                for tree, content in self._deepened(plans):
                    trunk = trunks[tree] = unpack_tree(content)
                    is_open = spec_batch[tree].rules.splittable(trunk) & (
                        trunk["level"] == level
                    )
                    is_open &= ~self._starts_branch(spec_batch[tree].rules, trunk)
                    if is_open.any():
                        open_masks[tree] = is_open
            trained.update(zip(spec_batch, trunks))
        return {
            spec: trees.prune_tree(trained[source_specs[spec]], spec.rules.max_depth)
            for spec in specs
        }

    def _starts_branch(self, rules: SplitRules, trunk: np.ndarray) -> np.ndarray:
        is_small = trunk["counts"].sum(axis=1) <= self._branch_rows
        return rules.splittable(trunk) & is_small & (rules.max_depth > MAX_TRUNK_DEPTH)

    def _deepened(
        self, plans: dict[int, tuple[TreeSpec, np.ndarray, np.ndarray]]
    ) -> list[tuple]:
        """Split the open nodes of the given trunks in one scan and return the packed trunks."""
        broadcast_trunks = self._blocks.sparkSession.sparkContext.broadcast(
            {tree: (trunk, is_open) for tree, (_, trunk, is_open) in plans.items()}
        )
        specs = {tree: plan[0] for tree, plan in plans.items()}

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = list(_unpack_blocks(batches))
            task_plans = {
                tree: (spec, *broadcast_trunks.value[tree])
                for tree, spec in specs.items()
            }
            for tree, counts in _histograms(blocks, task_plans) if blocks else ():
                yield pa.record_batch(
                    {"tree": [tree], "counts": [pack_matrix(to_byte_planes(counts))]}
                )

        def split_nodes(key: tuple, partial_histograms: pa.Table) -> pa.Table:
            tree = key[0].as_py()
            spec, (trunk, is_open) = specs[tree], broadcast_trunks.value[tree]
            trunk, nodes = trunk.copy(), trunk[is_open]
            candidate_features = spec.draw_features(trunk, is_open)
            counts = np.zeros(
                (candidate_features.shape[1], 2, len(nodes), trees.N_BINS), np.int64
            )
            for planes in map(unpacked, partial_histograms["counts"].to_pylist()):
                counts += from_byte_planes(planes, np.uint32).reshape(counts.shape)
            children = spec.rules.split(nodes, candidate_features, counts)
            trunk[is_open] = nodes
            return pa.table(
                {"tree": [tree], "nodes": [pack_tree(np.append(trunk, children))]}
            )

        histograms_df = self._scanned.mapInArrow(
            build_histograms, "tree bigint, counts binary"
        )
        trunks_df = _repartition_and_group(histograms_df, 1, "tree").applyInArrow(
            split_nodes, "tree bigint, nodes binary"
        )
        with release_shuffles(trunks_df):
            trunks = trunks_df.collect()
        broadcast_trunks.destroy()
        return trunks

    def _branches(
        self, specs: Sequence[TreeSpec], trunks: list[np.ndarray]
    ) -> Iterator[DataFrame]:
        """Train branches for a batch of trees at a time to limit shuffle size."""
        root_masks = [self._starts_branch(specs[0].rules, trunk) for trunk in trunks]
        plans = [
            (tree, specs[tree], trunks[tree], mask)
            for tree, mask in enumerate(root_masks)
        ]
        batch_size = max(1, DRAWS_PER_SHUFFLE // self._n_rows)
        return map(
            self._grown, batched((plan for plan in plans if plan[-1].any()), batch_size)
        )

    def _grown(
        self, plans: Sequence[tuple[int, TreeSpec, np.ndarray, np.ndarray]]
    ) -> DataFrame:
        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                for tree, spec, trunk, is_branch_root in plans:
                    yield from _route_to_branches(
                        tree, trunk, is_branch_root, block.number, spec.draw_rows(block)
                    )

        def train_branch(key: tuple, routed: pa.Table) -> pa.Table:
            tree, node = (part.as_py() for part in key)
            _, spec, trunk, _ = next(plan for plan in plans if plan[0] == tree)
            sampled_rows = np.hstack(list(map(unpacked, routed["rows"].to_pylist())))
            rng = np.random.default_rng([SEED, spec.number, 2, node])
            branch = spec.rules.grow(trunk[[node]], sampled_rows, rng)
            gains = np.rint(spec.rules.gains(branch) / _GAIN_UNIT).astype(np.int64)
            record = {
                "tree": tree,
                "node": node,
                "nodes": pack_tree(branch),
                "gains": gains,
            }
            return pa.Table.from_pylist([record])

        routed_df = self._blocks.mapInArrow(route_rows, _ROUTED_ROWS_SCHEMA)
        schema = "tree bigint, node bigint, nodes binary, gains array<bigint>"
        return _repartition_and_group(
            routed_df, 3 * self._n_partitions, "tree", "node"
        ).applyInArrow(train_branch, schema)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        yield from map(
            _Block, batch["block"].to_pylist(), map(unpacked, batch["rows"].to_pylist())
        )


def _feature_gains(branches_df: DataFrame) -> list[tuple[int, int, int]]:
    """Collect the total branch gain per tree and feature."""
    gains_df = branches_df.select("tree", posexplode("gains").alias("feature", "gain"))
    totals_df = gains_df.groupBy("tree", "feature").sum("gain")
    with release_shuffles(totals_df):
        return totals_df.collect()


def _feature_importances(
    specs: Sequence[TreeSpec],
    trunks: list[np.ndarray],
    branch_gains: list[tuple[int, int, int]],
) -> list[float]:
    """Compute normalised feature importances, weighting each tree equally as MLlib does."""
    gains = np.array(list(map(specs[0].rules.gains, trunks)))
    for tree, feature, gain in branch_gains:
        gains[tree, feature] += gain * _GAIN_UNIT
    importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
    return (importances / (importances.sum() or 1)).tolist()
