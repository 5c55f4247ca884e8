"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast would saturate, so this one is sharded by key, and a task holds
only one shard at a time. The corpus is partitioned into blocks. Each block's sketch is as wide as
the global sketch and therefore nearly empty, so it is shuffled in sparse form: a 32-bit address and
a count per distinct key. Each shard merges the block sketches into its counters and returns the
estimates for each block's keys. A hot key costs at most one entry per block.

Estimates are returned as *levels*, the bit length of the estimated count. The sketch never
underestimates, so level 1 guarantees that a key occurs only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, octet_length, pmod, xxhash64

from riskloom.llm.arrays import (
    changes,
    from_blobs,
    release_memory,
    scaled,
    splitmix64_mix,
    to_blobs,
)
from riskloom.llm.copies import add_copy_index
from riskloom.llm.corpus import group_round_robin, select_texts
from riskloom.operators.layout import choose_shuffle_partitions
from riskloom.session import checkpoint_df

BLOCK_BYTES = 4 * 2**20
MAX_BLOCKS_PER_TASK = 64
BLOCKS_PER_SHARD = 4
DEPTH = 4
COUNTERS_PER_KEY = 6

_ROW_OVERHEAD_BYTES = 64
_HOT_KEY_BLOCK_FRACTION = 0.25

Levels = Callable[[np.ndarray], np.ndarray]


class Blocks:
    """A corpus split into numbered, similarly sized blocks of ``doc_id`` and ``text`` rows.

    Block assignment and row order depend only on content, so positions within a block are stable
    across passes and retries. All passes of a query reuse a single shuffle. Rows with the same id
    and text that would skew their block are salted with a copy index.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = select_texts(docs).withColumn("name", xxhash64("doc_id", "text"))
        key_bytes = F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
        is_hot_key = (count("*") > 1) & (
            key_bytes > _HOT_KEY_BLOCK_FRACTION * block_bytes
        )
        key_stats = df.groupBy("name").agg(
            key_bytes.alias("n_bytes"), is_hot_key.alias("is_crowd")
        )
        n_bytes, has_hot_keys = key_stats.agg(
            F.sum("n_bytes"), bool_or("is_crowd")
        ).first()
        min_blocks = (n_bytes or 1) / block_bytes
        self.n_tasks = max(
            choose_shuffle_partitions(df), math.ceil(min_blocks / MAX_BLOCKS_PER_TASK)
        )
        self.n_blocks = self.n_tasks * math.ceil(min_blocks / self.n_tasks)
        if has_hot_keys:
            hot_keys = checkpoint_df(key_stats.filter("is_crowd").select("name"))
            df = add_copy_index(df, hot_keys).withColumn(
                "name", xxhash64("name", "copy")
            )
        block = pmod("name", lit(self.n_blocks)).cast("int").alias("block")
        self._texts = group_round_robin(
            df.select("doc_id", "text", block), "block", self.n_tasks
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._texts.applyInArrow(lambda block: func(_sort_block(block)), schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on ``block`` and apply ``func`` to each pair."""
        cogrouped = self._texts.cogroup(
            group_round_robin(other_df, "block", self.n_tasks)
        )
        return cogrouped.applyInArrow(
            lambda block, other: func(_sort_block(block), other), schema
        )


def _sort_block(block: pa.Table) -> pa.Table:
    release_memory()
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def repeat_block_number(block: pa.Table, n_rows: int) -> pa.Array:
    return pa.repeat(block["block"][0], n_rows)


@dataclass(frozen=True)
class CountMin:
    """A merged sketch of the 64-bit keys of all blocks, stored as per-block frequency estimates."""

    blocks: Blocks
    n_shards: int
    answers: DataFrame

    @classmethod
    def of(
        cls, blocks: Blocks, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> CountMin:
        n_shards = blocks.n_tasks * math.ceil(
            blocks.n_blocks / BLOCKS_PER_SHARD / blocks.n_tasks
        )
        sketches = blocks.apply(
            lambda block: _sparse_sketch(block, extract_keys(block), n_shards),
            "block int, shard int, addresses binary, counts binary",
        )
        estimates = group_round_robin(sketches, "shard", blocks.n_tasks).applyInArrow(
            _merge_and_query_sketches, "block int, shard int, levels binary"
        )
        return cls(blocks, n_shards, estimates)

    def second_pass(
        self, func: Callable[[pa.Table, Levels], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each block and a level lookup that requires all the block's keys."""
        n_shards = self.n_shards

        def apply_with_levels(block: pa.Table, estimates: pa.Table) -> pa.Table:
            def get_levels(keys: np.ndarray) -> np.ndarray:
                levels, _ = from_blobs(estimates.sort_by("shard")["levels"], np.uint8)
                return levels[np.unique(_cells(keys, n_shards), return_inverse=True)[1]]

            return func(block, get_levels)

        return self.blocks.apply_with(self.answers, apply_with_levels, schema)


def _cells(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each key's shard id into the upper 32 bits and its in-shard address into the lower."""
    return scaled(keys, n_shards) << 32 | keys.astype(np.uint32)


def _sparse_sketch(block: pa.Table, keys: np.ndarray, n_shards: int) -> pa.Table:
    cells, counts = np.unique(_cells(keys, n_shards), return_counts=True)
    shards = (cells >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(changes(shards))
    offsets = np.append(shard_starts, len(cells))
    return pa.table(
        {
            "block": repeat_block_number(block, len(shard_starts)),
            "shard": shards[shard_starts],
            "addresses": to_blobs(cells.astype(np.uint32), offsets),
            "counts": to_blobs(counts.astype(np.float32), offsets),
        }
    )


def _merge_and_query_sketches(sketches: pa.Table) -> pa.Table:
    """Merge a shard's sketches into per-block levels. Float counters avoid integer overflow."""
    addresses, offsets = from_blobs(sketches["addresses"], np.uint32)
    counts, _ = from_blobs(sketches["counts"], np.float32)
    width = COUNTERS_PER_KEY * len(addresses)
    estimates = np.full(len(addresses), np.inf, np.float32)
    for row in range(DEPTH):
        buckets = scaled(splitmix64_mix(addresses + np.uint64(row << 32)), width)
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    levels = np.frexp(estimates)[1].astype(np.uint8)
    return sketches.select(["block", "shard"]).append_column(
        "levels", to_blobs(levels, offsets)
    )
