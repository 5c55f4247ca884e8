"""Mix sources by target weight into shards that each reflect the overall source distribution.

Each source's documents are shuffled and concatenated, for multiple epochs if the source is smaller
than its target. This stream is truncated at the target and split into blocks, giving each source an
exact block quota. The shard range is then bisected recursively, dividing the quotas at each split
with a multivariate hypergeometric sample. This is equivalent to a global shuffle of the blocks, but
each subtree is computed independently. Each shard gets a range of ranks per source, which a keyed
permutation maps to blocks unique to that shard. Documents are then shuffled within the shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from riskloom.functions.draws import draw
from riskloom.llm.arrays import concat_ranges, splitmix64_mix
from riskloom.llm.copies import add_copy_index, explode_copies
from riskloom.llm.corpus import WORD_PATTERN
from riskloom.operators.layout import with_join_hint
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.small import collect_bounded, create_local_df
from riskloom.schemas import SEED
from riskloom.session import checkpoint_df

MAX_EPOCHS = 3
BLOCK_WORDS = 4_096
SHARD_WORDS = 2**23

_LEVELS_PER_STAGE = 6
# The hypergeometric sampler requires fewer than a billion items.
_MAX_BLOCKS = 900_000_000
_NODE_SCHEMA = (
    "first_shard int, n_shards int, first_ranks array<bigint>, quotas array<bigint>"
)
_COPY_KEY = ["unit", "copy"]

Source = str | None


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            total * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that stores no text. Rows with equal id, source and text form one *unit*.

    ``units`` has one row per copy of a unit, and ``draws`` one row for each time a copy is sampled.
    ``repeated`` lists the units with more than one copy.
    """

    units: DataFrame
    repeated: DataFrame
    draws: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return per-row ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``."""
        sample_counts = self.draws.groupBy(_COPY_KEY).agg(count("*").alias("times"))
        return self.units.join(sample_counts, _COPY_KEY, "left").select(
            "unit.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * coalesce("times", lit(0))).alias("taken"),
            "unit.source",
        )

    def shards(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the planned ``docs``, shuffled, one partition per shard."""
        keyed = docs.select(_unit_key(), struct("*").alias("row"))
        sampled = add_copy_index(keyed, self.repeated).join(self.draws, _COPY_KEY)
        sharded = sampled.repartitionById(self.n_shards, "shard").sortWithinPartitions(
            "place"
        )
        return sharded.select("row.*")


def _unit_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("unit")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, which needs a ``source`` column.

    ``weights`` is a mapping by source, or a sequence cycled over the sorted sources (nulls last).
    Documents are sampled whole, so each source is within half a document of its target. A document
    is sampled at most ``max_epochs`` times, and sample counts within a source differ by at most
    one. Documents with no words and sources with no weight are never sampled. Null is treated as a
    regular source, and duplicate rows are sampled individually. The plan is deterministic for the
    same rows and seed, and is empty for empty input.
    """
    spark = docs.sparkSession
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    by_unit = docs.select(_unit_key(), size).groupBy("unit", "size")
    counts = checkpoint_df(by_unit.agg(count("*").alias("copies")))
    totals = collect_bounded(
        counts.groupBy("unit.source").agg(expr("sum(size * copies)"))
    )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sizes, cycle(weights)))
    )
    targets = source_targets(
        sizes, source_weights, share * sum(sizes.values()), max_epochs
    )

    block_words = max(block_words, math.ceil(sum(targets.values()) / _MAX_BLOCKS))
    quotas = [math.ceil(target / block_words) for target in targets.values()]
    n_shards = max(1, math.ceil(sum(targets.values()) / shard_words))
    sources = create_local_df(
        spark,
        (
            ({"source": name}, i, sizes[name], targets[name])
            for i, name in enumerate(sizes)
        ),
        "origin struct<source: string>, source_no int, source_size bigint, target double",
    )
    units = (
        explode_copies(counts, "unit")
        .drop("copies")
        .withColumn("origin", struct("unit.source"))
    )
    units = units.join(with_join_hint(sources, len(sizes)), "origin").drop("origin")

    nonempty = units.filter("size > 0").withColumn(
        "turn", draw(struct(_COPY_KEY), "mix order", seed)
    )
    stream = with_running_totals(
        nonempty, ["turn", *_COPY_KEY], ["size"], ["source_no"]
    )
    epochs = stream.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    midpoint = expr("epoch * source_size + running_size - size / 2")
    sampled = epochs.filter(midpoint < col("target")).withColumn(
        "block", floor(midpoint / block_words)
    )
    draws = sampled.join(
        assign_blocks_to_shards(spark, quotas, n_shards, seed), ["source_no", "block"]
    )
    sort_key = xxhash64("turn", "epoch").alias("place")
    repeated = counts.filter("copies > 1").select("unit")
    return MixPlan(
        units, repeated, draws.select(*_COPY_KEY, "epoch", "shard", sort_key), n_shards
    )


class _Node(NamedTuple):
    """A contiguous range of shards and the rank range assigned to it from each source."""

    first_shard: int
    n_shards: int
    first_ranks: Sequence[int]
    quotas: Sequence[int]

    def descend(self, levels: int, seed: int) -> Iterator[_Node]:
        if levels == 0 or self.n_shards == 1:
            yield self
            return
        first_shard = self.first_shard
        n_shards = self.n_shards
        first_ranks = np.array(self.first_ranks)
        quotas = np.array(self.quotas)
        half = n_shards // 2
        rng = np.random.default_rng([seed, first_shard, n_shards])
        left = rng.multivariate_hypergeometric(quotas, quotas.sum() * half // n_shards)
        yield from _Node(first_shard, half, first_ranks, left).descend(levels - 1, seed)
        right = _Node(
            first_shard + half, n_shards - half, first_ranks + left, quotas - left
        )
        yield from right.descend(levels - 1, seed)


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Map each ``source_no`` and ``block`` to a ``shard``. Sizes differ by at most one block."""

    def iter_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[_Node]:
        for batch in batches:
            yield from (
                _Node(**batch[i : i + 1].to_pylist()[0]) for i in range(len(batch))
            )

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            zip(_Node._fields, [pa.int32()] * 2 + [pa.list_(pa.int64())] * 2)
        )
        for node in iter_nodes(batches):
            descendants = [
                child._asdict() for child in node.descend(_LEVELS_PER_STAGE, seed)
            ]
            yield pa.RecordBatch.from_pylist(descendants, schema)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in iter_nodes(batches):
            sources = np.repeat(np.arange(len(quotas), dtype=np.int32), leaf.quotas)
            ranks = concat_ranges(np.array(leaf.first_ranks), leaf.quotas)
            blocks = _permute_ranks(
                ranks, np.array(quotas)[sources], sources + np.int64(seed << 32)
            )
            shards = np.full(len(blocks), leaf.first_shard, np.int32)
            yield pa.record_batch(
                {"source_no": sources, "block": blocks, "shard": shards}
            )

    root = _Node(0, n_shards, [0] * len(quotas), list(quotas))
    nodes = create_local_df(spark, [root] if quotas else [], _NODE_SCHEMA)
    for level in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        n_tasks = min(
            2 ** (level + _LEVELS_PER_STAGE), math.ceil(n_shards / 2**_LEVELS_PER_STAGE)
        )
        nodes = nodes.mapInArrow(expand_nodes, _NODE_SCHEMA).repartition(
            n_tasks, "first_shard"
        )
    return nodes.mapInArrow(
        assign_blocks, "source_no int, block bigint, shard int"
    ).hint("merge")


def _permute_ranks(
    ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    values = ranks.astype(np.uint64)
    keys = splitmix64_mix(keys.astype(np.uint64))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        upper = values[pending] >> bits
        lower = values[pending] & mask
        for round_no in range(4):
            round_hash = splitmix64_mix(
                keys[pending] + lower + np.uint64(round_no << 32)
            )
            upper, lower = lower, upper ^ (round_hash & mask)
        values[pending] = upper << bits | lower
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)
