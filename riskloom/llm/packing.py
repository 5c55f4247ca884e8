"""Best-fit sequence packing that only splits oversized documents (Ding et al., 2024).

Document pieces are hash-partitioned into partitions of bounded size, and each partition is packed
with best-fit decreasing. Nearly full sequences are final. Underfilled sequences become the items of
the next level of a merge tree, which combines several partitions. Each partition promotes at most
its share of the parent's item budget, emptiest first, so task size is independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import sizes_to_offsets, from_blobs, concat_ranges, to_blobs
from riskloom.llm.corpus import group_round_robin, select_texts
from riskloom.llm.tokens import ENCODE_BYTES, ID_TYPE, Encoder
from riskloom.llm.words import iter_text_slices
from riskloom.operators.layout import spread
from riskloom.session import checkpoint_df, materialise_as_table

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
PARTITION_ITEMS = 2**15
FAN_IN = 4

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, part int, open_length bigint"
)


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split those longer than ``max_tokens``.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only the first piece of a document can be shorter than ``max_tokens``. Null or
    empty text yields just ``eos_id``. Input rows are not deduplicated.
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), b"", eos_bytes
        )
        ids, doc_offsets = from_blobs(encoded, ID_TYPE)
        n_pieces = -(-np.diff(doc_offsets) // max_tokens)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.where(
            piece_idx, max_tokens, (np.diff(doc_offsets)[doc_idx] - 1) % max_tokens + 1
        )
        piece_offsets = sizes_to_offsets(lengths)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": lengths,
                "ids": to_blobs(ids, piece_offsets),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                tokenize_batch(batch[rows])
                for rows in iter_text_slices(batch["text"], ENCODE_BYTES)
            )

    return spread(select_texts(docs), "doc_id").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def pack(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    partition_items: int = PARTITION_ITEMS,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    ``length`` must be between 0 and ``max_tokens``. Every row, including duplicates, is assigned
    exactly once. Existing ``sequence_id`` and ``offset`` columns are overwritten and all others are
    preserved. Only lengths are shuffled through the merge tree. Ties are broken by storage order,
    so the result is deterministic for the same input files.
    """
    row_struct = struct("*").alias("row")
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialise_as_table(
        input_df.select(
            monotonically_increasing_id().alias("item"), "length", row_struct
        )
    )
    is_short = col("length") < max_tokens
    invalid_count_expr = count_if(
        ~col("length").between(0, max_tokens).eqNullSafe(True)
    )
    n_short, n_invalid = indexed_df.agg(count_if(is_short), invalid_count_expr).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 0 to {max_tokens}")

    n_partitions = max(1, math.ceil(n_short / partition_items))
    partition_id = pmod(xxhash64("item"), lit(n_partitions)).cast("int").alias("part")
    items_df = indexed_df.filter(is_short).select(
        "item", col("length").cast("bigint"), partition_id
    )
    assignments_df = _assign_bins(
        items_df, n_partitions, max_tokens, nearly_full, partition_items // FAN_IN
    )
    full_length_df = indexed_df.filter(~is_short).withColumns(
        {"bin": col("item"), "offset": lit(0)}
    )
    packed_df = (
        indexed_df.filter(is_short)
        .hint("merge")
        .join(assignments_df, "item")
        .unionByName(full_length_df)
    )
    return packed_df.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask, bins, offsets = 0, [], []
    for item_idx, length in enumerate(lengths):
        # Bit r of ``free_space_mask`` is set if some bin has exactly r free slots.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _assign_bins(
    items_df: DataFrame,
    n_partitions: int,
    capacity: int,
    nearly_full: float,
    max_promoted: int,
) -> DataFrame:
    """Pack recursively up the merge tree and return each item's final ``bin`` and ``offset``."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets = best_fit(table["length"].to_pylist(), capacity)
        bin_loads = np.bincount(bins, table["length"], len(table)).astype(np.int64)
        underfilled = np.flatnonzero(
            (bins == np.arange(len(table))) & (bin_loads < nearly_full * capacity)
        )
        is_final = np.ones(len(table), bool)
        is_final[
            underfilled[
                np.argsort(bin_loads[underfilled], kind="stable")[:max_promoted]
            ]
        ] = False
        return pa.table(
            {
                "item": table["item"],
                "bin": table["item"].take(bins),
                "offset": offsets,
                "part": table["part"],
                "open_length": pa.array(bin_loads, mask=is_final),
            }
        )

    level_df = checkpoint_df(
        group_round_robin(items_df, "part", n_partitions).applyInArrow(
            pack_partition, _PLACEMENT_SCHEMA
        )
    )
    if n_partitions == 1:
        return level_df.select("item", "bin", "offset")
    open_bins_df = level_df.filter("open_length IS NOT NULL").selectExpr(
        "item", "open_length AS length", f"int(part DIV {FAN_IN}) AS part"
    )
    parent_df = _assign_bins(
        open_bins_df,
        math.ceil(n_partitions / FAN_IN),
        capacity,
        nearly_full,
        max_promoted,
    )
    return level_df.join(
        parent_df.toDF("bin", "merged_into", "shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(merged_into, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )
