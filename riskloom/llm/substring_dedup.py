"""Exact substring deduplication across a corpus.

1. A count-min sketch over all sliding windows rules out most of them as unique. It never
   underestimates, so there are no false negatives.
2. The remaining windows are grouped by exact word sequence. To avoid shuffling each word once per
   window, windows are partitioned by *anchor* (minimizer), the n-gram with the smallest hash.
   Identical windows share an anchor, and adjacent ones usually do, so they shuffle as one passage.
3. Duplicate spans are shuffled back to their source documents and removed.

Identical passages within a block are deduplicated before the shuffle. To avoid partition skew,
windows whose anchor is a hot key in the sketch are partitioned individually by window hash.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    rolling_hashes,
    ngram_ids,
    scaled,
    splitmix64_mix,
    sliding_minima,
)
from riskloom.llm.corpus import group_round_robin
from riskloom.llm.count_min import (
    BLOCK_BYTES,
    Blocks,
    CountMin,
    Levels,
    repeat_block_number,
)
from riskloom.llm.words import Words, split_words

WINDOW_WORDS = 35
HOT_ANCHOR_THRESHOLD = 4_096

_MAX_WINDOWS_PER_RUN = 64


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the
    remaining words joined by single spaces). Duplicates are detected on the original input, and all
    occurrences are removed, including the first. Texts shorter than a window keep all their words;
    null and blank texts become empty. Duplicate rows and rows with a null id are separate documents.
    ``block_bytes`` and ``hot_anchor_threshold`` only affect partitioning, never the result.
    """
    blocks = Blocks(docs, block_bytes)
    n_partitions = blocks.n_blocks
    hot_level = hot_anchor_threshold.bit_length()
    sketch = CountMin.of(blocks, lambda block: _Windows.of(block, window_words).keys())
    passages_df = sketch.second_pass(
        lambda block, get_levels: _find_candidate_passages(
            block, get_levels, window_words, n_partitions, hot_level
        ),
        "owner int, passage binary, copies bigint, places array<int>, block int",
    )
    spans_df = group_round_robin(passages_df, "owner", blocks.n_tasks).applyInArrow(
        lambda passages: _find_repeated_spans(passages, window_words),
        "block int, start int, stop int",
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return blocks.apply_with(spans_df, _remove_spans, schema)


class _Windows(NamedTuple):
    """A block's sliding windows: start indices, hashes, and runs of windows sharing an anchor."""

    words: Words
    firsts: np.ndarray
    hashes: np.ndarray
    runs: np.ndarray
    run_anchors: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> _Windows:
        words = split_words(block["text"])
        word_hashes = words.hashes()
        window_starts = words.window_starts(width)
        anchor_words = max(1, width // 7)
        ngram_hashes = rolling_hashes(word_hashes, anchor_words)
        anchors = sliding_minima(ngram_hashes, width - anchor_words + 1)[window_starts]
        indices = np.arange(len(window_starts))
        is_run_start = changes(anchors) | changes(window_starts - indices)
        is_run_start = (
            indices - np.maximum.accumulate(indices * is_run_start)
        ) % _MAX_WINDOWS_PER_RUN == 0
        hashes = rolling_hashes(word_hashes, width)[window_starts]
        return cls(
            words,
            window_starts,
            hashes,
            np.cumsum(is_run_start) - 1,
            splitmix64_mix(anchors[is_run_start]),
        )

    def keys(self) -> np.ndarray:
        return np.concatenate([self.hashes, self.run_anchors])


def _merge_adjacent_windows(
    window_starts: np.ndarray, groups: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge adjacent windows per group, returning each span's first window, start and stop."""
    is_span_start = changes(window_starts - np.arange(len(window_starts))) | changes(
        groups
    )
    return (
        np.flatnonzero(is_span_start),
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + width,
    )


def _find_candidate_passages(
    block: pa.Table, get_levels: Levels, width: int, n_partitions: int, hot_level: int
) -> pa.Table:
    """Return the passages the sketch flags as possible duplicates, with their target partitions."""
    windows = _Windows.of(block, width)
    window_levels, anchor_levels = np.split(
        get_levels(windows.keys()), [len(windows.hashes)]
    )
    candidates = np.flatnonzero(window_levels > 1)
    runs = windows.runs[candidates]
    has_hot_anchor = anchor_levels[runs] >= hot_level
    partition_keys = np.where(
        has_hot_anchor, windows.hashes[candidates], windows.run_anchors[runs]
    )
    groups = np.where(has_hot_anchor, ~candidates, runs)
    first_windows, starts, stops = _merge_adjacent_windows(
        windows.firsts[candidates], groups, width
    )

    words = windows.words
    occurrences = defaultdict(list)
    data = words.data.tobytes()
    columns = (
        scaled(partition_keys[first_windows], n_partitions),
        starts,
        words.starts[starts],
        words.ends[stops - 1],
    )
    for partition_id, position, byte_start, byte_end in zip(
        *(column.tolist() for column in columns)
    ):
        occurrences[partition_id, data[byte_start:byte_end]].append(position)

    rows, block_id = [], block["block"][0].as_py()
    for (partition_id, passage), positions in occurrences.items():
        if len(positions) == 1:
            rows.append((partition_id, passage, 1, positions))
        else:
            # Known duplicate: the target partition only needs one copy and the count. Partition the
            # positions by source block to avoid skew.
            rows += [
                (partition_id, passage, len(positions), []),
                (block_id, passage, len(positions), positions),
            ]
    fields = {
        "owner": pa.int32(),
        "passage": pa.binary(),
        "copies": pa.int64(),
        "places": pa.list_(pa.int32()),
    }
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
    return table.append_column("block", repeat_block_number(block, len(rows)))


def _find_repeated_spans(passages: pa.Table, width: int) -> pa.Table:
    """Group a partition's windows by exact word sequence and return the duplicate spans."""
    dict_encoded = passages["passage"].combine_chunks().dictionary_encode()
    passage_counts = np.bincount(dict_encoded.indices, passages["copies"])
    words = split_words(dict_encoded.dictionary)
    window_starts = words.window_starts(width)
    passage_ids = words.text_numbers()[window_starts]
    window_ids = ngram_ids(words.spellings(), width)[window_starts]
    is_repeated = np.bincount(window_ids, passage_counts[passage_ids])[window_ids] > 1
    first_windows, starts, stops = _merge_adjacent_windows(
        window_starts[is_repeated], passage_ids[is_repeated], width
    )

    passage_ids = passage_ids[is_repeated][first_windows]
    relative_spans = {
        "start": starts - words.bounds[passage_ids],
        "stop": stops - words.bounds[passage_ids],
    }
    positions = passages["places"].combine_chunks()
    row_indices = pc.list_parent_indices(positions)
    occurrences = {
        "holder": dict_encoded.indices.take(row_indices).cast(pa.int64()),
        "block": passages["block"].take(row_indices),
        "place": positions.flatten(),
    }
    joined = pa.table(occurrences).join(
        pa.table({"holder": passage_ids, **relative_spans}),
        "holder",
        join_type="inner",
        use_threads=False,
    )
    absolute_spans = {
        bound: pc.add(joined["place"], joined[bound]).cast(pa.int32())
        for bound in relative_spans
    }
    return pa.table({"block": joined["block"], **absolute_spans})


def _remove_spans(block: pa.Table, stretches: pa.Table) -> pa.Table:
    words = split_words(block["text"])
    start_counts, stop_counts = (
        np.bincount(stretches[bound].to_numpy(), minlength=len(words) + 1)
        for bound in ("start", "stop")
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    doc_offsets = sizes_to_offsets(keep_mask)[words.bounds]
    remaining_words = pa.ListArray.from_arrays(
        doc_offsets.astype(np.int32), words.spellings().filter(keep_mask)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(doc_offsets),
            "text": pc.binary_join(remaining_words, b" ").cast(pa.string()),
        }
    )
