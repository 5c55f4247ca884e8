import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import (
    assemble_sequences,
    best_fit,
    pack,
    tokenize_into_pieces,
)
from riskloom.llm.tokens import ID_TYPE, Encoder
from riskloom.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def get_sequence_lengths(packed, capacity):
    """Return each sequence's length, asserting its pieces are contiguous and fit ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def pack_and_get_lengths(spark, lengths, **options):
    rows = [(length, "extra", "extra", "extra") for length in lengths]
    pieces = create_local_df(
        spark, rows, "length int, item string, bin string, offset string"
    )
    packed = pack(pieces, 100, **options).collect()
    assert sort_rows(row[:3] for row in packed) == sort_rows(row[:3] for row in rows)
    return get_sequence_lengths(packed, 100)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_brute_force(lengths):
    bin_loads = []
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins, _ = best_fit(lengths, 20)
    assert sorted(filter(None, np.bincount(bins, lengths))) == sorted(bin_loads)


def test_packing_preserves_all_tokens_and_splits_only_long_documents(
    spark, as_if_large
):
    rows = [
        *((n, generate_text(n, n)) for n in range(50)),
        (60, " a" * 63),
        (61, " a" * 64),
        *EDGE_CASE_ROWS,
    ]
    encoder, expected = Encoder.load(), []
    tokenizer = Tokenizer.from_str(encoder.definition)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in spans
        ]

    packed = pack(
        tokenize_into_pieces(documents(spark, rows), encoder, 64),
        64,
        partition_items=16,
    )
    pieces = packed.collect()
    assert sort_rows(row[:5] for row in pieces) == sort_rows(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_sequence_lengths(pieces, 64)
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )


def test_merging_underfull_bins_reduces_sequence_count(spark):
    lengths = random.Random(1).choices(range(1, 12), k=1_000)
    merged = pack_and_get_lengths(spark, lengths, partition_items=20)
    unmerged = pack_and_get_lengths(spark, lengths, partition_items=20, nearly_full=0)
    assert len(merged) <= 1.05 * sum(lengths) / 100 + 1 < 0.9 * len(unmerged)


@pytest.mark.parametrize(
    ("lengths", "n_sequences"), [([], 0), ([60] * 90, 90), ([100, 50, 50], 2)]
)
def test_empty_and_unpackable_inputs(spark, lengths, n_sequences):
    assert len(pack_and_get_lengths(spark, lengths, partition_items=16)) == n_sequences


@pytest.mark.parametrize("length", [101, -1, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 0 to 100"):
        pack_and_get_lengths(spark, [5, length])
