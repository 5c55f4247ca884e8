import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import rolling_hashes
from riskloom.llm.winnowing import (
    Winnowing,
    fingerprint_similarity,
    fingerprint_matches,
)
from riskloom.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TEXT_STRATEGY = st.text("abé😀", max_size=40)


@settings(database=None, deadline=None)
@given(TEXT_STRATEGY.filter(bool), st.integers(1, 4), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, ngram_size, window_size):
    def hash_ngram(ngram):
        return (
            int(
                rolling_hashes(np.array(list(map(ord, ngram)), np.uint32), len(ngram))[
                    0
                ]
            )
            >> 32
        )

    hashes = [
        hash_ngram(text[i : i + ngram_size])
        for i in range(max(len(text) - ngram_size + 1, 1))
    ]
    positions = range(len(hashes))
    windows = [
        positions[i : i + window_size]
        for i in range(max(len(hashes) - window_size + 1, 1))
    ]
    selected = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    assert Winnowing(ngram_size, window_size).marks(text).tolist() == [
        (hashes[i], i) for i in selected
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=4, max_size=4),
    st.text("abcdef", min_size=11, max_size=11),
)
def test_common_substring_at_guarantee_threshold_shares_a_hash(affixes, substring):
    winnowing = Winnowing(gram=4, window=8)

    def get_substring_hashes(prefix, suffix):
        fingerprint = winnowing.marks(prefix + substring + suffix).tolist()
        return {
            (hash_value, pos - len(prefix))
            for hash_value, pos in fingerprint
            if 0 <= pos - len(prefix) < 8
        }

    assert winnowing.guarantee == 11 and get_substring_hashes(
        *affixes[:2]
    ) & get_substring_hashes(*affixes[2:])


def test_fingerprints_full_text_of_every_row(spark, as_if_large):
    winnowing = Winnowing()
    rows = [(1, generate_text(1, 200_000)), *EDGE_CASE_ROWS]
    actual = documents(spark, rows).select("doc_id", winnowing.fingerprint()).collect()
    expected = [
        (doc_id, winnowing.marks(text or "").tobytes()) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected) and (9001, b"") in expected
    assert documents(spark, []).select(winnowing.fingerprint()).isEmpty()


def test_similarity_and_match_offsets_reflect_text_overlap(spark):
    first, second, third = (generate_text(n, 600) for n in range(3))
    pairs = [
        (first, first),
        (first + second, third + first),
        (first, second),
        (None, ""),
        (first, ""),
    ]
    fingerprints = Winnowing().fingerprint("a"), Winnowing().fingerprint("b")
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    scores, matches = zip(
        *pairs_df.select(
            fingerprint_similarity(*fingerprints), fingerprint_matches(*fingerprints)
        ).collect()
    )
    assert (
        scores[0] == scores[3] == 1
        and 0.25 < scores[1] < 0.4
        and scores[2] == scores[4] == 0
    )
    assert {right_pos - left_pos for left_pos, right_pos in matches[1]} == {len(third)}
