import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import token_counts
from riskloom.llm.token_counts import TokenLedger
from riskloom.llm.tokens import Encoder
from riskloom.sources.runs import Run
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

ROWS = [
    *(
        (n, generate_text(n, n), "web" if n % 3 else "books", ["en", "fr"][n % 2])
        for n in range(30)
    ),
    *((*row, None, None) for row in EDGE_CASE_ROWS),
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load()


def compute_expected_totals(rows, encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    totals = defaultdict(int)
    for _, text, source, lang in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        totals[source, lang, encoder.version] += np.array(
            [1, n_tokens, len((text or "").encode())]
        )
    return [(*group_key, *counts.tolist()) for group_key, counts in totals.items()]


def assert_totals(ledger, expected):
    assert sort_rows(ledger.totals().collect()) == sort_rows(expected)


def test_totals_reflect_upserts_and_deletes(spark, encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCHES_PER_SNAPSHOT", 1)
    upserts = [
        (3, "moved and shortened", "news", "de"),
        (9009, None, "web", "en"),
        (77, "new", "x", "y"),
    ]
    batches = [
        (ROWS, []),
        (upserts, [4, 4, 3, 12_345, None]),
        ([], [9008, 77, 4]),
        (ROWS[4:5], []),
    ]
    ledger, current_rows = TokenLedger(spark), []
    for i, (rows, deleted_ids) in enumerate(batches):
        deletes_df = documents(spark, [(doc_id,) for doc_id in deleted_ids])
        assert ledger.commit(f"batch {i}", encoder, documents(spark, rows), deletes_df)
        changed_ids = {*deleted_ids, *(row[0] for row in rows)}
        current_rows = [
            *(row for row in current_rows if row[0] not in changed_ids),
            *rows,
        ]
        assert_totals(ledger, compute_expected_totals(current_rows, encoder))


def test_batch_commits_exactly_once_despite_crashes_and_replays(
    spark, encoder, tmp_path, monkeypatch
):
    def commit(batch_id, rows):
        return TokenLedger(spark, str(tmp_path)).commit(
            batch_id, encoder, documents(spark, rows)
        )

    updates = [(0, "revised", "news", "en")]
    assert commit("first/one", ROWS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "report", lambda *_, **__: 1 / 0)
        commit("second", updates)
    assert_totals(
        TokenLedger(spark, str(tmp_path)), compute_expected_totals(ROWS, encoder)
    )
    assert commit("second", updates)
    assert not commit("second", updates) and not commit("first/one", ROWS)
    assert_totals(
        TokenLedger(spark, str(tmp_path)),
        compute_expected_totals([*updates, *ROWS[1:]], encoder),
    )


def test_totals_are_per_tokenizer_and_deletes_apply_to_all(spark, encoder):
    other_encoder = Encoder.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ledger = TokenLedger(spark)
    assert_totals(ledger, [])
    for batch_encoder in (encoder, other_encoder):
        ledger.commit(batch_encoder.version, batch_encoder, documents(spark, ROWS[:9]))
    ledger.commit("takedown", encoder, deleted=documents(spark, ROWS[:2]))
    assert_totals(
        ledger,
        compute_expected_totals(ROWS[2:9], encoder)
        + compute_expected_totals(ROWS[2:9], other_encoder),
    )
