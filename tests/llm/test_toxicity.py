"""The toxic terms in these tests are made up."""

import numpy as np
import pytest

from riskloom.llm.toxicity import (
    CueMatrix,
    fit_category_classifiers,
    fit_toxicity_chain,
)
from riskloom.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def make_document_text(doc_id):
    toxic_phrase = {0: "Zorgle! zorgle", 1: "skwarn, “SKWARN”"}.get(doc_id % 6, "")
    return f"{generate_text(doc_id, 20 + doc_id % 70)} {toxic_phrase} {generate_text(-doc_id, 20)}"


ROWS = [*((n, make_document_text(n)) for n in range(600)), *EDGE_CASE_ROWS]


def predict_labels(spark, chain, rows):
    scored = documents(spark, rows).select("doc_id", chain.score()).collect()
    assert len(scored) == len(rows)
    return {
        doc_id: [p > 0.5 for p in probabilities] for doc_id, probabilities in scored
    }


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain using explicit labels for threats and a keyword for slurs."""
    labels = [
        *((n, int(n % 6 < 2), int(n % 6 == 1)) for n in range(400)),
        (7, None, 0),
        (None, 1, 1),
    ]
    labels = create_local_df(
        spark, [*labels, *labels[:9]], "doc_id bigint, toxic int, threat int"
    )
    return fit_toxicity_chain(
        documents(spark, ROWS), labels, {"slur": ["zorgle"], "threat": []}
    )


def test_classifies_held_out_texts_without_flagging_edge_cases(
    spark, as_if_large, chain
):
    for doc_id, predicted in predict_labels(spark, chain, ROWS[400:]).items():
        category = doc_id % 6 if doc_id in range(600) else None
        assert predicted == [category == 0, category == 1, category in (0, 1)]


def test_detects_unseen_inflections_and_toxicity_at_end_of_long_text(spark, chain):
    long_text = generate_text(0, 60_000)
    rows = [
        (1, "you zorglers and zorgles"),
        (2, long_text + " zorgle" * 200),
        (3, long_text),
    ]
    assert {
        n: predicted[-1] for n, predicted in predict_labels(spark, chain, rows).items()
    } == {1: 1, 2: 1, 3: 0}


def test_chain_weights_upstream_classifier_only_if_it_generalises():
    labels = (np.random.default_rng(0).random(400) < 0.3).astype(float)
    positive_indices = np.flatnonzero(labels)

    def fit_upstream_weight(feature_ids):
        _, downstream = fit_category_classifiers(
            CueMatrix(positive_indices, feature_ids, np.ones(len(positive_indices))),
            np.array([labels, labels]),
        )
        return downstream.earlier_weights[0]

    shared_feature = np.zeros_like(positive_indices)
    unique_features = np.arange(len(positive_indices))
    assert (
        fit_upstream_weight(shared_feature)
        > 0.1
        > abs(fit_upstream_weight(unique_features))
    )


def test_duplicate_toxic_texts_do_not_cause_false_positives_on_benign_words(spark):
    rows = [
        *ROWS[:300],
        *((n, "marmalade lighthouse zorgle zorgle") for n in range(1_000, 1_150)),
    ]
    labels = [(n, int(n % 6 < 2 or n >= 1_000)) for n, _ in rows]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    chain = fit_toxicity_chain(documents(spark, rows), labels, {})
    assert predict_labels(
        spark, chain, [(1, "marmalade lighthouse"), (2, "zorgle")]
    ) == {1: [0], 2: [1]}


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (EDGE_CASE_ROWS, []), (ROWS, [(2, 0), (9001, 0)])]
)
def test_flags_nothing_without_positive_examples(spark, rows, labels):
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    untrained = fit_toxicity_chain(documents(spark, rows), labels)
    assert not any(map(any, predict_labels(spark, untrained, rows).values()))
