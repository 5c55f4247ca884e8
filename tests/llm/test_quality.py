import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.descent import sigmoid
from riskloom.llm.quality import (
    DIMENSIONS,
    Network,
    WordVectors,
    fit_temperature,
    fit_quality_model,
)
from riskloom.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id):
    """Generate document text, deliberately corrupting every third document."""
    text = generate_text(doc_id, 30 + doc_id % 90)
    corrupted = [
        text.replace(" ", "$$ "),
        text.upper(),
        " ".join(sorted(text.split()[:4] * 20)),
    ]
    return text if doc_id % 3 else corrupted[doc_id // 3 % 3]


def test_words_with_same_context_have_similar_embeddings(spark):
    templates = {"cat": "my {} sleeps", "dog": "my {} sleeps", "tax": "pay {} today"}
    rows = [
        (n, template.format(word))
        for n, (word, template) in enumerate(templates.items())
    ]
    vectors = WordVectors.of(documents(spark, rows))
    cat, dog, tax = vectors.pool(pa.array(list(templates)))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ tax) < 0.5


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    probabilities = Network.fit(points[:2_000], labels[:2_000]).chances(points[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(log_odds)
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.08)


def test_classifies_held_out_documents_regardless_of_partitioning(spark, as_if_large):
    rows = [
        *((n, make_document_text(n)) for n in range(600)),
        (601, generate_text(0, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(400)),
        (1, 1),
        (2, None),
        (None, 0),
        (-5, 0),
    ]

    def fit_and_score(n_partitions):
        docs_df = documents(spark, rows, n_partitions)
        model = fit_quality_model(
            docs_df,
            create_local_df(spark, labels, LABELS_SCHEMA),
            max_training_rows=300,
        )
        return sort_rows(docs_df.select("doc_id", model.score()).collect())

    scored = fit_and_score(2)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    held_out_correct = [
        (score > 0.5) == (n % 3 > 0) for n, score in scored if n in range(400, 602)
    ]
    assert np.mean(held_out_correct) > 0.97
    assert [score for _, score in fit_and_score(20)] == pytest.approx(
        [score for _, score in scored]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert docs_df.select(model.score()).collect() == [(0.5,)] * len(rows)
