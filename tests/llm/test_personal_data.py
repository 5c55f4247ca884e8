"""All names, addresses and numbers in these tests are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.identifiers import find_identifiers
from riskloom.llm.personal_data import SPANS_SCHEMA, Tagger, fit_tagger, mask_spans
from riskloom.llm.skip_chain import SkipChainCRF, Graph
from riskloom.operators.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PII_FRAGMENTS = [
    *"a_@.+ -()é07",
    "256",
    "1.",
    "4111",
    "4111 1111 1111 1111",
    "b.c",
    "+1 (555)",
]


def find_pii_with_reference_regexes(text):
    def extract_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        doubled = "".join(str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    for pii_type, (pattern, is_valid) in rules.items():
        yield from (
            (pii_type, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )


@settings(database=None, deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == list(find_pii_with_reference_regexes(text))


def test_find_identifiers_handles_adjacent_invalid_and_very_long_candidates():
    assert find_identifiers("a@b.c_d@e.f@g.h") == [("email", 0, 5), ("email", 5, 11)]
    assert find_identifiers("😀 1.2.3.0255.5 999.1.2.3.4") == [("ip", 2, 12)]
    assert find_identifiers("7" * 300_000 + ".1.1.1 " + "a" * 300_000 + " @b.c") == []


def build_small_model():
    """Build a CRF over texts of four and two tokens, with a skip edge forming a cycle in the first."""
    rng = np.random.default_rng(5)
    emissions, chain, skip = (
        rng.normal(0, 0.5, (n, 3)).astype(np.float32) for n in (6, 3, 3)
    )
    graph = Graph(
        np.arange(6)[None], np.array([0, 4]), np.array([0, 3]), np.array([7, 7])
    )
    return SkipChainCRF(emissions, chain, skip + skip.T), graph


def enumerate_labellings(crf):
    """Return every label assignment of the small model and its exact probability."""
    labels = np.array(list(product(range(3), repeat=6)))
    scores = crf.emissions[np.arange(6), labels].sum(axis=1)
    scores += crf.skip[labels[:, 0], labels[:, 3]]
    scores += sum(crf.chain[labels[:, i], labels[:, i + 1]] for i in (0, 1, 2, 4))
    return labels, np.exp(scores) / np.exp(scores).sum()


def test_belief_propagation_approximates_exact_marginals_and_gradients():
    crf, graph = build_small_model()
    labels, probabilities = enumerate_labellings(crf)
    exact = np.array([probabilities @ (labels == label) for label in range(3)])
    assert crf.propagate(graph).marginals == pytest.approx(exact, abs=0.01)
    assert crf.propagate(graph.keeping(slice(0))).marginals != pytest.approx(
        exact, abs=0.03
    )

    def compute_edge_gradient(src, dst):
        expected = np.bincount(
            3 * labels[:, src] + labels[:, dst], probabilities
        ).reshape(3, 3)
        expected[true_labels[src], true_labels[dst]] -= 1
        return expected

    true_labels = np.array([1, 0, 2, 1, 0, 0])
    _, chain_grad, skip_grad = crf.gradients(graph, true_labels)
    assert chain_grad == pytest.approx(
        sum(compute_edge_gradient(i, i + 1) for i in (0, 1, 2, 4)), abs=0.02
    )
    assert skip_grad == pytest.approx(
        compute_edge_gradient(0, 3) + compute_edge_gradient(3, 0), abs=0.02
    )


def generate_entity_text(seed, is_person):
    """Generate four distant mentions of a random word. For a person, only the second has a title."""
    word = "".join(random.Random(seed).choices("kqtvwxz", k=6)).capitalize()
    text, spans = "Née", []
    for i, mention in enumerate([word, word, word.upper(), f"{word.lower()}42"]):
        text += f" {generate_text(f'{seed} {i}', 15)} {'Dr. ' * (is_person and i == 1)}"
        spans.append(("name", len(text), len(text) + len(mention)))
        text += mention
    return f"{text} la", spans * is_person


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *(generate_entity_text(n, n % 2) for n in range(400)),
        (None, None),
        ("...", None),
    ]
    return fit_tagger(
        create_local_df(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    )


def test_skip_edges_propagate_labels_to_distant_mentions_of_unseen_names(tagger):
    texts, spans = zip(*(generate_entity_text(n, n % 2) for n in range(1_000, 1_100)))
    expected = {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
    assert set(tagger.entities(pa.array(texts))) == expected
    chain_only = Tagger(
        tagger.kinds, tagger.cues, tagger.field._replace(skip=0 * tagger.field.skip)
    )
    assert set(chain_only.entities(pa.array(texts))) != expected


def test_masks_pii_and_leaves_clean_texts_unchanged(spark, as_if_large, tagger):
    filler = generate_text(0, 40_000)
    contact = "Qxzwvk@example.org la +1 (555) 010-0199"
    pii_text = f"{filler} Dr. Qxzwvk {filler[:99]} Qxzwvk la {contact} la"
    rows = [
        (1, pii_text),
        *((n, generate_text(n, 200)) for n in range(2, 50)),
        (50, "..."),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        documents(spark, rows)
        .select("text", mask_spans("text", tagger.spans()))
        .collect()
    )
    assert len(actual) == len(rows)
    assert [masked for original, masked in actual if masked != original] == [
        f"{filler} Dr. <name> {filler[:99]} <name> la <email> la <phone> la"
    ]


@pytest.mark.parametrize("texts", [[""], ["", "…", " "], ["7"], ["A"]])
def test_near_empty_batch_has_no_entities(tagger, texts):
    assert list(tagger.entities(pa.array(texts))) == []


def test_untrained_tagger_finds_only_rule_based_identifiers(spark):
    untrained = fit_tagger(
        create_local_df(spark, [], f"text string, spans {SPANS_SCHEMA}")
    )
    docs_df = documents(spark, [(1, "Dr. Qxzwvk at 10.0.0.1")])
    assert docs_df.select(untrained.spans()).collect() == [([("ip", 14, 22)],)]
    assert docs_df.limit(0).select(untrained.spans()).isEmpty()
