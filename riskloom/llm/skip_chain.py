"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain, *skip edges* with one shared potential connect matching tokens
anywhere in a text. This propagates labels from unambiguous mentions to ambiguous ones. The graph
has cycles, so both training and inference estimate marginals with loopy belief propagation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import changes
from riskloom.llm.descent import Adam

N_ITERATIONS = 10
PLAUSIBLE = 0.5

_STEPS, _RATE, _RIDGE = 800, 0.15, 0.002


class Graph(NamedTuple):
    """CRF graph over the concatenated tokens of a batch of texts.

    ``features`` has one row of feature ids per template, and ``openers`` holds the index of each
    text's first token. Skip edges connect ``marked`` tokens with the same value in ``groups``.
    """

    features: np.ndarray
    openers: np.ndarray
    marked: np.ndarray
    groups: np.ndarray

    def keeping(self, selector: np.ndarray | slice) -> Graph:
        return self._replace(marked=self.marked[selector], groups=self.groups[selector])

    def skip_edges(self) -> np.ndarray:
        """Return one column per edge. Groups form binary trees to keep edges few and paths short."""
        order = np.argsort(self.groups, kind="stable")
        tokens = self.marked[order]
        positions = np.arange(len(order))
        roots = np.maximum.accumulate(positions * changes(self.groups[order]))
        children = np.flatnonzero(positions > roots)
        return np.stack(
            [tokens[(children + roots[children] - 1) // 2], tokens[children]]
        )


class Beliefs(NamedTuple):
    """Per-token label marginals, and each edge's endpoint beliefs excluding its own messages."""

    marginals: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


class SkipChainCRF(NamedTuple):
    """CRF defined by emission, chain transition and skip-edge log potentials."""

    emissions: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Graph, np.ndarray]], n_features: int, n_labels: int
    ) -> SkipChainCRF:
        """Maximise the likelihood of labelled graphs under the Bethe approximation."""
        shapes = (n_features, n_labels), (n_labels, n_labels), (n_labels, n_labels)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        optimiser = Adam(model, _RATE, _STEPS)
        for step in range(_STEPS if batches else 0):
            gradients = model.gradients(*batches[step % len(batches)])
            optimiser.step(
                [
                    gradient + _RIDGE * weights
                    for gradient, weights in zip(gradients, model)
                ]
            )
        return model

    def tag(self, graph: Graph) -> np.ndarray:
        """Predict the most likely label for each token, where 0 means no entity.

        A group only gets skip edges if the linear chain alone rates one of its tokens a plausible
        entity. Otherwise, repeats of a word could reinforce each other's label without evidence.
        """
        marginals = self.propagate(graph.keeping(slice(0))).marginals
        is_plausible = marginals[0, graph.marked] < 1 - PLAUSIBLE
        pruned_graph = graph.keeping(np.isin(graph.groups, graph.groups[is_plausible]))
        if pruned_graph.skip_edges().size:
            marginals = self.propagate(pruned_graph).marginals
        return marginals.argmax(axis=0)

    def propagate(self, graph: Graph, n_iterations: int = N_ITERATIONS) -> Beliefs:
        """Run synchronous sum-product message passing for a fixed number of iterations."""
        scores = np.ascontiguousarray(
            sum(self.emissions.take(row, 0) for row in graph.features).T
        )
        unary = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        edges = graph.skip_edges()
        senders = edges.ravel()
        receivers = edges[::-1].ravel()
        forward_msgs = np.ones_like(unary)
        backward_msgs = np.ones_like(unary)
        skip_msgs, node_potentials = np.ones_like(unary[:, senders]), unary

        def compute_skip_beliefs(forward: np.ndarray) -> np.ndarray:
            reverse_msgs = np.roll(skip_msgs, edges.shape[1], axis=1)
            return _normalise_columns(
                forward.take(senders, 1) * backward_msgs.take(senders, 1) / reverse_msgs
            )

        for _ in range(n_iterations):
            forward, backward = (
                node_potentials * forward_msgs,
                node_potentials * backward_msgs,
            )
            skip_msgs = _normalise_columns(skip @ compute_skip_beliefs(forward))
            forward_msgs[:, 1:] = _normalise_columns(chain.T @ forward)[:, :-1]
            backward_msgs[:, :-1] = _normalise_columns(chain @ backward)[:, 1:]
            forward_msgs[:, graph.openers] = backward_msgs[:, graph.openers - 1] = 1
            node_potentials = unary.copy()
            for label_potentials, messages in zip(node_potentials, skip_msgs):
                np.multiply.at(label_potentials, receivers, messages)

        forward, backward = _normalise_columns(
            node_potentials * forward_msgs
        ), _normalise_columns(node_potentials * backward_msgs)
        return Beliefs(
            _normalise_columns(forward * backward_msgs),
            (forward[:, :-1], backward[:, 1:]),
            tuple(np.split(compute_skip_beliefs(forward), 2, axis=1)),
        )

    def gradients(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed counts."""
        beliefs = self.propagate(graph)
        one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        features = graph.features.ravel()
        grad_emissions = [
            np.bincount(
                features, np.tile(errors, len(graph.features)), len(self.emissions)
            )
            for errors in beliefs.marginals - one_hot
        ]
        is_same_text = ~np.isin(np.arange(1, len(labels)), graph.openers)
        expected = _pair_counts(
            self.chain, *(end[:, is_same_text] for end in beliefs.chain_ends)
        )
        grad_chain = (
            expected
            - one_hot[:, :-1][:, is_same_text] @ one_hot[:, 1:][:, is_same_text].T
        )
        parents, children = graph.skip_edges()
        observed = one_hot[:, parents] @ one_hot[:, children].T
        grad_skip = _pair_counts(self.skip, *beliefs.skip_ends) - observed
        return [np.transpose(grad_emissions), grad_chain, grad_skip + grad_skip.T]


def _normalise_columns(probs: np.ndarray) -> np.ndarray:
    """Normalise columns in place to sum to 1, with a floor to prevent underflow in later products."""
    probs /= probs.sum(axis=0)
    return np.maximum(probs, 1e-6, out=probs)


def _pair_counts(
    log_potential: np.ndarray, src_beliefs: np.ndarray, dst_beliefs: np.ndarray
) -> np.ndarray:
    factor = np.exp(log_potential)
    return factor * (
        src_beliefs / (src_beliefs * (factor @ dst_beliefs)).sum(axis=0) @ dst_beliefs.T
    )
