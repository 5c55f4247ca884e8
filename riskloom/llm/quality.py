"""Quality classifier using random-indexing word vectors (Kanerva et al., 2000) and a small MLP.

Each word has a fixed, sparse, random *index vector*. Its embedding is the sum of its neighbours'
index vectors across the corpus, which requires one scan and no training. Words are hashed into a
fixed number of slots, once by spelling and once by shape, so rare and out-of-vocabulary words also
get a vector and the embedding table's size is independent of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    from_blobs,
    scaled,
    splitmix64_mix,
    to_blobs,
)
from riskloom.llm.corpus import labelled_sample, select_texts
from riskloom.llm.descent import Adam, sigmoid
from riskloom.llm.words import OTHER, Words, iter_text_slices, map_texts, split_words
from riskloom.models.scans import sum_over_batches
from riskloom.operators.layout import spread
from riskloom.schemas import SEED

MAX_TRAINING_ROWS = 40_000
SPELLING_SLOTS, SHAPE_SLOTS = 2**13, 2**10
DIMENSIONS = 48
HIDDEN_UNITS = 32

_SLOTS = SPELLING_SLOTS + SHAPE_SLOTS
_INDEX_SIGNS = (1, -1, 1, -1)
_N_FEATURES = 2 * DIMENSIONS + 4
_STEPS = 3_000
_BATCH_ROWS = 128
_WEIGHT_DECAY = 0.003
_CALIBRATION_MODULUS = 5


def _word_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash words to slots by spelling and shape (character classes, final punctuation, length)."""
    first_class, rest_classes = words.classes()
    last_byte = words.data[words.ends - 1]
    is_symbol = (
        ((first_class | rest_classes) & OTHER > 0)
        & (last_byte < 128)
        & ((last_byte | 32) - np.uint8(97) >= 26)
    )
    length_buckets = np.minimum((words.ends - words.starts) // 3, 7)
    shapes = (
        ((first_class * 16 + rest_classes) * 8 + length_buckets) * 128
        + last_byte * is_symbol
    ).astype(np.uint64)
    shape_slots = SPELLING_SLOTS + scaled(splitmix64_mix(shapes), SHAPE_SLOTS)
    return scaled(words.hashes(), SPELLING_SLOTS), shape_slots


def _context_sums(batch: pa.RecordBatch) -> np.ndarray:
    """Sum the index vectors of the left and right neighbouring words for each slot."""
    nonzero_dims = np.random.default_rng(SEED).integers(
        DIMENSIONS, size=(len(_INDEX_SIGNS), _SLOTS)
    )
    sums = np.zeros(_SLOTS * DIMENSIONS, np.int64)
    for rows in iter_text_slices(batch["text"]):
        words = split_words(batch["text"][rows])
        bigram_starts = words.window_starts(2)
        for slots in _word_slots(words):
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for dimensions, sign in zip(nonzero_dims, _INDEX_SIGNS):
                    np.add.at(sums, row_offsets + dimensions[neighbours], sign)
    return sums


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one mean-centred, L2-normalised vector per slot."""

    table: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> WordVectors:
        """Build vectors from the full corpus. Integer sums make them independent of partitioning."""
        texts_df = spread(select_texts(docs), "doc_id").select("text")
        sums = sum_over_batches(
            texts_df, texts_df.rdd.getNumPartitions(), _context_sums
        )
        table = _normalise_rows(
            (np.zeros(_SLOTS * DIMENSIONS) + sums).reshape(_SLOTS, DIMENSIONS)
        )
        centred = [
            part - part.mean(axis=0) for part in np.split(table, [SPELLING_SLOTS])
        ]
        return cls(_normalise_rows(np.vstack(centred)).astype(np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean spelling and shape vectors and four length/repetition features."""
        words = split_words(texts)
        spelling_slots, shape_slots = _word_slots(words)
        repeats_previous = ~changes(spelling_slots)
        features = np.zeros((len(texts), _N_FEATURES), np.float32)
        for row, (start, stop) in zip(features, pairwise(words.bounds.tolist())):
            if n_words := stop - start:
                shape_mean, _ = self._mean(shape_slots[start:stop])
                spelling_mean, n_distinct = self._mean(spelling_slots[start:stop])
                n_repeats = np.count_nonzero(repeats_previous[start + 1 : stop])
                stats = (
                    np.log1p(n_words),
                    spelling_mean @ spelling_mean,
                    n_distinct,
                    n_repeats,
                )
                row[:] = np.concatenate([spelling_mean, shape_mean, stats])
                row[-2:] /= n_words
        return features

    def _mean(self, slots: np.ndarray) -> tuple[np.ndarray, int]:
        unique_slots, counts = np.unique(slots.astype(np.int32), return_counts=True)
        return (counts / len(slots)).astype(np.float32) @ self.table.take(
            unique_slots, axis=0
        ), len(unique_slots)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass
class Network:
    """Two-layer MLP with ReLU activations. Logits are divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Network:
        """Fit the weights on 80% of the rows and calibrate the temperature on the rest."""
        rng = np.random.default_rng(SEED)
        n_features = features.shape[1]
        w1 = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        weights = [w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)]
        if len(labels) == 0:
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
        holdout_idx, train_idx = np.split(
            rng.permutation(len(labels)), [len(labels) // _CALIBRATION_MODULUS]
        )
        optimiser = Adam(weights, 0.01, _STEPS)
        for batch_idx in rng.choice(train_idx, (_STEPS, _BATCH_ROWS)):
            optimiser.step(network._gradients(features[batch_idx], labels[batch_idx]))
        network.temperature = fit_temperature(
            network._layers(features[holdout_idx])[-1], labels[holdout_idx]
        )
        return network

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        w1, _, w2, _ = self.weights
        inputs, hidden, logits = self._layers(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * w1,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden + _WEIGHT_DECAY * w2,
            grad_logits.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 for empty input.

    Labels are Laplace-smoothed so a perfectly classified sample does not drive the temperature to 0.
    """
    if len(labels) == 0:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the full text alone. Null is treated as empty."""
        return map_texts(
            lambda texts: pa.array(self.network.chances(self.vectors.pool(texts))),
            "double",
            text,
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Build word vectors from all ``docs`` and train the MLP on at most ``max_training_rows``.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 or 1). Null labels and unknown ids are
    ignored, and duplicate ids count once. If there are no labels, every score is 0.5.
    """
    vectors = WordVectors.of(docs)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_blobs(
            vectors.pool(texts).ravel(),
            sizes_to_offsets(np.full(len(texts), _N_FEATURES)),
        )

    sample_df = labelled_sample(
        docs, labels.select("doc_id", "quality"), max_training_rows
    )
    features_df = sample_df.groupBy("doc_id", "quality").agg(
        F.min(map_texts(extract_features, "binary")).alias("pooled")
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        from_blobs(table["pooled"], np.float32)[0]
        .reshape(-1, _N_FEATURES)
        .astype(float)
    )
    return QualityModel(
        vectors, Network.fit(features, table["quality"].to_numpy().astype(float))
    )
