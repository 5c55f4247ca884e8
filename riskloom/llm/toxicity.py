"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a linear model. Its features are the text's *cues* (words and word stems
associated with toxic texts) and the probabilities of the preceding categories. Each model is
trained on out-of-fold probabilities, so it learns how reliable its predecessors are on unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, struct

from riskloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    from_blobs,
    span_hashes,
    to_blobs,
)
from riskloom.llm.corpus import labelled_sample
from riskloom.llm.descent import Adam, sigmoid
from riskloom.llm.shingles import Similarity
from riskloom.llm.words import iter_text_slices, map_texts, split_terms
from riskloom.session import materialise_as_table

MAX_TRAINING_ROWS = 20_000
MAX_CUES = 2_048
N_FOLDS = 4
TOXIC = "toxic"

# Keywords used to categorise texts labelled as toxic when category labels are missing.
CATEGORY_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("failure", "loser", "pathetic", "useless", "worthless"),
    "dehumanising": ("disgusting", "filth", "garbage", "scum", "trash", "vermin"),
}

_STEM_BYTES = (4, 5, 6, 7)
_MIN_LIFT = 3
_STEPS, _SPARSITY, _RIDGE = 150, 0.1, 0.01
_HIT_DTYPE = np.dtype([("cue", "<i4"), ("strength", "<f4")])


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the text index of each, and the word count per text."""
    words = split_terms(pc.utf8_lower(texts))
    stem_indices = [
        np.flatnonzero(words.ends - words.starts > size) for size in _STEM_BYTES
    ]
    word_indices = np.concatenate([np.arange(len(words)), *stem_indices])
    stem_ends = [
        words.starts[indices] + size for indices, size in zip(stem_indices, _STEM_BYTES)
    ]
    hashes = span_hashes(
        words.data, words.starts[word_indices], np.concatenate([words.ends, *stem_ends])
    )
    return hashes.view(np.int64), words.text_numbers()[word_indices], words.counts


class CueMatrix(NamedTuple):
    """A sparse text-by-cue feature matrix in COO format, sorted by text index."""

    texts: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, cues: np.ndarray) -> CueMatrix:
        """Build the matrix from log-scaled, length-normalised cue counts.

        Matches weigh more in short texts, and a floor keeps them from vanishing in long ones.
        """
        keys, text_indices, n_words = _hash_words_and_stems(texts)
        cue_indices = pc.index_in(keys, pa.array(cues)).fill_null(-1).to_numpy()
        coords, counts = np.unique(
            (text_indices << 32 | cue_indices)[cue_indices >= 0], return_counts=True
        )
        strengths = np.log1p(counts * (0.1 + 200 / (n_words[coords >> 32] + 100)))
        return cls(coords >> 32, coords & 0xFFFFFFFF, strengths)


class CategoryClassifier(NamedTuple):
    """A logistic model for one category. Cue weights are non-negative, so cues can't cancel out."""

    cue_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: CueMatrix,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> CategoryClassifier:
        base_rate = (labels[train_mask].sum() + 0.1) / (train_mask.sum() + 1)
        bias = np.log([base_rate / (1 - base_rate)])
        model = cls(np.zeros(MAX_CUES), np.zeros(len(prev_probs)), bias)
        optimiser = Adam(model, 0.3, _STEPS)
        for _ in range(_STEPS):
            errors = (model.chances(features, prev_probs) - labels) * train_mask
            cue_gradient = np.bincount(
                features.cues, features.strengths * errors[features.texts], MAX_CUES
            )
            cue_gradient = cue_gradient + _SPARSITY + _RIDGE * model.cue_weights
            optimiser.step(
                [
                    cue_gradient,
                    prev_probs @ errors + model.earlier_weights,
                    errors.sum(keepdims=True),
                ]
            )
            np.maximum(model.cue_weights, 0, out=model.cue_weights)
        return model

    def chances(self, features: CueMatrix, prev_probs: np.ndarray) -> np.ndarray:
        weighted = features.strengths * self.cue_weights[features.cues]
        cue_logits = np.bincount(features.texts, weighted, prev_probs.shape[1])
        return sigmoid(cue_logits + self.earlier_weights @ prev_probs + self.bias)


def fit_category_classifiers(
    features: CueMatrix, labels: np.ndarray, n_folds: int = N_FOLDS
) -> list[CategoryClassifier]:
    """Fit one model per row of ``labels``, using its predecessors' out-of-fold probabilities."""
    folds = np.arange(labels.shape[1]) % n_folds
    models, oof_probs = [], np.zeros(labels.shape)
    for index, targets in enumerate(labels):
        prev_probs = oof_probs[:index]
        models.append(CategoryClassifier.fit(features, prev_probs, targets, folds >= 0))
        for fold in range(n_folds if index < len(labels) - 1 else 0):
            probs = CategoryClassifier.fit(
                features, prev_probs, targets, folds != fold
            ).chances(features, prev_probs)
            oof_probs[index, folds == fold] = probs[folds == fold]
    return models


@dataclass(frozen=True)
class ToxicityChain:
    cues: np.ndarray
    links: dict[str, CategoryClassifier]

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text and return a struct of category probabilities, ``toxic`` last.

        Texts without cues, including null and empty ones, get the models' baseline probabilities.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            features = CueMatrix.find(texts, self.cues)
            probs = np.zeros((len(self.links), len(texts)))
            for index, model in enumerate(self.links.values()):
                probs[index] = model.chances(features, probs[:index])
            return pa.StructArray.from_arrays(list(probs), list(self.links))

        fields = ", ".join(f"`{name}`: double" for name in self.links)
        return map_texts(predict_batch, f"struct<{fields}>", text)


def fit_toxicity_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityChain:
    """Fit a chain of the given categories, then ``toxic``, on at most ``max_training_rows`` rows.

    ``labels_df`` has ``doc_id`` and 0/1 columns for ``toxic`` and, optionally, each category. A
    category without a column is assigned to the toxic texts that match one of its keywords. Null
    labels and unknown ids are ignored. Duplicate ids, exact duplicates and most near-duplicates
    are dropped so that their benign words aren't selected as cues. Without toxic examples, the
    chain classifies nothing as toxic.
    """
    categories = [*category_words, TOXIC]
    labelled_categories = [name for name in categories if name in labels_df.columns]
    sample_df = _deduplicate_sample(
        labelled_sample(
            docs_df, labels_df.select("doc_id", *labelled_categories), max_training_rows
        )
    )
    for name in category_words.keys() - labelled_categories:
        pattern = rf"(?iU)\b({'|'.join(map(re.escape, category_words[name]))})"
        sample_df = sample_df.withColumn(
            name, (col(TOXIC) == 1) & col("text").rlike(pattern)
        )
    cues = _select_discriminative_keys(sample_df)

    def encode_features(texts: pa.Array) -> pa.Array:
        matrix = CueMatrix.find(texts, cues)
        records = np.rec.fromarrays([matrix.cues, matrix.strengths], _HIT_DTYPE)
        return to_blobs(
            records, sizes_to_offsets(np.bincount(matrix.texts, minlength=len(texts)))
        )

    label_cols = (col(name).cast("double") for name in categories)
    train_df = sample_df.select(
        "doc_id", map_texts(encode_features, "binary").alias("hits"), *label_cols
    )
    table = train_df.toArrow().sort_by("doc_id")
    records, offsets = from_blobs(table["hits"], _HIT_DTYPE)
    text_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    features = CueMatrix(
        text_indices, records["cue"].astype(np.intp), records["strength"].astype(float)
    )
    models = fit_category_classifiers(
        features, np.array([table[name].to_numpy() for name in categories])
    )
    return ToxicityChain(cues, dict(zip(categories, models)))


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Deduplicate by minimum shingle hash, which most near-duplicates share, then by ``doc_id``."""

    def get_min_shingle_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes[:1].tobytes() for hashes in Similarity().hashed_sets(texts)],
            pa.binary(),
        )

    for key in (map_texts(get_min_shingle_hashes, "binary"), col("doc_id")):
        keyed_df = sample_df.select(key.alias("key"), struct("*").alias("row"))
        sample_df = (
            keyed_df.groupBy("key").agg(F.min("row").alias("row")).select("row.*")
        )
    return materialise_as_table(sample_df)


def _select_discriminative_keys(sample_df: DataFrame) -> np.ndarray:
    """Select the word and stem hashes most overrepresented in toxic texts, by likelihood ratio."""

    def count_docs_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], 2**21)
        ):
            keys, text_indices, _ = _hash_words_and_stems(chunk["text"])
            encoded_keys = pa.array(keys).dictionary_encode()
            coords = np.sort(text_indices << 32 | encoded_keys.indices.to_numpy())
            text_indices, key_indices = np.divmod(coords[changes(coords)], 2**32)
            toxic_counts = np.bincount(
                key_indices, chunk[TOXIC].to_numpy()[text_indices]
            ).astype(np.int64)
            clean_counts = np.bincount(key_indices) - toxic_counts
            yield pa.record_batch(
                {
                    "key": encoded_keys.dictionary,
                    "bad": toxic_counts,
                    "clean": clean_counts,
                }
            )

    n_toxic, n_clean = sample_df.agg(
        *(count_if(col(TOXIC) == label) for label in (1, 0))
    ).first()
    texts_df = sample_df.select("text", col(TOXIC).cast("double"))
    counts_df = texts_df.mapInArrow(
        count_docs_per_key, "key bigint, bad bigint, clean bigint"
    )
    counts_df = counts_df.groupBy("key").agg(
        F.sum("bad").alias("bad"), F.sum("clean").alias("clean")
    )
    lift = col("bad") / (n_toxic + 1) / ((col("clean") + 1) / (n_clean + 1))
    candidates_df = counts_df.filter((col("bad") > 1) & (lift >= _MIN_LIFT))
    top_rows = candidates_df.orderBy(desc(col("bad") * log(lift)), "key").take(MAX_CUES)
    return np.array([row.key for row in top_rows], np.int64)
