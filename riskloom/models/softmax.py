"""Softmax regression on resized images, fitting all cross-validation folds together.

MLlib's estimator caches its input as doubles, which takes 24 KB per 32x32 image for each fit. Here
the images stay packed. Tasks resize them in batches, and each scan sums the gradients of all folds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.functions.arrays import from_matrix
from riskloom.functions.bitmaps import unpack_normalised_pixels
from riskloom.models.quasi_newton import descend
from riskloom.models.scans import sum_over_batches
from riskloom.operators.small import collect_bounded, create_local_df
from riskloom.session import checkpoint_df

TOLERANCE = 1e-4
MIN_IMAGES_PER_TASK = 500
MAX_IMAGES_PER_TASK = 200_000

_IMAGE_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12
_COEFFICIENT_SCHEMA = "class_index int, intercept double, coefficients array<double>"


class Softmax(NamedTuple):
    """Softmax model parameters, with one ``coefficients`` row and one intercept per class."""

    coefficients: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> Softmax:
        _, intercepts, coefficients = zip(*sorted(collect_bounded(df)))
        return cls(np.array(coefficients), np.array(intercepts))

    def as_table(self, spark: SparkSession) -> DataFrame:
        classes = zip(self.intercepts.tolist(), self.coefficients.tolist())
        return create_local_df(
            spark,
            ((index, *params) for index, params in enumerate(classes)),
            _COEFFICIENT_SCHEMA,
        )

    def probabilities(self, side: int) -> Column:
        """Return a column of class probabilities predicted from the packed ``pixels`` column."""

        @arrow_udf("array<double>")
        def predict_proba(images: pa.Array) -> pa.Array:
            logits = [
                x @ self.coefficients.T for _, x in _iter_resized_batches(images, side)
            ]
            return from_matrix(
                np.exp(_log_softmax(np.vstack(logits) + self.intercepts))
            )

        return predict_proba("pixels")


def _iter_resized_batches(
    images: pa.Array, side: int
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(images), _IMAGE_BATCH_SIZE):
        batch_slice = slice(start, start + _IMAGE_BATCH_SIZE)
        yield batch_slice, unpack_normalised_pixels(
            images[batch_slice].to_pylist(), side
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class _TrainingImages:
    """Training images checkpointed for repeated scans, grouped by size within each partition."""

    def __init__(self, train_df: DataFrame, n_images: int, side: int):
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        n_waves = n_images // (cores * MAX_IMAGES_PER_TASK) + 1
        self._n_partitions = min(cores * n_waves, n_images // MIN_IMAGES_PER_TASK + 1)
        partitioned_df = train_df.repartition(self._n_partitions, "file_path")
        columns = ("pixels", "true_class", "fold")
        self._rows = checkpoint_df(
            partitioned_df.select(*columns).sortWithinPartitions(*columns)
        )
        self._side = side

    def total(
        self, stats_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the flat arrays returned by ``stats_fn(features, labels, folds)`` in a single scan."""
        side = self._side

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            labels = batch["true_class"].to_numpy()
            folds = batch["fold"].to_numpy()
            total = 0
            for batch_slice, x in _iter_resized_batches(batch["pixels"], side):
                total += stats_fn(x, labels[batch_slice], folds[batch_slice])
            return total

        return sum_over_batches(self._rows, self._n_partitions, sum_batch)

    def moments(self, held_out_folds: Sequence[int]) -> np.ndarray:
        """Return feature sums and sums of squares, excluding each held-out fold in turn."""

        def compute_moments(
            x: np.ndarray, _: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            is_train = np.not_equal.outer(held_out_folds, folds).astype(float)
            return np.ravel([is_train @ x, is_train @ np.square(x)])

        return self.total(compute_moments).reshape(2, len(held_out_folds), -1)

    def errors(self, models: Mapping[int, Softmax]) -> list[tuple[float, Softmax]]:
        """Return each model's total loss and gradient, excluding its held-out fold."""
        held_out_folds = list(models)
        split_indices = np.cumsum([len(model.intercepts) for model in models.values()])[
            :-1
        ]
        coefficients, intercepts = map(np.concatenate, zip(*models.values()))

        def compute_loss_and_gradient(
            x: np.ndarray, labels: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            errors = x @ coefficients.T + intercepts
            losses = []
            for fold, model_errors in zip(
                held_out_folds, np.split(errors, split_indices, axis=1)
            ):
                is_train = folds != fold
                log_probs = _log_softmax(model_errors)
                label_indices = np.flatnonzero(is_train), labels[is_train]
                losses.append(-log_probs[label_indices].sum())
                model_errors[:] = np.exp(log_probs) * is_train[:, None]
                model_errors[label_indices] -= 1
            return np.concatenate([losses, errors.sum(axis=0), (errors.T @ x).ravel()])

        losses, intercept_grads, flat_coef_grads = np.split(
            self.total(compute_loss_and_gradient),
            np.cumsum([len(models), len(intercepts)]),
        )
        coef_grads = np.split(
            flat_coef_grads.reshape(coefficients.shape), split_indices
        )
        return list(
            zip(
                losses,
                map(Softmax, coef_grads, np.split(intercept_grads, split_indices)),
            )
        )


class _FoldOptimiser:
    """Optimises one fold's weights on standardised features. The last column holds the intercepts."""

    def __init__(
        self,
        counts: np.ndarray,
        sums: np.ndarray,
        sums_of_squares: np.ndarray,
        penalty: float,
    ):
        self._n, self._penalty = counts.sum(), penalty
        self._means = sums / self._n
        squared_deviations = sums_of_squares - sums * self._means
        squared_deviations[
            squared_deviations <= _ROUNDING_TOLERANCE * sums_of_squares
        ] = np.inf
        self._scales = np.sqrt((self._n - 1) / squared_deviations)
        initial_weights = np.zeros((len(counts), len(sums) + 1))
        initial_weights[:, -1] = np.log1p(counts) - np.log1p(counts).mean()
        self._descent = descend(initial_weights, TOLERANCE)
        self._weights = next(self._descent)
        self.is_settled = np.count_nonzero(counts) == 1
        if self.is_settled:
            self._weights[:, -1] = np.where(counts, 0, -np.inf)

    @property
    def model(self) -> Softmax:
        coefficients = self._weights[:, :-1] * self._scales
        return Softmax(coefficients, self._weights[:, -1] - coefficients @ self._means)

    def update(self, loss: float, gradient: Softmax) -> None:
        coefficients = self._weights[:, :-1]
        centred_grad = gradient.coefficients - np.outer(
            gradient.intercepts, self._means
        )
        coef_grad = centred_grad * self._scales / self._n + self._penalty * coefficients
        objective = (
            loss / self._n + self._penalty * np.vdot(coefficients, coefficients) / 2
        )
        try:
            self._weights = self._descent.send(
                (objective, np.column_stack([coef_grad, gradient.intercepts / self._n]))
            )
        except StopIteration as stop:
            self._weights, self.is_settled = stop.value, True


def fit_per_fold(train_df: DataFrame, side: int, penalty: float) -> dict[int, Softmax]:
    """Fit one model per fold on all other folds, with an L2 penalty on standardised features.

    ``train_df`` must have ``file_path``, ``fold``, ``true_class`` and packed ``pixels`` columns.
    Each model only covers classes up to the highest class index in its training folds.
    """
    counts = np.array(
        collect_bounded(train_df.groupBy("fold", "true_class").count())
    ).reshape(-1, 3)
    folds = np.unique(counts[:, 0]).tolist()
    if len(folds) < 2:
        raise ValueError(
            "Cross-validation needs a class with at least two readable images"
        )
    images = _TrainingImages(train_df, int(counts[:, 2].sum()), side)
    optimisers = {
        fold: _FoldOptimiser(
            np.bincount(*counts[counts[:, 0] != fold, 1:].T),
            sums,
            sums_of_squares,
            penalty,
        )
        for fold, sums, sums_of_squares in zip(folds, *images.moments(folds))
    }
    while candidates := {
        fold: optimiser.model
        for fold, optimiser in optimisers.items()
        if not optimiser.is_settled
    }:
        for fold, (loss, gradient) in zip(candidates, images.errors(candidates)):
            optimisers[fold].update(loss, gradient)
    return {fold: optimiser.model for fold, optimiser in optimisers.items()}
