"""Fitted binary classifiers that add a class 1 probability to a DataFrame with ``features``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from riskloom.functions.arrays import map_column_batches, to_matrix
from riskloom.functions.numbers import logistic
from riskloom.models.turns import SplitMasks, build_route
from riskloom.operators.calibration import Isotonic, Sigmoid

VECTOR_COLUMN = "_vector"


class Classifier(Protocol):
    @property
    def n_features(self) -> int: ...

    @property
    def importances(self) -> list[float]:
        """Normalised impurity-based feature importances; empty for models without trees."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame: ...


@dataclass(frozen=True)
class Logistic:
    coefficients: list[float]
    intercept: float

    @property
    def n_features(self) -> int:
        return len(self.coefficients)

    @property
    def importances(self) -> list[float]:
        return []

    def log_odds(self) -> Column:
        terms = (
            f"double('{w}') * features[{i}]" for i, w in enumerate(self.coefficients)
        )
        return expr(" + ".join([f"double('{self.intercept}')", *terms]))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, logistic(self.log_odds()))


@dataclass(frozen=True)
class Forest:
    model: RandomForestClassificationModel

    @property
    def n_features(self) -> int:
        return self.model.numFeatures

    @property
    def importances(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        probability_col = self.model.getProbabilityCol()
        scored_df = self.model.transform(
            df.withColumn(VECTOR_COLUMN, array_to_vector("features"))
        )
        # A forest trained only on class 0 outputs no probability for class 1.
        positive_prob = coalesce(get(vector_to_array(probability_col), 1), lit(0.0))
        return scored_df.withColumn(output_col, positive_prob).drop(
            VECTOR_COLUMN, probability_col
        )


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees whose leaf values sum to the log-odds.

    The split and leaf lists have one entry per tree. Node ``i`` routes a row to node ``2i + 1`` if
    its feature value is at most the threshold, otherwise to ``2i + 2``. Leaves are indexed after
    the last internal node. A leaf's cover is the sum of Hessians over its training rows.
    """

    base_log_odds: float
    split_features: list[list[int]]
    thresholds: list[list[float]]
    leaf_values: list[list[float]]
    leaf_covers: list[list[float]]
    importances: list[float]

    @property
    def n_features(self) -> int:
        return len(self.importances)

    def batch_output(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that tasks call to compute log-odds for a batch of features."""
        n_features = self.n_features
        base_log_odds = self.base_log_odds
        tree_arrays = list(
            map(np.array, (self.split_features, self.thresholds, self.leaf_values))
        )

        def predict_log_odds(features: pa.Array) -> np.ndarray:
            masks = SplitMasks(to_matrix(features, n_features).T)
            total = np.full(len(features), base_log_odds)
            for split_features, thresholds, leaf_values in zip(*tree_arrays):
                total += leaf_values.take(
                    masks.frontier(build_route(split_features, thresholds))
                )
            return total

        return predict_log_odds

    def log_odds(self) -> Column:
        return map_column_batches(self.batch_output(), "features")

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, logistic(self.log_odds()))


@dataclass(frozen=True)
class SoftVote:
    """A soft-voting ensemble that predicts the weighted mean of its members' probabilities."""

    members: list[Classifier]
    weights: list[float]

    @classmethod
    def equal(cls, members: list[Classifier]) -> SoftVote:
        return cls(members, [1.0] * len(members))

    @property
    def n_features(self) -> int:
        return self.members[0].n_features

    @property
    def importances(self) -> list[float]:
        importances = [member.importances for member in self.members]
        return (
            np.average(importances, axis=0, weights=self.weights).tolist()
            if all(importances)
            else []
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        vote_cols = [f"{output_col}_vote{i}" for i in range(len(self.members))]
        for member, vote_col in zip(self.members, vote_cols):
            df = member.score(df, vote_col)
        return df.withColumn(output_col, self.mean_of(vote_cols)).drop(*vote_cols)

    def mean_of(self, vote_cols: list[str]) -> Column:
        """Return the weighted mean of the members' probability columns."""
        weighted_sum = " + ".join(
            f"double('{w}') * `{vote_col}`"
            for w, vote_col in zip(self.weights, vote_cols)
        )
        return expr(weighted_sum) / sum(self.weights)


@dataclass(frozen=True)
class Calibrated:
    member: Classifier
    calibrator: Sigmoid | Isotonic

    @property
    def n_features(self) -> int:
        return self.member.n_features

    @property
    def importances(self) -> list[float]:
        return self.member.importances

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.member.score(df, output_col)
        return scored_df.withColumn(output_col, self.calibrator.apply(col(output_col)))
