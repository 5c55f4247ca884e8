"""Fit probability calibrators on ``score`` and ``positive`` columns, for all groups at once."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lead,
    pandas_udf,
    row_number,
    stddev_pop,
    struct,
)
from pyspark.sql.types import StructType

from riskloom.functions.numbers import logistic
from riskloom.operators.small import collect_bounded, create_local_df

_MAX_NEWTON_PASSES = 200
_STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Sigmoid:
    slope: float
    intercept: float

    def apply(self, score: Column) -> Column:
        return logistic(score * self.slope + self.intercept)


@dataclass(frozen=True)
class Isotonic:
    """A calibrator that interpolates linearly between knots and is constant outside their range."""

    scores: list[float]
    values: list[float]

    def apply(self, score: Column) -> Column:
        scores = np.array(self.scores)
        values = np.array(self.values)

        @pandas_udf("double")
        def interpolate(batch: pd.Series) -> pd.Series:
            return pd.Series(np.interp(batch, scores, values))

        return interpolate(score)


def _pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks of sorted scores until their positive rates are increasing (PAVA).

    Non-increasing runs are pooled in vectorised passes while each pass removes over 10% of the
    blocks. The remaining violators are pooled one at a time.
    """
    starts = np.arange(len(blocks))
    counts = blocks[["positives", "n"]].to_numpy()
    prev_n_blocks = math.inf
    while len(starts) < 0.9 * prev_n_blocks:
        run_starts = np.flatnonzero(
            np.diff(counts[:, 0] / counts[:, 1], prepend=-1) > 0
        )
        prev_n_blocks = len(starts)
        starts = starts[run_starts]
        counts = np.add.reduceat(counts, run_starts)

    pooled: list[tuple[int, int, int]] = []
    for start, (positives, n) in zip(starts.tolist(), counts.tolist()):
        while pooled and pooled[-1][1] * n >= positives * pooled[-1][2]:
            start, prev_positives, prev_n = pooled.pop()
            positives = positives + prev_positives
            n = n + prev_n
        pooled.append((start, positives, n))
    starts, positives, n = map(list, zip(*pooled))
    high = np.maximum.reduceat(blocks.high.to_numpy(), starts)
    return blocks.iloc[starts].assign(high=high, positives=positives, n=n)


def isotonic_knots(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression per group and return its knots as ``score, calibrated`` rows.

    Adjacent violators can be pooled in any order, so each range partition is pooled locally first.
    This typically reduces m rows to about m^(1/3) blocks, and only those are shuffled for the
    final per-group merge.
    """
    group_cols = list(group_cols)

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            groups = pd.concat([*pending, batch]).groupby(
                group_cols, sort=False, dropna=False
            )
            pooled = [_pool_violators(group) for _, group in groups]
            pending = pooled[-1:]
            yield from pooled[:-1]
        yield from pending

    def pool_within_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*group_cols, "low").mapInPandas(
            pool_batches, df.schema
        )

    score_counts_df = (
        scores_df.groupBy(*group_cols, col("score").alias("low"))
        .agg(expr("count_if(positive) AS positives"), count("*").alias("n"))
        .withColumn("high", col("low"))
    )
    partial_df = pool_within_partitions(
        score_counts_df.repartitionByRange(*group_cols, "low")
    )
    blocks_df = pool_within_partitions(partial_df.repartition(*group_cols))
    return blocks_df.selectExpr(
        *group_cols,
        "explode(array_distinct(array(low, high))) AS score",
        "positives / n AS calibrated",
    )


def isotonic_maps(
    knots_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, Isotonic]:
    """Collect the output of :func:`isotonic_knots` into one calibrator per group."""
    calibrators: dict[tuple, Isotonic] = {}
    for *group, score, value in sorted(
        collect_bounded(knots_df.select(*group_cols, "score", "calibrated"))
    ):
        calibrator = calibrators.setdefault(tuple(group), Isotonic([], []))
        calibrator.scores.append(score)
        calibrator.values.append(value)
    return calibrators


def isotonic_at_percents(knots_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate each group's isotonic calibrator at ``score_pct`` 0 to 100."""
    window = Window.partitionBy(*group_cols).orderBy("score")
    segments_df = knots_df.withColumns(
        {
            "is_lowest": row_number().over(window) == 1,
            "next": lead(struct("score", "calibrated")).over(window),
        }
    )
    segment_pcts = """filter(sequence(0, 100), pct -> (is_lowest OR pct / 100 >= score)
                                                AND (next IS NULL OR pct / 100 < next.score))"""
    fraction = "greatest(score_pct / 100 - score, 0) / (next.score - score)"
    interpolated = f"least(calibrated + {fraction} * (next.calibrated - calibrated), next.calibrated)"
    return segments_df.selectExpr(
        "*", f"explode({segment_pcts}) AS score_pct"
    ).selectExpr(
        *group_cols, "score_pct", f"coalesce({interpolated}, calibrated) AS calibrated"
    )


@dataclass
class _SigmoidFit:
    """Damped Newton iteration for one group, on scores standardised by ``centre`` and ``scale``."""

    positives: int
    negatives: int
    centre: float
    scale: float
    accepted: np.ndarray = field(init=False)
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    converged: bool = False

    def __post_init__(self) -> None:
        self.accepted = np.array(
            [0.0, math.log((self.positives + 1) / (self.negatives + 1))]
        )

    def trial(self) -> tuple[float, ...]:
        targets = (
            (self.positives + 1) / (self.positives + 2),
            1 / (self.negatives + 2),
        )
        return (
            *targets,
            self.centre,
            self.scale,
            *(self.accepted + self.step).tolist(),
        )

    def update(self, sums: Row) -> None:
        if sums.loss > self.loss:
            self.step /= 2
        else:
            self.accepted, self.loss = self.accepted + self.step, sums.loss
            hessian = np.array(
                [[sums.wxx, sums.wx], [sums.wx, sums.w]]
            ) + 1e-12 * np.eye(2)
            self.step = -np.linalg.solve(hessian, [sums.ex, sums.e])
        self.converged = bool(np.abs(self.step).max() < _STEP_TOLERANCE)

    def result(self) -> Sigmoid:
        slope, intercept = (self.accepted + self.step).tolist()
        return Sigmoid(slope / self.scale, intercept - slope * self.centre / self.scale)


def fit_sigmoids(scores_df: DataFrame, group_col: str) -> dict[str, Sigmoid]:
    """Fit Platt scaling (Platt, 1999) with smoothed targets for each group whose scores vary.

    Each Newton step is a single aggregation over all groups, and about six steps usually suffice.
    """
    scores_df = scores_df.select(group_col, "score", "positive").persist()
    try:
        stats_df = scores_df.groupBy(group_col).agg(
            count_if("positive"),
            count_if(~col("positive")),
            avg("score"),
            stddev_pop("score"),
            expr("min(score) < max(score) AS varies"),
        )
        fits = {
            row[0]: _SigmoidFit(*row[1:-1])
            for row in collect_bounded(stats_df)
            if row.varies
        }
        for _ in range(_MAX_NEWTON_PASSES):
            trial_params = [
                (name, *fit.trial()) for name, fit in fits.items() if not fit.converged
            ]
            if not trial_params:
                return {name: fit.result() for name, fit in fits.items()}
            for sums in collect_bounded(
                _newton_sums(scores_df, group_col, trial_params)
            ):
                fits[sums[group_col]].update(sums)
        raise RuntimeError("The sigmoid calibration didn't converge")
    finally:
        scores_df.unpersist()


def _newton_sums(
    scores_df: DataFrame, group_col: str, trial_params: Sequence[tuple]
) -> DataFrame:
    """Aggregate the loss, gradient (e) and Hessian (w) of each group at its trial parameters."""
    schema = StructType([scores_df.schema[group_col]])
    for name in ("if_positive", "if_negative", "centre", "scale", "slope", "intercept"):
        schema.add(name, "double")
    terms_df = scores_df.join(
        broadcast(create_local_df(scores_df.sparkSession, trial_params, schema)),
        group_col,
    )
    terms_df = terms_df.selectExpr(
        group_col,
        "if(positive, if_positive, if_negative) AS target",
        "(score - centre) / scale AS x",
        "slope * x + intercept AS z",
        "1 / (1 + exp(-z)) AS p",
    )
    sums = {
        "loss": "greatest(z, 0) + log1p(exp(-abs(z))) - target * z",
        "e": "p - target",
        "ex": "(p - target) * x",
        "w": "p * (1 - p)",
        "wx": "p * (1 - p) * x",
        "wxx": "p * (1 - p) * x * x",
    }
    return terms_df.groupBy(group_col).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in sums.items())
    )
