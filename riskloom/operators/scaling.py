"""Feature standardisation using statistics that are fitted once and stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.summaries import Moments, column_moments

_EMPTY_MOMENTS = Moments(
    n=0, mean=0.0, population_deviation=0.0, minimum=0.0, maximum=0.0
)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and standard deviation, in model order.

    Zero-variance features are only centred, or set to 0 if ``mute_constants`` is true.
    """

    feature_names: list[str]
    means: list[float]
    deviations: list[float]
    mute_constants: bool = False

    @classmethod
    def identity(cls, names: Sequence[str]) -> Scaler:
        return cls(list(names), [0.0] * len(names), [1.0] * len(names))

    @classmethod
    def from_moments(
        cls,
        moments: Mapping[str, Moments],
        names: Sequence[str],
        sample: bool = False,
        mute_constants: bool = False,
    ) -> Scaler:
        """Build a scaler from moments; ``sample`` selects the sample standard deviation (n-1)."""
        feature_stats = [moments.get(name, _EMPTY_MOMENTS) for name in names]
        deviations = [
            (stats.sample_deviation or 0.0) if sample else stats.population_deviation
            for stats in feature_stats
        ]
        return cls(
            list(names),
            [stats.mean for stats in feature_stats],
            deviations,
            mute_constants,
        )

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str], **options: bool) -> Scaler:
        return cls.from_moments(column_moments(df, names), names, **options)

    @property
    def scales(self) -> list[float]:
        return [deviation or 1.0 for deviation in self.deviations]

    def apply(self, features_col: str = "features") -> Column:
        """Standardise an array column whose elements are in ``feature_names`` order."""
        scaled_exprs = [
            (
                "0D"
                if self.mute_constants and not self.deviations[index]
                else f"(`{features_col}`[{index}] - double('{mean}')) / double('{scale}')"
            )
            for index, (mean, scale) in enumerate(zip(self.means, self.scales))
        ]
        return expr(f"array({', '.join(scaled_exprs)})").cast("array<double>")
