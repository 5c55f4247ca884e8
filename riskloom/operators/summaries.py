"""Moments, quantiles and modes of numeric columns, computed for all columns in one scan."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    stddev_pop,
    when,
)

from riskloom.functions.numbers import finite_or_null, is_finite
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.small import collect_bounded

# At this size a KLL sketch's rank error has a standard deviation of about 0.0001.
_SKETCH_SIZE = 12_000
_TASKS_PER_MERGE = 256


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float
    population_deviation: float
    minimum: float
    maximum: float

    @property
    def sample_deviation(self) -> float | None:
        return (
            self.population_deviation * math.sqrt(self.n / (self.n - 1))
            if self.n > 1
            else None
        )


@dataclass(frozen=True)
class Percentiles:
    """A column's value count and exact percentiles, indexed ``at[0]`` to ``at[100]``."""

    n: int
    at: tuple[float, ...]


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into ``column_name, value`` rows, keeping only finite numbers."""
    doubles_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    return doubles_df.unpivot([], list(columns), "column_name", "value").filter(
        is_finite("value")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact frequencies as ``column_name, value, n``; small for low-cardinality columns."""
    return (
        unpivot_finite_values(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of every column that has finite values; exact for constant columns."""
    summary_df = (
        unpivot_finite_values(df, columns)
        .groupBy("column_name")
        .agg(
            count("*"),
            avg("value"),
            stddev_pop("value"),
            F.min("value"),
            F.max("value"),
        )
    )
    return {
        name: Moments(
            n,
            *((mean, stddev) if minimum < maximum else (minimum, 0.0)),
            minimum,
            maximum,
        )
        for name, n, mean, stddev, minimum, maximum in collect_bounded(summary_df)
    }


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, list[float] | None]:
    """Estimate each column's quantiles from KLL sketches aggregated in two stages.

    The sketch is several times faster than ``approxQuantile``, but non-deterministic: on a large
    column two runs may return neighbouring values.
    """
    merge_group = expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS _merge_group")
    sketches_df = (
        df.select(merge_group, *(finite_or_null(name).alias(name) for name in columns))
        .groupBy("_merge_group")
        .agg(
            *(kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name) for name in columns)
        )
        .agg(
            *(kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in columns)
        )
    )

    def extract_quantiles(sketch_col: str) -> Column:
        values = kll_sketch_get_quantile_double(sketch_col, lit(list(quantiles)))
        return when(kll_sketch_get_n_double(sketch_col) > 0, values).alias(sketch_col)

    return sketches_df.select(*map(extract_quantiles, columns)).first().asDict()


def exact_percentiles(counts_df: DataFrame) -> dict[str, Percentiles]:
    """Compute linearly interpolated percentiles from the output of :func:`value_counts`.

    Spark's ``percentile`` holds all distinct values of a column in one task. Here the ranking is
    distributed, and only the few values adjacent to an integer percentile are collected.
    """
    ranked_df = with_running_totals(counts_df, ["value"], ["n"], by=["column_name"])
    is_percentile_boundary = """
        floor(100 * running_n / greatest(total_n - 1, 1))
        >= ceil(100 * (running_n - n - 1) / greatest(total_n - 1, 1))"""
    boundaries_df = ranked_df.filter(is_percentile_boundary).select(
        "column_name", "running_n", "value"
    )
    points_by_column = defaultdict(list)
    for name, running_n, value in sorted(collect_bounded(boundaries_df)):
        points_by_column[name].append((running_n, value))
    return {
        name: _interpolate(*zip(*points)) for name, points in points_by_column.items()
    }


def _interpolate(ranks: Sequence[int], values: Sequence[float]) -> Percentiles:
    def compute_percentile(percent: int) -> float:
        position, hundredths = divmod(percent * (ranks[-1] - 1), 100)
        lower = values[bisect_right(ranks, position)]
        upper = values[bisect_right(ranks, position + 1)] if hundredths else lower
        return lower + (upper - lower) * hundredths / 100

    return Percentiles(
        ranks[-1], tuple(compute_percentile(percent) for percent in range(101))
    )


def most_frequent(df: DataFrame, value: Column) -> Any:
    """Return the mode of the non-null values (smallest on ties), or ``None`` if there are none."""
    counts_df = df.select(value.alias("value")).dropna().groupBy("value").count()
    mode_row = counts_df.orderBy(desc("count"), "value").first()
    return mode_row.value if mode_row else None
