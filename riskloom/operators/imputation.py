"""Impute missing values in numeric columns."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from riskloom.functions.numbers import finite_or_null
from riskloom.operators import summaries

FillValues = Mapping[str, float | None]

_FLOAT_MAX = sys.float_info.max


def exact_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the exact median of each column's finite values, or ``None`` if it has none.

    A quantile sketch bounds each median. Values outside the bounds are only counted as too low or
    too high, so just 0.5% of the values are ranked. If a median falls outside its bounds, all
    values of that column are ranked.
    """
    bounds = summaries.approximate_quantiles(df, columns, [0.4975, 0.5025])
    bounds = {name: interval for name, interval in bounds.items() if interval}

    def collapse_tails(name: str) -> Column:
        (low, high), value = bounds[name], finite_or_null(name)
        return (
            when(value < low, -_FLOAT_MAX)
            .when(value > high, _FLOAT_MAX)
            .otherwise(value)
        )

    medians = _medians_from_percentiles(
        df.withColumns({x: collapse_tails(x) for x in bounds}), list(bounds)
    )
    fallback_cols = [
        name for name, (low, high) in bounds.items() if not low <= medians[name] <= high
    ]
    return (
        dict.fromkeys(columns) | medians | _medians_from_percentiles(df, fallback_cols)
    )


def _medians_from_percentiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    if not columns:
        return {}
    percentiles = summaries.exact_percentiles(summaries.value_counts(df, columns))
    return {name: summary.at[50] for name, summary in percentiles.items()}


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> FillValues:
    """Estimate medians with bounded rank error in a single scan that shuffles only sketches."""
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
    quantiles = finite_df.approxQuantile(list(columns), [0.5], rank_error / 2)
    return {
        name: median[0] if median else None for name, median in zip(columns, quantiles)
    }


def impute_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null and non-finite values, and count each row's replacements in ``n_filled``."""
    fillable_cols = [name for name, value in fill_values.items() if value is not None]
    n_filled = sum(
        (finite_or_null(name).isNull().cast("int") for name in fillable_cols), lit(0)
    )
    filled = {
        name: coalesce(finite_or_null(name), lit(value))
        for name, value in fill_values.items()
    }
    return df.withColumns({**filled, "n_filled": n_filled})
