"""Compute the data for distribution charts: histograms, density curves and Q-Q plots.

All are derived from ``value_counts``. Broadcast tables hold one row per input column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from riskloom.operators.small import create_local_df
from riskloom.operators.summaries import Moments, Percentiles

# Beyond this many bandwidths a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10
# A density curve extends this many bandwidths past the minimum and maximum values.
_CURVE_MARGIN = 3


def automatic_bin_count(stats: Percentiles) -> int:
    """Return the larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule."""
    span = stats.at[100] - stats.at[0]
    iqr = stats.at[75] - stats.at[25]
    if span == 0:
        return 1
    fd_bins = span * stats.n ** (1 / 3) / (2 * iqr) if iqr else 0
    return math.ceil(max(math.log2(stats.n) + 1, fd_bins))


def histograms(
    counts_df: DataFrame,
    ranges: Mapping[str, tuple[float, float, int]],
    keep_empty: bool = False,
) -> DataFrame:
    """Count values in equal-width bins, given each column's ``(min, max, n_bins)``.

    The maximum value falls in the last bin. A zero-width range is expanded to width 1.
    """
    bin_specs = (
        (
            (name, low, high - low, n_bins)
            if low < high
            else (name, low - 0.5, 1.0, n_bins)
        )
        for name, (low, high, n_bins) in ranges.items()
    )
    specs_df = create_local_df(
        counts_df.sparkSession,
        bin_specs,
        "column_name string, low double, span double, n_bins bigint",
    )
    bin_no = expr("least(floor((value - low) * n_bins / span), n_bins - 1)").alias(
        "bin_no"
    )
    binned_df = counts_df.join(broadcast(specs_df), "column_name").select(
        *specs_df.columns, bin_no, "n"
    )
    if keep_empty:
        binned_df = binned_df.union(
            specs_df.selectExpr("*", "explode(sequence(0, n_bins - 1))", "0")
        )
    return (
        binned_df.groupBy(*specs_df.columns, "bin_no")
        .agg(F.sum("n").alias("n_values"))
        .selectExpr(
            "column_name",
            "bin_no",
            "n_bins",
            "low + span * bin_no / n_bins AS bin_start",
            "low + span * (bin_no + 1) / n_bins AS bin_end",
            "n_values",
            "span / n_bins AS bin_width",
        )
    )


def density_curves(
    counts_df: DataFrame, moments: Mapping[str, Moments], n_points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth for non-constant columns.

    Each distinct value contributes only to grid points within the kernel cutoff. The bandwidth
    shrinks as the row count grows, so on large tables each value affects only a few points.
    """
    grids = []
    for name, stats in moments.items():
        if stats.minimum < stats.maximum:
            bandwidth = stats.sample_deviation * stats.n**-0.2
            start = stats.minimum - _CURVE_MARGIN * bandwidth
            step = (stats.maximum + _CURVE_MARGIN * bandwidth - start) / (n_points - 1)
            area = stats.n * bandwidth * math.sqrt(2 * math.pi)
            grids.append((name, bandwidth, start, step, area))
    grids_df = create_local_df(
        counts_df.sparkSession,
        grids,
        "column_name string, bandwidth double, start double, step double, area double",
    )
    last_idx = n_points - 1
    points_in_range = f"""sequence(
        int(greatest(floor((value - {_KERNEL_CUTOFF} * bandwidth - start) / step), 0)),
        int(least(ceil((value + {_KERNEL_CUTOFF} * bandwidth - start) / step), {last_idx})))"""
    kernel = (
        "n * exp(-pow((start + point_no * step - value) / bandwidth, 2) / 2) AS mass"
    )
    contributions_df = (
        counts_df.join(broadcast(grids_df), "column_name")
        .selectExpr("*", f"explode({points_in_range}) AS point_no")
        .selectExpr(*grids_df.columns, "point_no", kernel)
    )
    return (
        contributions_df.union(
            grids_df.selectExpr("*", f"explode(sequence(0, {last_idx}))", "0D")
        )
        .groupBy(*grids_df.columns, "point_no")
        .agg(F.sum("mass").alias("mass"))
        .selectExpr(
            "column_name",
            "point_no",
            "bandwidth",
            "start + point_no * step AS x",
            "mass / area AS density",
        )
    )


def qq_points(spark: SparkSession, percentiles: Mapping[str, Percentiles]) -> DataFrame:
    """Return normal Q-Q points for percentiles 1 to 99, with the line through the quartiles."""
    z_scores = {
        percent: NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)
    }
    points = []
    for name, stats in percentiles.items():
        slope = (stats.at[75] - stats.at[25]) / (z_scores[75] - z_scores[25])
        intercept = (stats.at[25] + stats.at[75]) / 2
        points += [
            (name, pct, z, stats.at[pct], slope, intercept)
            for pct, z in z_scores.items()
        ]
    return create_local_df(
        spark,
        points,
        "column_name string, pct int, normal_quantile double, sample_quantile double, "
        "line_slope double, line_intercept double",
    )
