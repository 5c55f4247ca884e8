"""Exact ROC curves, AUCs and thresholds for score tables of any size.

All functions take rows of ``score`` and ``positive`` (a boolean) and group them by ``group_cols``,
which must name at least one column. Tied scores are aggregated before sorting, and the sort is
range-partitioned, so neither a large model nor a frequent score skews the work onto a single
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    try_divide,
)

from riskloom.functions.numbers import clamp
from riskloom.operators.ordering import (
    RANGE_PARTITION_COL,
    with_range_partition_id,
    with_running_totals,
)
from riskloom.operators.small import materialise_locally
from riskloom.session import checkpoint_df

_APPROXIMATE_BINS = 8_192


def _count_labels(scores_df: DataFrame, *keys: Column | str) -> DataFrame:
    return scores_df.groupBy(*keys).agg(
        expr("count_if(positive) AS positives"),
        expr("count_if(NOT positive) AS negatives"),
    )


def _merge_pair_counts(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str, *extra_cols: str
) -> DataFrame:
    """Merge ordered partial counts; each row's positives outrank all preceding rows' negatives."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    return (
        counts_df.withColumn(
            "wins", col("wins") + col("positives").cast("double") * preceding_negatives
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "wins", *extra_cols)
            )
        )
    )


def _count_concordant_pairs(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count concordant positive-negative pairs per group as ``wins``; a tie counts as 0.5."""
    counts_df = _count_labels(scores_df, *group_cols, "score").withColumn(
        "wins", expr("positives / 2 * negatives")
    )
    per_partition_df = _merge_pair_counts(
        with_range_partition_id(counts_df, ["score"], group_cols),
        [*group_cols, RANGE_PARTITION_COL],
        "score",
    )
    return _merge_pair_counts(per_partition_df, group_cols, RANGE_PARTITION_COL)


def exact_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``positives, negatives, auc`` per group; the AUC is null if a class is absent."""
    auc = "try_divide(wins, double(positives) * negatives) AS auc"
    return _count_concordant_pairs(scores_df, group_cols).selectExpr(
        *group_cols, "positives", "negatives", auc
    )


def approximate_auc(
    scores_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Estimate ``auc`` within ``tolerance``; ``auc_low`` and ``auc_high`` bound the exact value.

    One scan builds a fixed-bin histogram, leaving only the order of pairs within a bin unknown.
    Each bin has an error budget proportional to its share of the two classes, which bounds the
    total error. At most ``1 / tolerance`` bins per group can exceed their budget, and only their
    rows are ranked exactly.
    """
    binned_df = scores_df.withColumn(
        "bin", floor(clamp(col("score"), 0.0, 1.0) * _APPROXIMATE_BINS)
    )
    group_window = Window.partitionBy(*group_cols)
    positive_share = try_divide("positives", F.sum("positives").over(group_window))
    negative_share = try_divide("negatives", F.sum("negatives").over(group_window))
    exceeds_tolerance = positive_share * negative_share >= tolerance * (
        positive_share + negative_share
    )
    bins_df = checkpoint_df(
        binned_df.groupBy(*group_cols, "bin")
        .agg(
            expr("count_if(positive) AS positives"),
            expr("count_if(NOT positive) AS negatives"),
            expr("min(score) < max(score) AS mixed"),
        )
        .withColumn("crowded", coalesce(col("mixed") & exceeds_tolerance, lit(False)))
    )
    counts_df = bins_df.filter("NOT crowded").selectExpr(
        *group_cols,
        "bin",
        "positives",
        "negatives",
        "positives / 2 * negatives AS wins",
        "if(mixed, positives / 2 * negatives, 0D) AS doubt",
    )
    high_error_bins_df = materialise_locally(
        bins_df.filter("crowded").select(*group_cols, "bin")
    )
    if not high_error_bins_df.isEmpty():
        scores_to_rank_df = binned_df.join(
            broadcast(high_error_bins_df), [*group_cols, "bin"], "left_semi"
        )
        exact_counts_df = _count_concordant_pairs(
            scores_to_rank_df, [*group_cols, "bin"]
        ).withColumn("doubt", lit(0.0))
        counts_df = counts_df.unionByName(exact_counts_df)
    n_pairs = "double(positives) * negatives"
    return _merge_pair_counts(counts_df, group_cols, "bin", "doubt").selectExpr(
        *group_cols,
        "positives",
        "negatives",
        f"try_divide(wins, {n_pairs}) AS auc",
        f"try_divide(wins - doubt, {n_pairs}) AS auc_low",
        f"try_divide(wins + doubt, {n_pairs}) AS auc_high",
    )


def roc_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the origin and one ROC point per distinct score, for groups that have both classes.

    Columns: ``point_no, threshold, tp, fp, fpr, tpr`` and the group's ``positives, negatives``.
    """
    counts_df = _count_labels(scores_df, *group_cols, "score").withColumn(
        "points", lit(1)
    )
    totals_df = with_running_totals(
        counts_df, [desc("score")], ["points", "positives", "negatives"], group_cols
    )
    point = """named_struct('point_no', running_points, 'threshold', score,
                            'tp', running_positives, 'fp', running_negatives)"""
    origin = (
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    return (
        totals_df.filter("total_positives > 0 AND total_negatives > 0")
        .selectExpr(
            *group_cols,
            f"inline(if(running_points = 1, array({origin}, {point}), array({point})))",
            "total_positives AS positives",
            "total_negatives AS negatives",
        )
        .selectExpr("*", "fp / negatives AS fpr", "tp / positives AS tpr")
    )


def youden_threshold(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the point from :func:`roc_points` that maximises ``tpr - fpr``, the earliest on ties.

    Rates are compared as exact fractions. The threshold is null if no point improves on the origin.
    """
    scaled_youden_j = (
        "CAST(tp AS decimal(18)) * negatives - CAST(fp AS decimal(18)) * positives"
    )
    best_point = expr(
        f"max_by(struct(threshold, tpr, fpr), struct({scaled_youden_j}, -point_no)) AS best"
    )
    return (
        points_df.groupBy(*group_cols)
        .agg(best_point)
        .selectExpr(
            *group_cols,
            "best.threshold AS optimal_threshold",
            "best.tpr",
            "best.fpr",
            "best.tpr - best.fpr AS youden_j",
        )
    )


def confusion_counts_at_thresholds(
    scores_df: DataFrame, group_cols: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Return ``tp, fp, fn, tn``, predicting positive when ``score >= threshold_pct / 100``.

    Each score is counted once, in the bucket of the highest whole-percent threshold it meets,
    rather than once per threshold.
    """
    # Floating-point multiplication can round across a bucket boundary, so check both boundaries.
    bucketed_df = scores_df.withColumn(
        "_near", floor(clamp(col("score"), 0.0, 0.99) * 100)
    )
    exact_bucket = (
        "int(_near + int(score >= (_near + 1) / 100) - int(score < _near / 100))"
    )
    counts_df = _count_labels(
        bucketed_df.withColumn("reached", expr(exact_bucket)), *group_cols, "reached"
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("threshold_pct"))

    def count_at_or_above(name: str) -> Column:
        return F.sum(expr(f"coalesce(tallies[threshold_pct].{name}, 0)")).over(
            descending_window
        )

    return (
        counts_df.groupBy(*group_cols)
        .agg(
            expr(
                "map_from_entries(collect_list((reached, (positives, negatives)))) AS tallies"
            ),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        .withColumn("threshold_pct", expr("explode(sequence(100, 0))"))
        .withColumns(
            {"tp": count_at_or_above("positives"), "fp": count_at_or_above("negatives")}
        )
        .filter(col("threshold_pct").isin(list(threshold_pcts)))
        .selectExpr(
            *group_cols,
            "threshold_pct",
            "tp",
            "fp",
            "positives - tp fn",
            "negatives - fp tn",
        )
    )
