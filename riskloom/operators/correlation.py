"""Pearson correlations over pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from riskloom.functions.numbers import finite_or_null
from riskloom.operators.small import create_local_df

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_MIN_MAX_COLUMNS = ("min_a", "min_b", "max_a", "max_b")
_PARTIALS_SCHEMA = "column_a string, column_b string, " + ", ".join(
    f"{name} double" for name in (*_SUM_COLUMNS, *_MIN_MAX_COLUMNS)
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, n, r`` for each ordered pair, using rows where both are finite.

    ``pyspark.ml.stat.Correlation`` can't exclude missing values pairwise, and one ``corr`` per pair
    is too wide for code generation. Instead, each partition is reduced to a few small matrices of
    partial aggregates, mean-centred for numerical stability, which Spark then sums. ``r`` is null
    if either column is constant.
    """
    columns = list(columns)
    n_cols = len(columns)
    means = df.agg(*(avg(finite_or_null(name)) for name in columns)).first()
    centre = np.array([mean or 0.0 for mean in means])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            values[~is_finite] = np.nan
            indicators = is_finite.astype(float)
            centred = np.where(is_finite, values - centre[:, None], 0.0)
            n += indicators @ indicators.T
            sums += centred @ indicators.T
            squares += centred**2 @ indicators.T
            products += centred @ centred.T
            # Min and max are only used to detect constant columns, so skip pairs known to vary.
            for a, b in np.argwhere(mins >= maxs):
                pair_values = values[a, is_finite[b]]
                mins[a, b] = np.fmin.reduce(pair_values, initial=mins[a, b])
                maxs[a, b] = np.fmax.reduce(pair_values, initial=maxs[a, b])
        matrices = (
            n,
            sums,
            sums.T,
            squares,
            squares.T,
            products,
            mins,
            mins.T,
            maxs,
            maxs.T,
        )
        yield pa.record_batch(
            [
                np.repeat(columns, n_cols),
                np.tile(columns, n_cols),
                *(m.ravel() for m in matrices),
            ],
            names=["column_a", "column_b", *_SUM_COLUMNS, *_MIN_MAX_COLUMNS],
        )

    doubles_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    all_pairs_df = create_local_df(
        df.sparkSession,
        [(a, b, 0.0) for a in columns for b in columns],
        _PARTIALS_SCHEMA,
    )
    r = """try_divide(products - sum_a * sum_b / n,
                      sqrt((squares_a - sum_a * sum_a / n) * (squares_b - sum_b * sum_b / n)))"""
    return (
        doubles_df.mapInArrow(reduce_partition, _PARTIALS_SCHEMA)
        .union(all_pairs_df)
        .groupBy("column_a", "column_b")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)").alias(
                "both_vary"
            ),
        )
        .selectExpr(
            "column_a",
            "column_b",
            "bigint(n) AS n",
            f"""CASE WHEN both_vary AND column_a = column_b THEN 1D
                     WHEN both_vary THEN nanvl({r}, NULL) END AS r""",
        )
        .withColumn("r", expr("if(abs(r) > 1, sign(r), r)"))
    )
