"""Size-checked collection of summaries and model parameters, the only data sent to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 1_000_000


def collect_bounded(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small result, raising an error instead of truncating if it exceeds ``max_rows``."""
    rows = summary_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of {', '.join(summary_df.columns)}"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation, so the planner knows its size and reads need no Python worker.

    Rows shorter than the schema are padded with nulls.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def materialise_locally(summary_df: DataFrame) -> DataFrame:
    """Compute a summary once and return it as a reusable local relation."""
    return create_local_df(
        summary_df.sparkSession, collect_bounded(summary_df), summary_df.schema
    )


def with_rank(
    summary_df: DataFrame, order_cols: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Materialise a sorted summary locally, with a 1-based row number in ``rank_col``."""
    sorted_rows = collect_bounded(summary_df.orderBy(*order_cols))
    schema = StructType(list(summary_df.schema)).add(rank_col, "integer")
    ranked_rows = ((*row, rank) for rank, row in enumerate(sorted_rows, start=1))
    return create_local_df(summary_df.sparkSession, ranked_rows, schema)


def with_best_flag(
    summary_df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Materialise a sorted summary locally, with ``is_best`` true for its first row."""
    return with_rank(summary_df, order_cols, "is_best").withColumn(
        "is_best", col("is_best") == 1
    )


def count_by(df: DataFrame, column: str) -> dict[Any, int]:
    """Return the row count per value of a categorical column."""
    counts = collect_bounded(df.groupBy(column).count())
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))
