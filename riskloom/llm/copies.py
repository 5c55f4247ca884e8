"""Copy indices for identical rows, which hash partitioning alone cannot spread across tasks.

To avoid skew, duplicates are counted with map-side aggregation and regenerated from their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from riskloom.operators.layout import choose_shuffle_partitions, with_join_hint
from riskloom.operators.ordering import with_running_totals

MAX_COPIES_AT_ONCE = 2**16


def explode_copies(counts_df: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``copies`` times, adding a zero-based ``copy`` index.

    Each row's copies are generated in chunks that are distributed across tasks.
    """
    n_partitions = choose_shuffle_partitions(counts_df)
    chunk_size = least(ceil(col("copies") / n_partitions), lit(MAX_COPIES_AT_ONCE))
    chunk_starts = sequence(lit(0), col("copies") - 1, chunk_size)
    chunks = counts_df.filter("copies > 1").withColumn("copy", explode(chunk_starts))
    indices = sequence("copy", least(col("copy") + chunk_size, "copies") - 1)
    exploded = chunks.repartition(n_partitions, key, "copy").withColumn(
        "copy", explode(indices)
    )
    return _with_zero_copy_index(counts_df.filter("copies = 1")).unionByName(exploded)


def add_copy_index(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each key in ``duplicate_keys``. Other rows get 0.

    Indices depend only on row content, so they are deterministic across retries.
    """
    (key,), n_keys = duplicate_keys.columns, duplicate_keys.count()
    if n_keys == 0:
        return _with_zero_copy_index(rows)
    keys_df = with_join_hint(duplicate_keys, n_keys)
    grouped = rows.join(keys_df, key, "left_semi").groupBy(rows.columns)
    row_hash = xxhash64(to_json(struct(rows.columns)))
    counts_df = grouped.agg(count("*").alias("copies")).withColumn("content", row_hash)
    exploded = explode_copies(
        with_running_totals(counts_df, ["content"], ["copies"], [key]), key
    )
    indexed = exploded.select(
        *rows.columns, expr("running_copies - copies + copy AS copy")
    )
    return _with_zero_copy_index(rows.join(keys_df, key, "left_anti")).unionByName(
        indexed
    )


def _with_zero_copy_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy", lit(0).cast("bigint"))
