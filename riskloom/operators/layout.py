"""Join, filter and partitioning helpers for skewed or expensive-to-compute data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from riskloom.operators.small import create_local_df

ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 128 * 2**10

MAX_BROADCAST_ROWS = 100_000
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
MIN_HOT_KEY_SAMPLES = 50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, or fewer for a small input."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(cores, estimate_size_bytes(df) // MIN_BYTES_PER_TASK)
    return min(target_partitions, _get_sql_conf(df).numShufflePartitions())


def spread(
    df: DataFrame, *keys: str, bytes_per_task: int = MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work.

    A table that fits in one Parquet row group is scanned by a single task. Larger tables already
    have many splits and are returned unchanged, without a shuffle. ``keys`` must identify a row.
    """
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > 1 and size_bytes < ROW_GROUP_BYTES
        else df
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed JSON, without predicate pushdown.

    Catalyst pushes a plain filter below the projection, recomputing its inputs for every reference.
    Exploding a single-element or null array keeps the same rows but isn't pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def explode_without_recompute(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an expensive array column into positions and elements without recomputing it.

    Before a plain ``explode``, Catalyst adds a filter on the array's size, which is pushed down and
    evaluates the array two more times. An outer explode avoids that filter.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    )
    return exploded_df.filter(col(position_col).isNotNull()).drop(array_col)


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is small, otherwise a sort-merge join.

    The optimiser counts an array as one element, so it would broadcast large feature tables.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    table_rows: int | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    A small lookup table is broadcast, based on ``table_rows`` if given, otherwise on the session's
    broadcast threshold. For a large one, hot keys are detected by sampling. Their rows are salted
    across partitions, and only their lookup rows are replicated. Sampling affects the
    partitioning, never the result.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. If ``df`` is expensive to compute, pass
    a cheaper DataFrame with a similar key distribution as ``keys_like`` to sample instead.
    """
    join_keys = list(join_keys)
    if table_rows is None:
        is_small = (
            estimate_size_bytes(lookup_df)
            <= _get_sql_conf(lookup_df).autoBroadcastJoinThreshold()
        )
    else:
        is_small = table_rows <= MAX_BROADCAST_ROWS
        lookup_df = with_join_hint(lookup_df, table_rows)
    if is_small:
        return df.join(lookup_df, join_keys, how)

    key_hash = xxhash64(*join_keys).alias("_fingerprint")
    hot_keys = _compute_hot_key_salts((keys_like or df).select(key_hash), hot_key_rows)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    salt_counts_df = broadcast(
        create_local_df(df.sparkSession, hot_keys, "_fingerprint bigint, _salts int")
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.select("*", key_hash).join(
            salt_counts_df, "_fingerprint", "left"
        )
        return joined_df.fillna({"_salts": 1}).select(
            *side_df.columns, salt.alias("_salt")
        )

    salted_df = with_salt(df, pmod(F.hash(*df.columns), "_salts"))
    replicated_df = with_salt(lookup_df, expr("explode(sequence(0, _salts - 1))"))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _compute_hot_key_salts(
    key_hashes_df: DataFrame, hot_key_rows: int
) -> list[tuple[int, int]]:
    """Return the most frequent key hashes, each with a salt count proportional to its frequency."""
    sample_df = key_hashes_df.sample(
        fraction=min(1.0, MIN_HOT_KEY_SAMPLES / hot_key_rows), seed=0
    )
    hot_keys_df = (
        sample_df.groupBy(*sample_df.columns)
        .count()
        .filter(col("count") >= MIN_HOT_KEY_SAMPLES)
    )
    max_salts = 4 * _get_sql_conf(key_hashes_df).numShufflePartitions()
    return [
        (key_hash, min(4 * sample_count // MIN_HOT_KEY_SAMPLES, max_salts))
        for key_hash, sample_count in hot_keys_df.orderBy(desc("count")).take(
            MAX_HOT_KEYS
        )
    ]
