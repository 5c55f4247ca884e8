"""Row numbers and running totals over groups of any size.

A window processes a whole group in one task. Here the rows are split into evenly sized range
partitions that are processed independently, and a group spanning partitions gets offsets from the
others. Only a partition's first and last group can span, so it needs at most two offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from riskloom.operators.layout import choose_shuffle_partitions
from riskloom.operators.small import count_by, create_local_df
from riskloom.session import checkpoint_df

RANGE_PARTITION_COL = "_slice"
Order = Sequence[Column | str]

# monotonically_increasing_id() stores the partition ID above this many bits of row position.
_POSITION_BITS = 33


def with_range_partition_id(
    df: DataFrame, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a range partition ID that is non-decreasing along ``by`` and ``order_by``.

    Each range is its own partition, so windows and aggregations within it need no further shuffle.
    Spark resamples the range bounds on every evaluation, so use the result once or checkpoint it.
    """
    n_partitions = choose_shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(n_partitions, *by, *order_by)
    return partitioned_df.withColumn(
        RANGE_PARTITION_COL, spark_partition_id()
    ).repartitionById(n_partitions, RANGE_PARTITION_COL)


def with_running_totals(
    df: DataFrame, order_by: Order, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<col>``, including the current row, and the group's ``total_<col>``.

    ``order_by`` must be unique within each group; aggregate ties beforehand.
    """
    local_window = Window.partitionBy(RANGE_PARTITION_COL, *by).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_sums_df = checkpoint_df(
        with_range_partition_id(df, order_by, by).select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in value_cols
            ),
            (row_number().over(local_window) == 1).alias("_opens_piece"),
        )
    )

    group_window = Window.partitionBy(*by).orderBy(RANGE_PARTITION_COL)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    join_key = struct(RANGE_PARTITION_COL, *by).alias("_piece")
    offsets = {}
    for name in value_cols:
        total = col(f"total_{name}")
        offsets[f"running_{name}"] = F.sum(total).over(preceding_partitions)
        offsets[f"total_{name}"] = F.sum(total).over(all_partitions) - total
    offsets_df = partial_sums_df.filter("_opens_piece").select(
        join_key,
        struct(*(value.alias(name) for name, value in offsets.items())).alias("_carry"),
        count("*").over(all_partitions).alias("_pieces"),
    )
    return (
        partial_sums_df.select("*", join_key)
        .join(broadcast(offsets_df.filter("_pieces > 1")), "_piece", "left")
        .withColumns(
            {name: expr(f"{name} + coalesce(_carry.{name}, 0)") for name in offsets}
        )
        .drop(RANGE_PARTITION_COL, "_piece", "_opens_piece", "_carry", "_pieces")
    )


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group as ``output_col``, and group size as ``size_name`` if given.

    Without groups this takes a single shuffle, and the result stays sorted.
    """
    if by:
        ranked_df = with_running_totals(
            df.withColumn("one", lit(1)), order_by, ["one"], by
        )
        result_df = ranked_df.withColumn(output_col, col("running_one"))
        group_size = col("total_one")
    else:
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        indexed_df = checkpoint_df(
            sorted_df.withColumn("_tag", monotonically_increasing_id())
        )
        indexed_df = indexed_df.withColumn(
            RANGE_PARTITION_COL, shiftright("_tag", _POSITION_BITS)
        )
        offsets, total_rows = [], 0
        for partition_id, n_rows in count_by(indexed_df, RANGE_PARTITION_COL).items():
            offsets.append(
                (partition_id, total_rows + 1 - (partition_id << _POSITION_BITS))
            )
            total_rows += n_rows
        offsets_df = create_local_df(
            df.sparkSession, offsets, f"{RANGE_PARTITION_COL} bigint, _shift bigint"
        )
        result_df = indexed_df.join(broadcast(offsets_df), RANGE_PARTITION_COL)
        result_df = result_df.withColumn(output_col, col("_tag") + col("_shift"))
        group_size = lit(total_rows).cast("bigint")
    return result_df.select(
        *df.columns, output_col, *([group_size.alias(size_name)] if size_name else [])
    )


def is_first(order_by: Order, by: Sequence[str]) -> Column:
    """Flag the first row of each group. Only for small groups, such as one model's thresholds."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by)) == 1
