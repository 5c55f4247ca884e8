"""Aggregate statistics for many models in a single scan."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

MERGE_FAN_IN = 16

Statistics = Callable[[pa.RecordBatch], np.ndarray]


def sum_over_batches(
    rows: DataFrame, n_partitions: int, stats_fn: Statistics, dtype: type = np.float64
) -> np.ndarray:
    """Sum the flat, fixed-size arrays that ``stats_fn`` computes for each Arrow batch.

    Each task returns one partial sum, serialised as ``dtype``. These are merged by tree aggregation,
    so neither a task nor the driver receives more than ``MERGE_FAN_IN`` arrays.
    """

    def merge_partials(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.frombuffer(partial.as_buffer(), dtype).astype(float)
            for partial in batch[0]
        )

    def aggregate_partitions(df: DataFrame, batch_fn: Statistics) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches))
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"total": [total.astype(dtype).tobytes()]})

        return df.mapInArrow(sum_partition, "total binary")

    partials_df = aggregate_partitions(rows, stats_fn)
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        assigned_df = partials_df.withColumn(
            "target", spark_partition_id() % n_partitions
        )
        partials_df = aggregate_partitions(
            assigned_df.repartitionById(n_partitions, "target"), merge_partials
        )
    return sum(map(merge_partials, partials_df.toArrow().to_batches()))


@cache
def _freeze_worker_gc() -> None:
    """Freeze live objects so the worker's garbage collection after each task skips loaded modules."""
    gc.collect()
    gc.freeze()


def sum_over_blocks(blocks: RDD, stats_fn: Callable[[Any], np.ndarray]) -> np.ndarray:
    """Like :func:`sum_over_batches`, for cached blocks that are scanned hundreds of times.

    Avoids query planning and block conversion. Partial sums are added in partition order.
    """

    def sum_partition(
        partition_id: int, arrays: Iterable[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        _freeze_worker_gc()
        if isinstance(total := sum(arrays), np.ndarray):
            yield partition_id, total

    def sort_by_partition_id(
        partials: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[np.ndarray]:
        return (total for _, total in sorted(partials, key=itemgetter(0)))

    partials_rdd = blocks.map(stats_fn).mapPartitionsWithIndex(sum_partition)
    while (n_partitions := partials_rdd.getNumPartitions()) > MERGE_FAN_IN:
        shuffled_rdd = partials_rdd.partitionBy(
            math.ceil(n_partitions / MERGE_FAN_IN), int
        )
        partials_rdd = shuffled_rdd.mapPartitions(
            sort_by_partition_id
        ).mapPartitionsWithIndex(sum_partition)
    return sum(sort_by_partition_id(partials_rdd.collect()))
