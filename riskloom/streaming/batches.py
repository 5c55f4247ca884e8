"""Shared streaming helpers: deduplication, triggers and exactly-once batch publishing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.runs import Run, find_latest_run, read_report


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, however late duplicates arrive. Only the keys are kept in state.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled
    to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, output_dir: str, trigger_seconds: int | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def make_batch_publisher(
    output_dir: str, publish: Callable[[DataFrame, Run], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that publishes each micro-batch as one run, exactly once.

    Spark replays the last batch after a crash. If its run already finished, the rows are written
    to the noop sink, because stateful operators only commit their state if the batch is consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        latest_run = find_latest_run(spark, output_dir)
        last_batch_id = read_report(spark, latest_run)["batch_id"] if latest_run else -1
        if batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_batch_id + 1:
            with Run(spark, output_dir) as run:
                run.report(batch_id=batch_id)
                publish(batch_df, run)
        else:
            raise RuntimeError(
                f"The checkpoint and the runs in {output_dir} don't belong together"
            )

    return process_batch
