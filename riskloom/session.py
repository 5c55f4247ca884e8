"""Spark session defaults, the shared checkpoint directory and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep every seen ID in state, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def get_persistent_dir(spark: SparkSession) -> str:
    """Return the shared directory for results, or a new one if it would be deleted at exit."""
    is_local = spark.sparkContext.master.startswith("local")
    if is_local and not spark.conf.get("spark.checkpoint.dir", None):
        return tempfile.mkdtemp(prefix="riskloom-results-")
    return get_shared_dir(spark)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_df`, but use Parquet for column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def release_shuffles(rows: DataFrame) -> Iterator[None]:
    """Clean up shuffle files for ``rows`` after the block has collected or checkpointed it.

    Otherwise the files stay on executor disks until the next garbage collection.
    """
    yield
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently under the caller's job group."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
