"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Partition column that identifies each append to a table.
APPEND = "append"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first candidate path that exists."""
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these locations exists: {', '.join(candidates)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string: a Py4J call per entry is slow for a stream's thousands of runs.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


@contextmanager
def staging_area(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a hidden staging path in ``table``; on success, rename it to a new partition."""
    append_id = uuid.uuid4().hex
    staging_dir = f"{table}/_staging-{append_id}"
    yield staging_dir
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    if not fs.rename(
        hadoop_path, _get_fs_and_path(spark, f"{table}/{APPEND}=a{append_id}")[1]
    ):
        raise OSError(f"Couldn't publish {staging_dir} in {table}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} doesn't exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_text(
        spark,
        path,
        json.dumps(document, indent=indent, ensure_ascii=False, default=str),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
