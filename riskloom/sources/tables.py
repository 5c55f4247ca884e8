"""Batch and streaming readers for input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources import files

MAX_BYTES_PER_BATCH = 64 * 2**30


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``tables_dir``."""
    return f"{tables_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path).drop(files.APPEND)


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return read_with_schema(spark, table_path(tables_dir, table_name), table_name)


def read_stream_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Stream Parquet files as they arrive under a directory, or replay a single file."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Atomically append to a Parquet table, creating it if it does not exist.

    The write is staged because a plain append would also commit task files left behind by an
    earlier append that was killed.
    """
    with files.staging_area(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
