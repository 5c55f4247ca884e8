"""Read labelled image directories, normalising paths to 'train/CLASS/...' and 'test/CLASS/...'."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, substr

from riskloom.functions.text import unescape_path
from riskloom.sources import files

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def _read_train_and_test(
    spark: SparkSession, train_dir: str, test_dir: str, read: Callable[[str], DataFrame]
) -> DataFrame:
    def read_split(split: str, split_dir: str) -> DataFrame:
        root = re.sub(_SCHEME_AND_HOST, "", files.qualify_path(spark, split_dir))
        path = regexp_replace("file_path", _SCHEME_AND_HOST, "")
        relative_path = substr(path, lit(len(root) + 1))
        return read(split_dir).withColumn(
            "file_path", concat(lit(split), relative_path)
        )

    return read_split("train", train_dir).unionByName(read_split("test", test_dir))


def list_image_files(spark: SparkSession, train_dir: str, test_dir: str) -> DataFrame:
    """Return ``file_path`` and ``n_bytes`` for every file without opening any of them."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)

    def read_metadata(split_dir: str) -> DataFrame:
        return reader.load(split_dir).selectExpr(
            "path AS file_path", "length AS n_bytes"
        )

    return _read_train_and_test(spark, train_dir, test_dir, read_metadata)


def read_decoded_images(
    spark: SparkSession, train_dir: str, test_dir: str
) -> DataFrame:
    """Return ``file_path`` and ``image`` for every file Spark can decode, such as JPEG and PNG."""
    reader = spark.read.format("image").options(
        recursiveFileLookup=True, dropInvalid=True
    )

    def read_images(split_dir: str) -> DataFrame:
        return reader.load(split_dir).withColumn(
            "file_path", unescape_path("image.origin")
        )

    return _read_train_and_test(spark, train_dir, test_dir, read_images)
