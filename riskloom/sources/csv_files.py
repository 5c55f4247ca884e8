"""Read raw CSV files as numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from riskloom.functions.text import unescape_path
from riskloom.operators.layout import join_lookup
from riskloom.session import checkpoint_df
from riskloom.sources import files


def read_csv_lines(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """Read ``file_path, line_no, line_text`` from every ``*.csv`` under the first existing path.

    Large files are read in splits, so a line number is the position within its split plus the line
    count of preceding splits. The text is not shuffled. It is checkpointed because a second scan
    could produce different split boundaries.
    """
    root = files.find_first_existing(spark, candidates)
    raw_df = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv").text(
        root
    )
    if not raw_df.inputFiles():
        raise FileNotFoundError(f"There are no CSV files in {root}")
    lines_df = raw_df.select(
        unescape_path("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    lines_df = checkpoint_df(lines_df)
    split_keys = ["file_path", "split_start"]
    splits_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = checkpoint_df(
        splits_df.select(*split_keys, (cumulative_lines - col("last")).alias("shift"))
    )
    joined_df = join_lookup(
        lines_df, offsets_df, split_keys, table_rows=offsets_df.count()
    )
    return joined_df.selectExpr("file_path", "place + shift AS line_no", "line_text")
