"""Corpus table readers and shared filtering, sampling and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from riskloom.functions.draws import uniform
from riskloom.operators.layout import with_join_hint
from riskloom.schemas import SEED
from riskloom.session import checkpoint_df
from riskloom.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOLDOUT_MODULUS = 5
ARROW_BATCH_BYTES = 6_000_000

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Also lowers the session's Arrow batch size unless it is already set. Executors hold several
    off-heap copies of each text batch, and by default a batch can reach 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labels table (``doc_id``, ``quality``, ``toxic``), excluding the holdout set."""
    return spark.read.parquet(table_path(tables_dir, "labels")).filter(~is_held_out())


def is_held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels are used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("bigint"), text, *extra_cols)


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish different documents that share an id."""
    return xxhash64(coalesce(text, lit(""))).alias("text_hash")


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, hash_col: Column
) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has ``doc_id``, ``text_hash`` and ``kept`` per row.

    Rows with the same id and text are deduplicated to the one whose JSON sorts first. Only dropped
    or duplicated keys are joined, so texts are shuffled only if those are too many to broadcast.
    """
    grouped = keep_flags.groupBy(struct("doc_id", "text_hash").alias("name"))
    key_stats = grouped.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    flagged = checkpoint_df(key_stats.filter("NOT kept OR n_rows > 1"))
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), hash_col).alias(
        "name"
    )
    keyed_df = docs.select(join_key, struct("*").alias("row"))
    result_df = keyed_df.join(
        with_join_hint(flagged, flagged.count()), "name", "left_anti"
    )
    if n_dup_keys := flagged.filter("kept").count():
        dups = keyed_df.join(
            with_join_hint(flagged.filter("kept"), n_dup_keys), "name", "left_semi"
        )
        result_df = result_df.union(
            dups.groupBy("name").agg(min_by("row", to_json("row")))
        )
    return result_df.select("row.*")


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``.

    Rows are pre-filtered; otherwise every partition would send ``max_rows`` rows to a single task.
    """
    rand = uniform(key, "bounded sample", SEED)
    return (
        df.filter(rand < 2 * max_rows / max(df.count(), 1))
        .orderBy(rand)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Sample at most ``max_ids`` labelled ids by hash and return their texts and label columns.

    Label rows containing nulls are dropped. If an id has several, each column's maximum is used.
    """
    max_exprs = (F.max(name).alias(name) for name in labels.columns if name != "doc_id")
    labels_by_id = labels.dropna().groupBy("doc_id").agg(*max_exprs)
    matched = labels_by_id.join(docs.select("doc_id"), "doc_id", "left_semi")
    return select_texts(docs).join(
        broadcast(bounded_sample(matched, "doc_id", max_ids)), "doc_id"
    )


def group_round_robin(df: DataFrame, group_col: str, n_partitions: int) -> GroupedData:
    """Group by a column of consecutive ids, assigning groups round-robin to balance partitions."""
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)
