"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.llm.corpus import (
    read_documents,
    read_training_labels,
    filter_kept_rows,
    text_hash,
)
from riskloom.llm.exact_dedup import exact_duplicate_groups, fold_ascii_case
from riskloom.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, packing_report
from riskloom.llm.mixing import plan_mix
from riskloom.llm.near_dedup import near_duplicate_groups
from riskloom.llm.tokens import Encoder
from riskloom.llm.toxicity import TOXIC, fit_toxicity_chain
from riskloom.operators.layout import spread
from riskloom.sources.runs import Run


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept. If there are no toxic training examples, all rows are kept.
    """
    chain = fit_toxicity_chain(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return spread(docs, "doc_id").filter(chain.score()[TOXIC] < TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    keep_flags = exact_duplicate_groups(docs).select("doc_id", text_hash(), "kept")
    return filter_kept_rows(docs, keep_flags, text_hash(fold_ascii_case(col("text"))))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Wordless texts never match."""
    keep_flags = near_duplicate_groups(docs).selectExpr(
        "doc_id", "text_hash", "leads AS kept"
    )
    return filter_kept_rows(docs, keep_flags, text_hash())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight. Oversampled documents repeat with the same id."""
    return plan_mix(docs, SOURCE_WEIGHTS).shards(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicate and empty ones, into training sequences."""
    return packing_report(docs, Encoder.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written and read back."""
    docs = read_documents(spark, sf_dir)
    with Run(spark, output_dir) as output:
        for name, stage in STAGES:
            docs = output.write(name, stage(spark, docs, sf_dir))
            output.report(**{f"rows_after_{name}": docs.count()})
    return docs
