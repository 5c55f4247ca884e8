"""Jobs that run the corpus operators on a directory with ``documents`` and ``labels`` tables.

Each job reports on every document. Text, id and span outputs are reported as digests, which keeps
the reports small and easy to compare across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from riskloom.llm import identifiers
from riskloom.llm.corpus import (
    is_held_out,
    read_documents,
    read_training_labels,
    select_texts,
)
from riskloom.llm.exact_dedup import exact_duplicate_groups
from riskloom.llm.mixing import plan_mix
from riskloom.llm.near_dedup import near_duplicate_groups
from riskloom.llm.packing import SEQUENCE_TOKENS, pack, tokenize_into_pieces
from riskloom.llm.personal_data import Tagger, fit_tagger
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.shingles import Similarity
from riskloom.llm.substring_dedup import WINDOW_WORDS, remove_repeats
from riskloom.llm.token_counts import TokenLedger
from riskloom.llm.tokens import Encoder
from riskloom.llm.toxicity import TOXIC, fit_toxicity_chain
from riskloom.llm.winnowing import Winnowing
from riskloom.operators.layout import spread

__all__ = [
    "count_tokens",
    "find_exact_duplicates",
    "find_near_duplicates",
    "find_personal_data",
    "fingerprint_documents",
    "mix_sources",
    "pack_documents",
    "remove_repeated_passages",
    "score_quality",
    "score_toxicity",
]

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def _texts(docs: DataFrame) -> DataFrame:
    return spread(select_texts(docs), "doc_id")


def find_personal_data(
    spark: SparkSession, tables_dir: str, annotations_path: str
) -> DataFrame:
    """Detect PII in each document, using a tagger trained on a table of annotated texts."""
    tagger = fit_tagger(spark.read.parquet(annotations_path))
    return personal_data_report(read_documents(spark, tables_dir), tagger)


def personal_data_report(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Report each row's identifier counts and digest, and all spans as ``kind:start:end,...``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    tagged = _texts(docs).select("doc_id", tagger.spans().alias("found"))
    return tagged.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def score_quality(
    spark: SparkSession, tables_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality from 0 to 1. Held-out labels are excluded from training."""
    docs = read_documents(spark, tables_dir)
    model = fit_quality_model(docs, read_training_labels(spark, tables_dir))
    scored = _texts(docs).select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def score_toxicity(
    spark: SparkSession, tables_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity flag, score and per-category probabilities."""
    docs = read_documents(spark, tables_dir)
    chain = fit_toxicity_chain(docs, read_training_labels(spark, tables_dir))
    probabilities = col("chances")
    return (
        _texts(docs)
        .withColumn("chances", chain.score())
        .select(
            "doc_id",
            (probabilities[TOXIC] >= threshold).alias(TOXIC),
            probabilities[TOXIC].alias("score"),
            *(
                probabilities[name].alias(f"p_{name}")
                for name in chain.links
                if name != TOXIC
            ),
            is_held_out().alias("held_out"),
        )
    )


def mix_sources(
    spark: SparkSession, tables_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report the number of words sampled from each document. Weights cycle over the sources."""
    return plan_mix(
        read_documents(spark, tables_dir), list(map(float, weights))
    ).usage()


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the winnowing fingerprint of each document."""
    texts = _texts(read_documents(spark, tables_dir))
    return texts.select("doc_id", Winnowing().fingerprint().alias("fingerprint"))


def pack_documents(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize the documents and report how the chunks pack into as few sequences as possible."""
    return packing_report(
        read_documents(spark, tables_dir), Encoder.load(tokenizer_path), max_tokens
    )


def packing_report(
    docs: DataFrame, encoder: Encoder, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Report each chunk's position in its document and sequence, and its token id checksum."""
    chunks = tokenize_into_pieces(docs, encoder, max_tokens)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens)


def find_exact_duplicates(
    spark: SparkSession, tables_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag the row to keep in each group of exact duplicates, including rows already indexed."""
    groups = exact_duplicate_groups(read_documents(spark, tables_dir), index_dir)
    return groups.withColumn("text_sha256", sha2("text", 256)).drop("text")


def find_near_duplicates(
    spark: SparkSession, tables_dir: str, percent: int = Similarity.percent
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles; keep each one's lowest id."""
    groups = near_duplicate_groups(
        read_documents(spark, tables_dir), Similarity(percent)
    )
    return groups.drop("leads", "text_hash")


def count_tokens(
    spark: SparkSession,
    tables_dir: str,
    ledger_dir: str | None = None,
    batch_id: str | None = None,
    deleted_path: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply document upserts and a table of deleted ids to the ledger, and return token totals.

    Commits are idempotent per ``batch_id``, which defaults to ``tables_dir``.
    """
    ledger = TokenLedger(spark, ledger_dir)
    deleted = spark.read.parquet(deleted_path) if deleted_path else None
    docs = read_documents(spark, tables_dir)
    ledger.commit(batch_id or tables_dir, Encoder.load(tokenizer_path), docs, deleted)
    return ledger.totals()


def remove_repeated_passages(
    spark: SparkSession, tables_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages; report each document's removed word count and output digest."""
    cleaned = remove_repeats(read_documents(spark, tables_dir), window_words)
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")
