"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch tokenizes only its own documents. It records their counts as positive deltas, and the
existing counts of updated or deleted ids as negative deltas, then adds both to the previous totals.
Each batch is written as a single run in the ledger's folder, so commits are atomic. They are also
idempotent: a committed batch id is never applied again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from riskloom.llm.corpus import select_texts
from riskloom.llm.tokens import Encoder
from riskloom.operators.layout import spread
from riskloom.operators.small import create_local_df
from riskloom.sources import files
from riskloom.sources.runs import (
    FINISHED_MARKER,
    Run,
    find_latest_run,
    resolve_output_dir,
    read_latest,
    read_report,
)

GROUP = ("source", "lang", "tokenizer")
COUNT_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
BATCHES_PER_SNAPSHOT = 32

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"
_LEDGER_ENTRY_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


class TokenLedger:
    """Store per-document counts and their totals. Concurrent writers are not supported.

    A null source or language forms its own group, and a null text counts as a document with no
    tokens. Rows with the same id, including null, are all counted and are updated or deleted
    together. A group is dropped from the totals when its last document is removed.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)

    def totals(self) -> DataFrame:
        """Return the current totals by ``source``, ``lang`` and ``tokenizer``.

        The count columns are ``n_docs``, ``n_tokens`` and ``n_bytes``.
        """
        return read_latest(self.spark, self.folder, "totals", _TOTALS_SCHEMA)

    def has_committed(self, batch_id: str) -> bool:
        attempts = files.list_names(self.spark, self._attempts(batch_id))
        return any(
            files.exists(self.spark, f"{self.folder}/{run}/{FINISHED_MARKER}")
            for run in attempts
        )

    def commit(
        self,
        batch_id: str,
        encoder: Encoder,
        docs: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        The ids in ``deleted`` are removed first, across all tokenizers; unknown ids are ignored.
        The counts for ``docs`` are then upserted by document id for this tokenizer.
        """
        if self.has_committed(batch_id):
            return False
        previous_run = find_latest_run(self.spark, self.folder)
        tables = read_report(self.spark, previous_run)["tables"] if previous_run else []
        existing = self._read(tables)
        totals = self.totals()
        with Run(self.spark, self.folder) as run:
            files.write_text(self.spark, f"{self._attempts(batch_id)}/{run.name}", "")
            added = run.write(
                "added", existing.limit(0) if docs is None else _counts(docs, encoder)
            )
            retractions = run.write(
                "withdrawn", _build_retractions(existing, added, deleted)
            )
            deltas = added.union(retractions)
            run.write("totals", _net_totals(totals.union(deltas.drop("doc_id")), GROUP))

            tables = [*tables, f"{run.name}/added", f"{run.name}/withdrawn"]
            if len(tables) > 2 * BATCHES_PER_SNAPSHOT:
                run.write(
                    "snapshot", _net_totals(existing.union(deltas), ("doc_id", *GROUP))
                )
                tables = [f"{run.name}/snapshot"]
            run.report(batch_id=batch_id, tokenizer=encoder.version, tables=tables)
        return True

    def _attempts(self, batch_id: str) -> str:
        return f"{self.folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _read(self, tables: list[str]) -> DataFrame:
        if not tables:
            return create_local_df(self.spark, [], _LEDGER_ENTRY_SCHEMA)
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(
            *(f"{self.folder}/{t}" for t in tables)
        )


def _counts(docs: DataFrame, encoder: Encoder) -> DataFrame:
    return spread(select_texts(docs, "source", "lang"), "doc_id").select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(encoder.version).alias("tokenizer"),
        lit(1).cast("bigint").alias("n_docs"),
        encoder.count().alias("n_tokens"),
        octet_length("text").cast("bigint").alias("n_bytes"),
    )


def _net_totals(entries: DataFrame, by: tuple[str, ...]) -> DataFrame:
    sums = entries.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return sums.filter("n_docs != 0")


def _build_retractions(
    existing: DataFrame, added: DataFrame, deleted: DataFrame | None
) -> DataFrame:
    """Return the negated existing counts for updated and deleted ids."""
    changes = added.select(
        col("doc_id").alias("id"), col("tokenizer").alias("only_under")
    )
    if deleted is not None:
        changes = changes.union(deleted.select(col("doc_id").cast("bigint"), lit(None)))
    join_condition = expr(
        "doc_id <=> id AND (only_under IS NULL OR only_under = tokenizer)"
    )
    affected = _net_totals(
        existing.join(changes.distinct(), join_condition, "left_semi"),
        ("doc_id", *GROUP),
    )
    return affected.withColumns({name: -col(name) for name in COUNT_COLUMNS})
