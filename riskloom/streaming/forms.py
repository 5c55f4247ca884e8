"""Streaming validation of form entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.validation import check_entries
from riskloom.sources.runs import Run, resolve_output_dir, read_latest
from riskloom.sources.tables import read_stream_with_schema, table_path
from riskloom.streaming.batches import make_batch_publisher, deduplicate_stream, start

__all__ = ["start_form_validation", "stream_form_validation"]

_DAILY_COUNTS_SCHEMA = "submitted_on date, field_name string, message string, n bigint"


def start_form_validation(
    spark: SparkSession,
    entries_path: str,
    output_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Route incoming entries to accepted or rejected, and maintain daily counts per message.

    Each micro-batch publishes its own ``entries`` and the cumulative ``daily_counts``. There is no
    watermark, because late entries must always be counted.
    """
    entries = deduplicate_stream(
        read_stream_with_schema(spark, entries_path, "form_entries"), "entry_id"
    )
    checked = check_entries(entries).select(*entries.columns, "errors")
    writer = checked.writeStream.foreachBatch(
        make_batch_publisher(output_dir, _publish_batch)
    )
    return start(writer, output_dir, trigger_seconds)


def _publish_batch(checked: DataFrame, run: Run) -> None:
    accepted, rejected = run.write_routed("entries", checked, size("errors") == 0)
    date_expr = "date(submitted_at)"
    daily_counts = (
        read_latest(run.spark, run.output_dir, "daily_counts", _DAILY_COUNTS_SCHEMA)
        .union(accepted.selectExpr(date_expr, "'all'", "'Accepted'", "1"))
        .union(rejected.selectExpr(date_expr, "inline(errors)", "1"))
        .groupBy("submitted_on", "field_name", "message")
        .agg(F.sum("n").alias("n"))
    )
    run.write("daily_counts", daily_counts)


def stream_form_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all available entries and return the cumulative daily counts."""
    output_dir = resolve_output_dir(spark, output_dir)
    entries_path = table_path(tables_dir, "form_entries")
    start_form_validation(spark, entries_path, output_dir).awaitTermination()
    return read_latest(spark, output_dir, "daily_counts", _DAILY_COUNTS_SCHEMA)
