"""Streaming model scoring of incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.store import load_model
from riskloom.operators import assessment
from riskloom.operators.requests import response_or_error_columns, parse_payloads
from riskloom.sources.runs import ACCEPTED, OUTCOME, outcome, resolve_output_dir
from riskloom.sources.tables import read_stream_with_schema, table_path
from riskloom.streaming.batches import deduplicate_stream, start

__all__ = ["start_scoring", "stream_score_requests"]

_REQUEST_COLUMNS = ("request_id", "user_id", "received_at")
_VERDICTS_SCHEMA = (
    "request_id bigint, user_id string, received_at timestamp_ntz, "
    f"verdict struct<risk_level: string, probability: double, prediction: int>, {OUTCOME} string"
)


def start_scoring(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append one response per incoming request to ``responses``, exactly once.

    The model is loaded once at startup. Empty and malformed requests go to the rejected partition.
    """
    model = load_model(spark, model_path)
    requests = deduplicate_stream(
        read_stream_with_schema(spark, requests_path, "score_requests"), "request_id"
    )
    scored = model.score(parse_payloads(requests, model.feature_names))
    verdict = struct("risk_level", "probability", "prediction")
    response = assessment.response(model.model_type, model.importances)
    responses = (
        assessment.decide(scored, model.threshold)
        .select(*_REQUEST_COLUMNS, *response_or_error_columns(verdict, response))
        .select("*", outcome(col("error").isNull()))
    )
    writer = responses.writeStream.format("parquet").partitionBy(OUTCOME)
    return start(
        writer.option("path", f"{output_dir}/responses"), output_dir, trigger_seconds
    )


def stream_score_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all available requests and return the verdict for every request accepted so far."""
    output_dir = resolve_output_dir(spark, output_dir)
    paths = (
        table_path(tables_dir, name) for name in ("score_requests", "served_model")
    )
    start_scoring(spark, *paths, output_dir).awaitTermination()
    responses = spark.read.schema(_VERDICTS_SCHEMA).parquet(f"{output_dir}/responses")
    return responses.filter(col(OUTCOME) == ACCEPTED).select(
        *_REQUEST_COLUMNS, "verdict.*"
    )
