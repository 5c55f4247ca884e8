"""Streaming upserts of one profile per user from out-of-order prediction log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.prediction_log import with_logged_fields
from riskloom.sources import files
from riskloom.sources.runs import Run, iter_finished_runs, resolve_output_dir
from riskloom.sources.tables import read_stream_with_schema, table_path
from riskloom.streaming.batches import make_batch_publisher, start

__all__ = ["start_user_profiles", "stream_user_profiles"]

BATCHES_PER_SNAPSHOT = 20

_PROFILES_SCHEMA = (
    "user_id string, n_predictions bigint, n_risk_detected bigint, last_prediction_id string, "
    "last_created_at timestamp_ntz, last_risk_level string, last_probability double"
)


def start_user_profiles(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    trigger_seconds: int | None = None,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> StreamingQuery:
    """Upsert the counts and latest prediction for each user with new log rows.

    Partial aggregation combines a high-volume user's rows before the shuffle, and the state holds
    one row per user. Each micro-batch writes a delta of the changed users. A full snapshot is also
    written periodically to bound the number of deltas :func:`read_profiles` has to merge.
    """
    prediction_log = read_stream_with_schema(spark, log_path, "predictions")
    latest_prediction_expr = """min(named_struct(
        'undated', created_at IS NULL,
        'earliness', TIMESTAMP_NTZ '1970-01-01' - created_at,
        'last_prediction_id', prediction_id,
        'last_created_at', created_at,
        'last_risk_level', risk_level,
        'last_probability', probability)) AS newest"""
    profiles = (
        with_logged_fields(prediction_log, ["cardio", "risk_level", "probability"])
        .groupBy("user_id")
        .agg(
            count("*").alias("n_predictions"),
            expr("count_if(cardio = 1) AS n_risk_detected"),
            expr(latest_prediction_expr),
        )
        .select("*", "newest.*")
        .drop("newest", "undated", "earliness")
    )

    def upsert(updated_profiles: DataFrame, run: Run) -> None:
        run.write("changes", updated_profiles)
        paths = [run.path("changes"), *_list_snapshot_and_deltas(run.spark, output_dir)]
        if len(paths) > batches_per_snapshot:
            run.write("snapshot", _read_latest_versions(run.spark, paths))

    writer = profiles.writeStream.outputMode("update").foreachBatch(
        make_batch_publisher(output_dir, upsert)
    )
    return start(writer, output_dir, trigger_seconds)


def _list_snapshot_and_deltas(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the paths of the latest snapshot and the deltas written after it."""
    paths = []
    for run_dir in iter_finished_runs(spark, output_dir):
        if files.exists(spark, f"{run_dir}/snapshot"):
            return [*paths, f"{run_dir}/snapshot"]
        paths.append(f"{run_dir}/changes")
    return paths


def _read_latest_versions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each user's latest profile. ``n_predictions`` only increases, so it orders versions."""
    versions = spark.read.schema(_PROFILES_SCHEMA).parquet(*paths)
    if len(paths) < 2:
        return versions
    latest = max_by(struct(*versions.columns), "n_predictions").alias("latest")
    return versions.groupBy("user_id").agg(latest).select("latest.*")


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the profile table as of the last completed micro-batch."""
    return _read_latest_versions(spark, _list_snapshot_and_deltas(spark, output_dir))


def stream_user_profiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available log rows and return each user's current profile."""
    output_dir = resolve_output_dir(spark, output_dir)
    start_user_profiles(
        spark, table_path(tables_dir, "predictions"), output_dir
    ).awaitTermination()
    return read_profiles(spark, output_dir)
