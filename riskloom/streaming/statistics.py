"""Incremental aggregation of the prediction log into the dashboard's distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clinical import (
    AGE_BANDS,
    RISK_LEVELS,
    UNKNOWN_PRESSURE,
    age_band,
)
from riskloom.functions.numbers import safe_divide
from riskloom.operators.prediction_log import (
    OUTCOME_COUNTS,
    OUTCOME_FIELDS,
    build_count_aggs,
    filter_known_users,
    probability_sum,
    build_sum_aggs,
    with_logged_fields,
)
from riskloom.operators.small import create_local_df
from riskloom.sources.runs import Run, find_latest_run, resolve_output_dir, read_latest
from riskloom.sources.tables import (
    read_with_schema,
    read_stream_with_schema,
    table_path,
)
from riskloom.streaming.batches import make_batch_publisher, start

__all__ = ["start_statistics", "stream_prediction_statistics"]

_SUMS_SCHEMA = (
    "topic string, item string, n bigint, positive bigint, probability_sum double, "
    "last_prediction_at timestamp_ntz"
)
_DEFAULT_ITEMS = [
    ("total", "all"),
    *(("risk_level", level) for level in RISK_LEVELS),
    *(("age", band) for band in AGE_BANDS),
]


def start_statistics(
    spark: SparkSession,
    log_path: str,
    accounts_path: str,
    output_dir: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Publish ``statistics`` by topic and item after each micro-batch of log rows.

    All metrics derive from sums or maxima, so the published table is the only state needed. The
    accounts table is reloaded for each batch.
    """

    def publish(batch_df: DataFrame, run: Run) -> None:
        previous_stats = read_latest(run.spark, output_dir, "statistics", _SUMS_SCHEMA)
        batch_stats = _aggregate_by_item(
            batch_df, read_with_schema(run.spark, accounts_path, "app_users")
        )
        run.write("statistics", _merge_sums(previous_stats.union(batch_stats)))

    prediction_log = read_stream_with_schema(spark, log_path, "predictions")
    writer = prediction_log.writeStream.foreachBatch(
        make_batch_publisher(output_dir, publish)
    )
    return start(writer, output_dir, trigger_seconds)


def _aggregate_by_item(prediction_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate once by risk level, BP category and age band, then unpivot to topic and item."""
    parsed = with_logged_fields(
        prediction_log, [*OUTCOME_FIELDS, "bp_category"], ["age_years"]
    )
    risk_level = col("risk_level")
    aggregated = (
        filter_known_users(parsed, accounts)
        .groupBy(
            when(risk_level.isin(*RISK_LEVELS), risk_level).alias("risk_level"),
            coalesce("bp_category", lit(UNKNOWN_PRESSURE)).alias("bp_category"),
            age_band(col("age_years")).alias("age"),
        )
        .agg(
            *build_count_aggs(
                {"n": OUTCOME_COUNTS["total"], "positive": OUTCOME_COUNTS["positive"]}
            ),
            probability_sum(),
            F.max("created_at").alias("last_prediction_at"),
        )
    )
    topics = ["total", "risk_level", "bp_category", "age"]
    metric_columns = aggregated.drop(*topics).columns
    unpivoted = aggregated.withColumn("total", lit("all")).unpivot(
        metric_columns, topics, "topic", "item"
    )
    return unpivoted.filter("item IS NOT NULL").select("topic", "item", *metric_columns)


def _merge_sums(partial_sums: DataFrame) -> DataFrame:
    return (
        partial_sums.union(
            create_local_df(partial_sums.sparkSession, _DEFAULT_ITEMS, _SUMS_SCHEMA)
        )
        .groupBy("topic", "item")
        .agg(
            *build_sum_aggs(["n", "positive", "probability_sum"]),
            safe_divide(F.sum("probability_sum"), F.sum("n")).alias("avg_probability"),
            F.max("last_prediction_at").alias("last_prediction_at"),
        )
    )


def stream_prediction_statistics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all available log rows and return the current distributions."""
    output_dir = resolve_output_dir(spark, output_dir)
    paths = (table_path(tables_dir, name) for name in ("predictions", "app_users"))
    start_statistics(spark, *paths, output_dir).awaitTermination()
    if find_latest_run(spark, output_dir) is None:
        return _merge_sums(create_local_df(spark, [], _SUMS_SCHEMA)).drop(
            "probability_sum"
        )
    return read_latest(spark, output_dir, "statistics").drop("probability_sum")
