"""Jobs that append to the prediction log and build user-facing views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, size, upper, when

from riskloom.functions import wording
from riskloom.functions.clinical import RISK_LEVELS
from riskloom.functions.draws import deterministic_uuid
from riskloom.functions.text import format_percent
from riskloom.models.store import RiskModel, load_model
from riskloom.operators import assessment
from riskloom.operators.documents import JsonFieldType, with_json_fields
from riskloom.operators.layout import join_lookup, spread, filter_without_pushdown
from riskloom.operators.ordering import with_row_number
from riskloom.operators.prediction_log import (
    newest_first,
    filter_known_users,
    with_logged_fields,
)
from riskloom.operators.requests import parse_payloads, filter_valid_requests
from riskloom.session import checkpoint_df
from riskloom.sources import files
from riskloom.sources.runs import Run, resolve_output_dir, read_latest
from riskloom.sources.tables import (
    append_rows,
    read_with_schema,
    read_table,
    table_path,
)

__all__ = [
    "append_prediction_log",
    "export_prediction_log",
    "user_prediction_history",
    "history_of_user",
    "lookup_predictions",
    "result_pages",
    "risk_explanation_text",
    "factor_explanation_text",
    "factor_advice_text",
]

_BINARY_FIELDS = ("smoke", "alco", "active")
_LEVELS_WITH_MESSAGE = (*RISK_LEVELS, "Very High")


def append_prediction_log(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score registered users' requests, log each exactly once, and return row counts per user.

    The log is the ``predictions`` table in ``output_dir``, initialised from the input table. The
    append is idempotent: each new row's UUID is derived from its request, so a rerun or restart
    skips requests that are already logged.
    """
    log_path = table_path(resolve_output_dir(spark, output_dir), "predictions")
    source_log = read_table(spark, tables_dir, "predictions")
    _create_log(source_log, log_path)
    requests = _read_unlogged_requests(spark, tables_dir, log_path)
    model = load_model(spark, table_path(tables_dir, "served_model"))
    append_rows(_build_log_rows(requests, model).select(source_log.columns), log_path)

    counts_before = source_log.groupBy("user_id").agg(count("*").alias("n_before"))
    counts_after = (
        read_with_schema(spark, log_path, "predictions")
        .groupBy("user_id")
        .agg(count("*").alias("n_after"), F.max("created_at").alias("last_created_at"))
    )
    return (
        counts_after.join(counts_before, "user_id", "left")
        .fillna({"n_before": 0})
        .withColumn("n_added", col("n_after") - col("n_before"))
        .select("user_id", "n_before", "n_added", "n_after", "last_created_at")
    )


def _create_log(source_log: DataFrame, log_path: str) -> None:
    """Copy ``source_log`` to ``log_path`` unless the path already holds committed data."""
    if all(
        name.startswith("_")
        for name in files.list_names(source_log.sparkSession, log_path)
    ):
        append_rows(source_log, log_path)


def _read_unlogged_requests(
    spark: SparkSession, tables_dir: str, log_path: str
) -> DataFrame:
    """Return the deduplicated requests from registered users that are not yet logged.

    A log row's ``created_at`` is its request's ``received_at``, so the anti join only needs the
    log rows within the requests' time range.
    """
    requests = read_table(spark, tables_dir, "score_requests")
    accounts = read_table(spark, tables_dir, "app_users")
    time_range = requests.agg(F.min("received_at"), F.max("received_at")).first()
    start, end = (lit(ts and ts.isoformat()).cast("timestamp_ntz") for ts in time_range)
    logged = read_with_schema(spark, log_path, "predictions").filter(
        col("created_at").between(start, end)
    )
    prediction_id = deterministic_uuid(
        "prediction", "request_id", "user_id", "received_at"
    )
    return (
        filter_known_users(requests.distinct(), accounts, keys_like=requests)
        .withColumn("prediction_id", prediction_id)
        .join(logged, "prediction_id", "left_anti")
    )


def _build_log_rows(requests: DataFrame, model: RiskModel) -> DataFrame:
    with_raw_payload = spread(requests, "request_id").withColumn(
        "patient_data", col("payload")
    )
    scored = model.score(
        filter_valid_requests(parse_payloads(with_raw_payload, model.feature_names))
    )
    return assessment.decide(scored, model.threshold).withColumns(
        {
            "prediction_result": assessment.response(
                model.model_type, model.importances
            ),
            "created_at": col("received_at"),
        }
    )


def export_prediction_log(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export registered users' predictions as a flat, typed table, numbered newest first."""
    result_fields = ["prediction", "probability", "risk_level", "model_type"]
    patient_fields = ["age_years", "ap_hi", "ap_lo", "bmi", "bp_category"]
    flattened = with_logged_fields(
        read_table(spark, tables_dir, "predictions"), result_fields, patient_fields
    )
    usernames = read_table(spark, tables_dir, "app_users").select("user_id", "username")
    # Row numbering scans its input twice, so checkpoint to parse the JSON only once.
    enriched = checkpoint_df(join_lookup(flattened, usernames, ["user_id"]))
    ordered = with_row_number(enriched, newest_first(), "log_pos").select(
        "prediction_id",
        "log_pos",
        "user_id",
        "username",
        "created_at",
        *result_fields,
        *patient_fields,
    )
    with Run(spark, output_dir) as run:
        return run.write("prediction_log", ordered)


def user_prediction_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's predictions numbered newest first, with no limit on history length.

    Partitions are sorted by user and position, which enables data skipping when filtering by user.
    """
    predictions = with_logged_fields(
        read_table(spark, tables_dir, "predictions"), ["risk_level", "cardio"]
    )
    histories = with_row_number(
        checkpoint_df(predictions), newest_first(), "history_pos", by=["user_id"]
    ).select(
        "prediction_id",
        "user_id",
        "history_pos",
        col("created_at").cast("date").alias("created_on"),
        "risk_level",
        when(col("cardio") == 1, "Risk Detected").otherwise("No Risk").alias("status"),
    )
    with Run(spark, output_dir) as run:
        return run.write(
            "histories", histories.sortWithinPartitions("user_id", "history_pos")
        )


def history_of_user(spark: SparkSession, output_dir: str, user_id: str) -> DataFrame:
    """Read one user's history, newest first, from the output of :func:`user_prediction_history`."""
    histories = read_latest(spark, output_dir, "histories")
    return histories.filter(col("user_id") == user_id).orderBy("history_pos")


def lookup_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the stored result for each ``get_prediction`` call, keeping unmatched calls.

    Requested ids are case-insensitive. The log is first semi-joined to those ids, so a small batch
    of calls does not shuffle the log's JSON documents.
    """
    calls = read_table(spark, tables_dir, "account_calls").filter(
        "call_kind = 'get_prediction'"
    )
    calls = calls.select("call_id", lower("prediction_id").alias("prediction_id"))
    predictions = read_table(spark, tables_dir, "predictions")
    matched = predictions.join(
        calls.select("prediction_id").distinct(), "prediction_id", "left_semi"
    )
    return join_lookup(
        calls.distinct(), matched, ["prediction_id"], "left", keys_like=calls
    ).select(
        "call_id",
        col("user_id").isNotNull().alias("is_found"),
        "user_id",
        "created_at",
        "prediction_result",
        "patient_data",
    )


def result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each stored prediction for its result page, mapping coded inputs to display labels."""
    input_labels = {
        "gender": wording.choice_label(col("gender"), "Female", "Male"),
        **{
            name: wording.choice_label(col(name), "Yes", "No")
            for name in _BINARY_FIELDS
        },
        **{name: wording.scale_label(col(name)) for name in ("cholesterol", "gluc")},
    }
    predictions = spread(read_table(spark, tables_dir, "predictions"), "prediction_id")
    predictions = with_json_fields(
        predictions, "patient_data", dict.fromkeys(input_labels, JsonFieldType.SCALAR)
    )
    result_fields = {
        "cardio": JsonFieldType.NUMBER,
        "probability": JsonFieldType.NUMBER,
        "risk_level": JsonFieldType.TEXT,
        "model_type": JsonFieldType.TEXT,
    }
    risk_level = col("risk_level")
    return with_json_fields(predictions, "prediction_result", result_fields).select(
        "prediction_id",
        when(col("cardio") == 1, "Present").otherwise("Absent").alias("cardio_status"),
        format_percent(100 * col("probability"), 2).alias("probability_text"),
        when(risk_level.isin(*_LEVELS_WITH_MESSAGE), risk_level)
        .otherwise("Other")
        .alias("message_key"),
        when(col("model_type") != "", upper("model_type")).alias("model_label"),
        *(label.alias(name) for name, label in input_labels.items()),
    )


def _read_log_with_known_risk_level(
    spark: SparkSession, tables_dir: str, patient_fields: list[str]
) -> DataFrame:
    predictions = with_logged_fields(
        read_table(spark, tables_dir, "predictions"), ["risk_level"], patient_fields
    )
    return filter_without_pushdown(predictions, col("risk_level").isin(*RISK_LEVELS))


def risk_explanation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current reason and advice for each stored prediction with a known risk level."""
    risk_level = col("risk_level")
    return _read_log_with_known_risk_level(
        spark, tables_dir, ["age_years", "bp_category"]
    ).select(
        "prediction_id",
        wording.level_reason(risk_level, col("age_years"), col("bp_category")).alias(
            "reason"
        ),
        wording.level_advice(risk_level).alias("advice"),
    )


def _read_log_with_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    patient_fields = ["smoke", "alco", "active", "cholesterol", "gluc", "bp_category"]
    return assessment.with_findings(
        _read_log_with_known_risk_level(spark, tables_dir, patient_fields)
    )


def factor_explanation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prediction's legacy itemised reason: a phrase per good habit or risk factor."""
    risk_level = col("risk_level")
    findings = col("findings")
    return _read_log_with_findings(spark, tables_dir).select(
        "prediction_id",
        wording.itemised_reason(risk_level, findings).alias("reason"),
        size(wording.itemised_phrases(risk_level, findings)).alias("n_phrases"),
    )


def factor_advice_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prediction's legacy itemised advice: an action per risk factor."""
    advice = wording.itemised_advice(col("risk_level"), col("findings"))
    return _read_log_with_findings(spark, tables_dir).select(
        "prediction_id", advice.alias("advice")
    )
