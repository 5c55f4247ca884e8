"""Jobs that score requests with the saved model and clinical rules, and audit those rules."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    col,
    count,
    inline,
    json_object_keys,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from riskloom.functions.clinical import AGE_BANDS, RISK_LEVELS, age_band
from riskloom.models.store import load_model
from riskloom.operators import assessment, binary_metrics
from riskloom.operators import requests as payloads
from riskloom.operators.layout import spread
from riskloom.operators.patients import filter_trainable
from riskloom.operators.small import create_local_df
from riskloom.schemas import KEY, LABEL
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_with_schema, read_table, table_path

__all__ = [
    "score_requests",
    "score_requests_batch",
    "score_requests_legacy",
    "parse_requests",
    "align_request_features",
    "request_input_summaries",
    "rules_versus_model_accuracy",
    "risk_levels_by_age_band",
]


def _write_responses(
    predictions: DataFrame, result: Column, response: Column, output_dir: str | None
) -> DataFrame:
    """Write a JSON response or error per request; return ``result`` fields for valid requests."""
    responses = predictions.select(
        "request_id", *payloads.response_or_error_columns(result, response)
    )
    with Run(predictions.sparkSession, output_dir) as run:
        valid_responses, _ = run.write_routed(
            "responses", responses, col("error").isNull()
        )
    return valid_responses.select("request_id", "verdict.*")


def score_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score requests with the model, then apply the clinical rules to make the final prediction.

    ``model_path`` is a training job's output or a coefficient table; ``threshold`` overrides the
    one saved with the model. Writes a nested JSON response per request, and quarantines empty and
    malformed requests with an error.
    """
    model = load_model(spark, model_path, threshold)
    requests = read_with_schema(spark, requests_path, "score_requests")
    scored = model.score(
        payloads.parse_distinct_requests(requests, model.feature_names)
    )
    result = struct(
        "risk_factors_count",
        "risk_level",
        "model_probability",
        "probability",
        "prediction",
    )
    response = assessment.response(model.model_type, model.importances)
    predictions = assessment.decide(scored, model.threshold)
    return _write_responses(predictions, result, response, output_dir)


def score_requests_batch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`score_requests` with the requests and served model in ``tables_dir``."""
    paths = (
        table_path(tables_dir, name) for name in ("score_requests", "served_model")
    )
    return score_requests(spark, *paths, output_dir)


def score_requests_legacy(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score requests with the legacy rules, for clients that depend on the legacy responses.

    The model's probability is overridden for three patient profiles, and the risk level comes from
    bucketing the probability. ``model_path`` defaults to ``served_model`` in ``tables_dir``.
    """
    model = load_model(
        spark, model_path or table_path(tables_dir, "served_model"), threshold
    )
    requests = read_table(spark, tables_dir, "score_requests")
    scored = model.score(
        payloads.parse_distinct_requests(requests, model.feature_names)
    )
    summary_bmi = col("input_summary.bmi").alias("summary_bmi")
    result = struct(
        "overridden", "probability", "risk_level", "prediction", summary_bmi
    )
    response = assessment.legacy_response(
        model.model_type, model.importances, model.threshold
    )
    predictions = assessment.decide_legacy(scored, model.threshold)
    return _write_responses(predictions, result, response, output_dir)


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each distinct request into a typed row with status 'ok', 'empty' or 'malformed'."""
    requests = read_table(spark, tables_dir, "score_requests")
    return payloads.parse_distinct_requests(requests).drop("unusable_payload")


def align_request_features(
    spark: SparkSession, tables_dir: str, narrow_width: int = 13
) -> DataFrame:
    """Align each request to the served model's features, listing missing features and extra keys.

    ``narrow_features`` is for a legacy model that takes only the first ``narrow_width`` features.
    """
    feature_names = load_model(
        spark, table_path(tables_dir, "served_model")
    ).feature_names
    expected_keys = lit([*feature_names, KEY, LABEL, "bp_category"])
    extra_keys = sort_array(array_except(json_object_keys("payload"), expected_keys))
    requests = read_table(spark, tables_dir, "score_requests").select(
        "request_id", "payload"
    )
    requests = spread(requests.distinct(), "request_id").withColumn(
        "extra_keys", extra_keys
    )
    parsed = payloads.filter_valid_requests(
        payloads.parse_payloads(requests, feature_names)
    )
    missing_features = (
        when(payloads.get_input_feature(parsed, name).isNull(), name)
        for name in feature_names
    )
    return parsed.select(
        "request_id",
        payloads.align_features(parsed, feature_names).alias("features"),
        payloads.align_features(parsed, feature_names, narrow_width).alias(
            "narrow_features"
        ),
        array_compact(array(*missing_features)).alias("missing_features"),
        "extra_keys",
    )


def request_input_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid request's rule inputs, including defaults, as a struct and as JSON."""
    requests = payloads.parse_distinct_requests(
        read_table(spark, tables_dir, "score_requests")
    )
    assessed = assessment.apply_rules(payloads.filter_valid_requests(requests))
    summaries = assessed.select("request_id", assessment.input_summary())
    return summaries.withColumn("summary_json", to_json("input_summary"))


def rules_versus_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare classification metrics on labelled patients with and without clinical overrides."""
    model = load_model(spark, table_path(tables_dir, "served_model"))
    patients = filter_trainable(read_table(spark, tables_dir, "patients"))
    predictions = assessment.decide(model.score(patients), model.threshold)
    prediction_cols = {
        "model": col("model_probability") >= model.threshold,
        "rules": col("prediction") == 1,
    }
    confusion_structs = (
        struct(
            lit(name).alias("decided_by"), *binary_metrics.confusion_counts(predicted)
        )
        for name, predicted in prediction_cols.items()
    )
    counts = predictions.withColumn("positive", col(LABEL) == 1).agg(
        array(*confusion_structs).alias("both")
    )
    return binary_metrics.with_rates(counts.select(inline("both")))


def risk_levels_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise all patients by age band and rule-based risk level, with observed disease rates."""
    assessed = assessment.apply_rules(read_table(spark, tables_dir, "patients")).select(
        age_band(col("age_years")).alias("age_band"),
        "risk_level",
        "risk_factors_count",
        LABEL,
    )
    group_keys = product(AGE_BANDS, RISK_LEVELS)
    all_groups = create_local_df(
        spark, group_keys, "age_band string, risk_level string"
    )
    return (
        assessed.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("age_band", "risk_level")
        .agg(
            count("risk_factors_count").alias("n_patients"),
            avg("risk_factors_count").alias("avg_risk_factors"),
            avg(when(col(LABEL).isin(0, 1), col(LABEL))).alias("cardio_rate"),
        )
    )
