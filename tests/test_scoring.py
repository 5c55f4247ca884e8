"""Tests for scoring, the prediction log and its statistics. All test data is synthetic."""

import json
import uuid
from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pytest

from riskloom.plans import (
    prediction_log,
    prediction_log_sql,
    scoring,
    statistics,
    statistics_sql,
)
from riskloom.sources import files
from riskloom.sources.runs import read_latest
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import profiles
from tests.support import assert_matches_sql, read_json, read_rows, write_tables

FIELDS = (
    "age_years ap_hi ap_lo cholesterol gluc smoke alco active bmi bp_category".split()
)
HEALTHY_PATIENT = dict(zip(FIELDS, (25, 110, 70, 1, 1, 0, 0, 1, 21.2, "Normal")))
MODERATE_RISK_PATIENT = dict(
    zip(FIELDS, (45, 125, 75, 2, 1, 0, 1, 0, 27.7, "Elevated"))
)
PAYLOADS = [
    *map(
        json.dumps,
        (
            HEALTHY_PATIENT,
            HEALTHY_PATIENT | {"alco": 1},
            MODERATE_RISK_PATIENT,
            {"note": "nothing answered"},
        ),
    ),
    "{}",
    '{"age',
]


@pytest.fixture
def tables(tmp_path):
    """Write one request per payload, keyed by index, and a model that always predicts 0.5."""
    requests = [
        (n, None, datetime(2026, 1, 1), payload) for n, payload in enumerate(PAYLOADS)
    ]
    model = [("age", 1, 0.0, 1.0, 0.0)]
    return write_tables(
        tmp_path / "tables", score_requests=requests, served_model=model
    )


def read_responses(spark, output_dir):
    rows = sorted(read_latest(spark, str(output_dir), "responses").collect())
    return [json.loads(row.response) if row.response else row.error for row in rows]


def test_batch_scoring_returns_nested_responses_and_request_errors(
    spark, tables, tmp_path
):
    scoring.score_requests_batch(spark, tables, str(tmp_path))
    healthy, drinker, at_risk, unanswered, *errors = read_responses(spark, tmp_path)
    assert (healthy["risk_level"], healthy["probability"], healthy["cardio"]) == (
        "Low",
        0.29,
        0,
    )
    assert "your age (25), blood pressure (Normal)" in healthy["reason"]
    assert healthy["advice"].startswith("Consider the following actions: Continue")
    assert (drinker["risk_level"], drinker["prediction"]) == ("Moderate", 1)
    assert (at_risk["risk_level"], at_risk["input_summary"]["risk_factors_count"]) == (
        "High",
        5,
    )
    assert (
        unanswered["bp_category"],
        unanswered["input_summary"]["risk_factors_count"],
    ) == ("Unknown", 7)
    assert errors == ["No input data provided", "The request isn't a JSON object"]


@pytest.mark.parametrize(
    ("threshold", "expected"), [(0.1, [0, 1, 1, 1]), (0.9, [0, 0, 1, 1])]
)
def test_threshold_only_affects_moderate_risk_cases(spark, tables, threshold, expected):
    paths = (table_path(tables, name) for name in ("score_requests", "served_model"))
    scored_rows = sorted(
        scoring.score_requests(spark, *paths, threshold=threshold).collect()
    )
    assert [row.prediction for row in scored_rows] == expected


def test_legacy_responses_itemise_their_reasons(spark, tables, tmp_path):
    scoring.score_requests_legacy(spark, tables, str(tmp_path))
    healthy, _, at_risk, unanswered, *_ = read_responses(spark, tmp_path)
    assert (healthy["probability"], healthy["threshold_used"]) == (0.2, 0.5)
    assert healthy["reason"].startswith(
        "You have good habits, such as not smoking, limiting"
    )
    assert (at_risk["probability"], at_risk["risk_level"]) == (0.45, "Moderate")
    assert at_risk["advice"].endswith(
        "intake, limit alcohol intake, increase physical activity"
    )
    assert (
        unanswered["reason"]
        == "Based on your input data, including lack of physical activity"
    )
    zeros = dict.fromkeys(["age_years", "bmi", "cholesterol", "glucose"], 0)
    assert unanswered["input_summary"] == zeros | {"bp_category": "Unknown"}


def test_scoring_fails_without_a_model_or_with_too_few_features(
    spark, tables, tmp_path
):
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(
            spark, table_path(tables, "score_requests"), f"{tmp_path}/absent"
        )
    with pytest.raises(ValueError, match="expects 13 features"):
        scoring.align_request_features(spark, tables)


def test_prediction_log_append_is_idempotent(spark, awkward, tmp_path):
    static_table_names = ("predictions", "app_users", "served_model")
    static_tables = {name: read_rows(awkward, name) for name in static_table_names}
    requests = read_rows(awkward, "score_requests")
    output_dir = str(tmp_path / "output")
    tables = write_tables(tmp_path, score_requests=requests[:400], **static_tables)
    prediction_log.append_prediction_log(spark, tables, output_dir)
    write_tables(tmp_path, score_requests=requests[300:])
    prediction_log.append_prediction_log(spark, tables, output_dir)
    counts = prediction_log.append_prediction_log(spark, tables, output_dir).collect()
    assert sorted(counts) == sorted(
        prediction_log.append_prediction_log(spark, awkward).collect()
    )

    existing_rows = {tuple(row.values()) for row in static_tables["predictions"]}
    log_rows = set(read_table(spark, output_dir, "predictions").collect())
    assert existing_rows < log_rows
    new_ids = {uuid.UUID(row.prediction_id) for row in log_rows - existing_rows}
    assert len(new_ids) == sum(row.n_added for row in counts)
    request_keys = {
        (row["user_id"], row["payload"], row["received_at"]) for row in requests
    }
    for row in log_rows - existing_rows:
        assert (row.user_id, row.patient_data, row.created_at) in request_keys
        assert json.loads(row.prediction_result)["risk_level"] in (
            "Low",
            "Moderate",
            "High",
        )


def test_log_append_recovers_from_failures(
    spark, as_if_large, awkward, tmp_path, monkeypatch
):
    other_table_names = ("score_requests", "app_users", "served_model")
    tables = write_tables(
        tmp_path, **{name: read_rows(awkward, name) for name in other_table_names}
    )
    existing_rows = read_rows(awkward, "predictions")
    for part in range(5):
        write_tables(tmp_path, predictions=existing_rows[part::5])
    staging_area = files.staging_area
    output_dir = str(tmp_path / "output")
    attempts = count()

    @contextmanager
    def flaky_staging_area(spark, table):
        with staging_area(spark, table) as staging:
            yield staging
            if next(attempts) % 2 == 0:
                raise OSError("made-up storage failure")

    monkeypatch.setattr(files, "staging_area", flaky_staging_area)
    counts_df, row_counts_after_failures = None, []
    while counts_df is None and len(row_counts_after_failures) < 9:
        try:
            counts_df = prediction_log.append_prediction_log(spark, tables, output_dir)
        except OSError:
            row_counts_after_failures.append(
                read_table(spark, output_dir, "predictions").count()
            )
    assert row_counts_after_failures == [0, len(existing_rows)]
    profiles_df = profiles.stream_user_profiles(spark, output_dir).select(
        "user_id", "n_predictions"
    )
    assert sorted(profiles_df.collect()) == sorted(
        counts_df.select("user_id", "n_after").collect()
    )
    assert_matches_sql(counts_df, awkward, prediction_log_sql.LOG_GROWTH, ["user_id"])


def test_log_export_is_sorted_newest_first(spark, as_if_large, awkward, tmp_path):
    n_rows = prediction_log.export_prediction_log(spark, awkward, str(tmp_path)).count()
    parts = sorted((tmp_path / "run-000001" / "prediction_log").glob("*.parquet"))
    positions = [
        row["log_pos"] for part in parts for row in read_rows(part.parent, part.stem)
    ]
    assert len(parts) > 1 and positions == list(range(1, n_rows + 1))


def test_user_history_returns_all_rows_in_order(spark, awkward, tmp_path):
    prediction_log.user_prediction_history(spark, awkward, str(tmp_path))
    history = prediction_log.history_of_user(spark, str(tmp_path), "user-0").collect()
    assert [row.history_pos for row in history] == list(range(1, 201))


def test_merge_handles_overlapping_duplicate_and_late_batches(spark, awkward, tmp_path):
    log = read_rows(awkward, "predictions")
    users_path = table_path(awkward, "app_users")
    for batch_id, rows in enumerate([log[400:], log[:5], log[:450], log[400:]]):
        batch_path = table_path(
            write_tables(tmp_path / str(batch_id), predictions=rows), "predictions"
        )
        daily_df = statistics.merge_delivery(
            spark, batch_path, users_path, str(tmp_path / "output")
        )
    assert_matches_sql(
        daily_df, awkward, statistics_sql.DAILY_STATISTICS, ["created_on"]
    )


def test_statistics_are_written_as_one_nested_document(spark, awkward, tmp_path):
    stats = statistics.prediction_statistics(spark, awkward, str(tmp_path)).first()
    document = read_json(tmp_path, "run-000001/statistics.json")
    assert document["age_distribution"]["< 30"] == stats.age_under_30
    assert (
        sum(document["bp_category_distribution"].values())
        == document["total_predictions"]
    )
    assert document["average_probability"]["High"] == stats.avg_high
    assert (
        datetime.fromisoformat(document["last_prediction_date"])
        == stats.last_prediction_at
    )
