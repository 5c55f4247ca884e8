"""Test the JSON document jobs on small inputs with hand-computed expected results.

All requests, users and malformed payloads are synthetic test data.
"""

import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.documents import (
    JsonFieldType,
    with_json_elements,
    with_json_fields,
)
from riskloom.operators.small import create_local_df
from tests.support import approx_rows

NOON = datetime(2025, 3, 5, 12)

# Payloads that have a valid JSON prefix, or that would close a wrapper added by the parser.
MALFORMED_JSON = [
    '{"age":50},"bmi":22',
    '{"age":50},"whole":true} junk',
    '7,"body":{"age":9}',
    '{"risk_level":"High"},"prediction":1',
    '[{"model_name":"a","auc":0.7}],"x":1',
    '{"age":50,"risk_level":"High"},{"_seal":""}',
    '{"age":50,"risk_level":"High"},{"_seal":""}] junk',
    '{"age":50,"risk_level":"High"},{"_seal":"' + "x" * 99 + '"}]',
    '{"age":50,"risk_level":"High"},{"_seal":[1',
    '[{"model_name":"a","auc":0.7}],[""]] junk',
    '[{"model_name":"a","auc":0.7}],[1e37]]',
    '{"age":50} {"age":51}',
]


def make_request_rows(*payloads):
    return [
        (request_id, None, NOON, payload) for request_id, payload in enumerate(payloads)
    ]


def make_prediction_rows(*pairs):
    return [
        (f"p{n}", "ada", *map(json.dumps, pair), NOON) for n, pair in enumerate(pairs)
    ]


def test_json_readers_require_exactly_one_value(run_job):
    *malformed_rows, valid_row = run_job(
        "parse_requests",
        score_requests=make_request_rows(*MALFORMED_JSON, '{"x":[1],"age":3}'),
    )
    assert {(row.status, row.age) for row in malformed_rows} == {("malformed", None)}
    assert (valid_row.status, valid_row.age) == ("ok", 3)
    log_rows = [(str(n), "ada", text, text) for n, text in enumerate(MALFORMED_JSON)]
    assert {
        row.message_key for row in run_job("result_pages", predictions=log_rows)
    } == {"Other"}
    folders = [(n, "models", text) for n, text in enumerate(MALFORMED_JSON)]
    assert run_job("model_leaderboard", model_folders=folders) == []


def test_json_validation_matches_python_parser_on_fuzzed_input(spark):
    texts = set()
    fragments = [
        *'[]{},:"\\ 1',
        '{"age":50}',
        '{"age":',
        '"age"',
        '{"_seal":""}',
        '[""]',
        "null",
        "[1]",
    ]

    @settings(database=None, deadline=None, max_examples=3_000, derandomize=True)
    @given(st.lists(st.sampled_from(fragments), max_size=7))
    def collect_examples(parts):
        texts.update(
            fmt % "".join(parts) for fmt in ("%s", '{"age":%s}', '{"age":5}%s', "[%s]")
        )

    def get_json_type(text):
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    collect_examples()
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    parsed_df = with_json_elements(
        with_json_fields(df, "text", {"age": JsonFieldType.NUMBER}, "is_object"),
        "text",
        "list",
    )
    results = parsed_df.selectExpr("text", "is_object", "list IS NOT NULL").collect()
    for text, *type_flags in results:
        assert type_flags == [
            get_json_type(text) is dict,
            get_json_type(text) is list,
        ], text


def test_result_pages_decode_numeric_and_string_values(run_job):
    first = (
        {
            "cardio": 1,
            "probability": 0.00125,
            "risk_level": "Very High",
            "model_type": "rf_é",
        },
        {
            "gender": "1",
            "smoke": 1.0,
            "alco": "yes",
            "active": True,
            "cholesterol": "2nd",
            "gluc": 7.0,
        },
    )
    second = (
        {"cardio": "1", "probability": "0.5", "risk_level": "high", "model_type": ""},
        {"gender": 3},
    )
    assert run_job("result_pages", predictions=make_prediction_rows(first, second)) == [
        (
            "p0",
            "Present",
            "0.13%",
            "Very High",
            "RF_É",
            "Female",
            "Yes",
            "No",
            None,
            "Above Normal",
            "7",
        ),
        ("p1", "Absent", None, "Other", None, "Male", None, None, None, None, None),
    ]


EXPLANATION_LOG = make_prediction_rows(
    ({"risk_level": "Low"}, {"age_years": 45.0, "bp_category": "Normal", "smoke": 1}),
    ({"risk_level": "Moderate"}, {"age_years": 40.5, "bp_category": 3, "active": 1}),
    (
        {"risk_level": "High"},
        {"age_years": "60", "bp_category": "Hypertensive Crisis", "alco": 1},
    ),
    ({"risk_level": "high"}, {}),
)


def test_each_risk_level_has_reason_and_advice(run_job):
    reason = "Based on your input data, including your age ({}), blood pressure ({}), {}.".format
    _, reasons, advice = zip(
        *run_job("risk_explanation_text", predictions=EXPLANATION_LOG)
    )
    assert reasons == (
        reason(45, "Normal", "and other factors, you have a low risk"),
        reason(
            40.5, "Unknown", "and other health indicators, you have a moderate risk"
        ),
        reason(
            0,
            "Hypertensive Crisis",
            "cholesterol level, and other risk factors, you have a high risk",
        ),
    )
    assert advice == (
        "Consider the following actions: Continue maintaining a healthy lifestyle with regular "
        "exercise and a balanced diet.",
        "Consider the following actions: Schedule a check-up with your doctor, consider lifestyle "
        "modifications, and monitor your blood pressure regularly.",
        "Consider the following actions: Consult with a healthcare professional as soon as "
        "possible, follow a heart-healthy diet, exercise regularly, and consider medication if "
        "prescribed.",
    )


def test_explanations_and_advice_list_only_applicable_factors(run_job):
    habits = "limiting alcohol consumption, maintaining normal blood pressure"
    assert run_job("factor_explanation_text", predictions=EXPLANATION_LOG) == [
        ("p0", f"You have good habits, such as {habits}", 2),
        ("p1", "Based on your input data, including", 0),
        (
            "p2",
            "Based on your input data, including alcohol consumption, lack of physical activity",
            2,
        ),
    ]
    assert run_job("factor_advice_text", predictions=EXPLANATION_LOG)[1:] == [
        ("p1", "Consider the following actions:"),
        (
            "p2",
            "Consider the following actions: limit alcohol intake, increase physical activity",
        ),
    ]


USERS = [("ada", "Ada", "ada@example.org"), ("bo", "Bo", "bo@example.org")]
PREDICTION_LOG = [
    (
        "b",
        "ada",
        '{"prediction":1,"cardio":1,"probability":0.75,"risk_level":"High"}',
        '{"bmi":25}',
        NOON,
    ),
    (
        "a",
        "ada",
        '{"prediction":"1","risk_level":"High"}',
        '{"ap_lo":80,"age_years":40}',
        NOON,
    ),
    ("c", "ada", '{"probability":0.25,"risk_level":"low"}', "{}", NOON.replace(hour=0)),
    ("d", "ada", "{cut off", '{"ap_hi":129,"bmi":24.9,"age_years":40.5}', None),
    ("e", "nobody", '{"prediction":1}', '{"smoke":1}', datetime(2025, 12, 1)),
]


def test_reports_count_known_users_and_treat_missing_values_as_zero(run_job):
    tables = {"predictions": PREDICTION_LOG, "app_users": USERS}
    assert run_job("statistics_per_user", **tables) == [
        ("ada", "Ada", 4, 1, 0, 0, 2, 1, 1, 0, 0.25, NOON),
        ("bo", "Bo", 0, 0, 0, 0, 0, 0, 0, 0, 0.0, None),
    ]
    assert run_job("daily_statistics_refresh", **tables) == approx_rows(
        (date(2025, 3, 5), 3, 1, 1, 0, 0, 2, 1 / 3), (None, 1, 1, 0, 0, 0, 0, 0)
    )
    dashboard = {
        label: text for _, label, text in run_job("admin_dashboard_series", **tables)
    }
    assert {
        label: text for label, text in dashboard.items() if text not in ("0", "0.0%")
    } == {
        "Total Predictions": "4",
        "Positive Predictions": "25.0%",
        "Negative Predictions": "75.0%",
        "Average Probability": "25.0%",
        "Last Prediction": "March 5, 2025",
        "High": "37.5%",
        "High Bp": "1",
        "Overweight": "1",
    }


def test_streams_bucket_ages_and_break_ties_by_smallest_id(run_job):
    assert run_job("stream_user_profiles", predictions=PREDICTION_LOG)[0] == (
        "ada",
        4,
        1,
        "a",
        NOON,
        "High",
        None,
    )
    rows = run_job(
        "stream_prediction_statistics", predictions=PREDICTION_LOG, app_users=USERS
    )
    age_counts = {row.item: row.n for row in rows if row.topic == "age"}
    assert age_counts == {"< 30": 2, "30-40": 1, "41-50": 1, "51-60": 0, "> 60": 0}


def test_lookup_ignores_case_but_not_whitespace(run_job):
    call = {"called_at": NOON, "call_kind": "get_prediction"}
    calls = [
        call | {"call_id": n, "prediction_id": key}
        for n, key in enumerate(["E", "e ", None])
    ]
    results = run_job(
        "lookup_predictions", account_calls=calls * 2, predictions=PREDICTION_LOG
    )
    assert [row[:3] for row in results] == [
        (0, True, "nobody"),
        (1, False, None),
        (2, False, None),
    ]


def test_input_summary_uses_worst_case_defaults_for_missing_fields(run_job):
    payloads = make_request_rows(
        '{"age":20000,"smoke":"0","bmi":24.9,"bp_category":"normal"}', "{}"
    )
    (row,) = run_job("request_input_summaries", score_requests=payloads)
    assert row.input_summary == (0, 3, 3, 24.9, 1, 1, 0, 140, 90, "normal", 6)


METRICS = [
    {"model_name": "tuned_RF_v2", "auc": 0.8, "optimal_threshold": "0.4"},
    {"model_name": 7, "auc": 0.99},
    {
        "model_name": "ensemble_calibrated",
        "auc": 0.8,
        "f1": "0.5",
        "optimal_threshold": 0.3,
    },
    {"model_name": "ensemble", "f1": 0.6},
]
MODEL_FOLDERS = [
    (1, "models_improved", None, ["ensemble_model"]),
    (
        1,
        "models",
        json.dumps(METRICS),
        ["best_model_ensemble", "best_model_random_forest"],
    ),
    (2, "models_3_colabs", "[]", None),
    (2, "models", '{"model_name":"a","auc":0.9}', ["best_model_a"]),
]


def test_auc_ties_resolve_to_first_model_for_serving_and_last_for_leaderboard(run_job):
    assert run_job("resolve_served_model", model_folders=MODEL_FOLDERS) == [
        (1, "models", "random_forest", "best_model_random_forest", 0.8, 0.5),
        (2, "models_3_colabs", None, None, None, None),
    ]
    leaderboard = run_job("model_leaderboard", model_folders=MODEL_FOLDERS)
    assert [
        (row.list_pos, row.display_name, row.f1, row.is_best) for row in leaderboard
    ] == [
        (1, "Tuned RF V2", None, False),
        (3, "Ensemble Calibrated", None, True),
        (4, "Ensemble", 0.6, False),
    ]
    comparison = run_job("model_metric_comparison", model_folders=MODEL_FOLDERS)
    assert len(comparison) == 5 and [row for row in comparison if any(row[3:])] == [
        (1, "models", "auc", None, None, None, None, 0.8)
    ]
