"""Small test tables with boundary values and malformed rows.

All people, accounts and deliberately corrupted strings here are synthetic.
"""

import json
import random
import struct
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from riskloom.functions.clinical import PRESSURE_LEVELS
from riskloom.schemas import FEATURES, PATIENT_TYPES, TABLE_SCHEMAS
from tests.support import write_tables

START_TIME = datetime(2025, 3, 8, 22, 30)
USERS = [f"user-{i}" for i in range(8)]
BP_CATEGORIES = [
    *PRESSURE_LEVELS,
    "Normal",
    "Normal",
    "Normal",
    "normal",
    "",
    "Élevée",
    None,
]

# Values at and around every rule threshold, weighted towards healthy values.
ANSWER_VALUES = {
    "age": [7000, 15000, 20000, 29000],
    "gender": [1, 2],
    "height": [139, 140, 165, 180, 220, 221],
    "weight": [39.9, 40.0, 72.5, 90.0, 200.0, 200.1],
    "ap_hi": [*[110] * 9, 119, 120, 129, 130, 139, 140, 181, -140],
    "ap_lo": [*[70] * 9, 79, 80, 89, 90, 121],
    "cholesterol": [1, 1, 1, 1, 1, 2, 3, 0, 7],
    "gluc": [1, 1, 1, 1, 1, 1, 2, 3],
    "smoke": [0, 0, 0, 0, 1, 2],
    "alco": [0, 0, 0, 0, 1],
    "active": [1, 1, 1, 1, 0],
    "age_years": [17, 19, 20, 29, 30, 40, 41, 44, 45, 50, 54, 55, 60, 61, 64, 65, 86],
    "bmi": [*[22.0] * 6, 24.9, 25.0, 27.125, 27.9, 28.0, 29.9, 30.0, 34.9, 35.0],
}
INVALID_PAYLOADS = [
    "",
    "  \n",
    "null",
    " { } ",
    "[]",
    "42",
    '"text"',
    "true",
    '[{"age_years": 50}]',
    '{"age_years": 50',
    '{"age_years": 50, "bp_category": "Nor',
    '{"age_years": 50} and more',
    '{"age_years": 50}}',
    "{'age_years': 50}",
    '{"device": {"age_years": 70, "risk_level": "High"}}',
    '{"\\u0061ge_years": 4.05e1, "BMI": 40,\n "bp_category": "\\u004eormal"}',
]
INVALID_VALUES = [None, "1", "2kg", "NaN", "", True, [1], {"value": 1}, 40.5, 1.0, 3]


def encode_bmp(pixels: np.ndarray, top_down: bool = False, depth: int = 24) -> bytes:
    """Encode an RGB array of shape (height, width, 3), top row first, as a BMP file."""
    height, width, _ = pixels.shape
    rows = pixels.astype(np.uint8)[:: 1 if top_down else -1, :, ::-1]
    body = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in rows)
    header_fields = (
        54 + len(body),
        54,
        40,
        width,
        -height if top_down else height,
        1,
        depth,
    )
    return struct.pack("<2sI4xIIiiHH24x", b"BM", *header_fields) + body


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(hours=2 * rng.randrange(40))


def _random_answers(rng: random.Random) -> dict:
    answers = {name: rng.choice(values) for name, values in ANSWER_VALUES.items()}
    return answers | {"bp_category": rng.choice(BP_CATEGORIES)}


def _corrupt_json(rng: random.Random, document: dict) -> str:
    if rng.random() < 0.08:
        return rng.choice(INVALID_PAYLOADS)
    retained_fields = {
        key: value for key, value in document.items() if rng.random() > 0.03
    }
    corrupted_fields = {
        key: rng.choice(INVALID_VALUES)
        for key in retained_fields
        if rng.random() < 0.06
    }
    return json.dumps(retained_fields | corrupted_fields)


def _generate_patients(rng):
    for i in range(400):
        row = _random_answers(rng)
        row["cardio"] = rng.choice([0, 0, 0, 0, 1, 1, 1, 2])
        row["bp_category_encoded"] = rng.choice(BP_CATEGORIES)
        row = {
            name: None if rng.random() < 0.01 else value for name, value in row.items()
        }
        if i % 29 == 0:
            row[rng.choice(["weight", "bmi"])] = rng.choice([nan, inf, -inf])
        # Use the same gender for every patient so that one feature has zero variance.
        yield row | {"id": 7 * i - 50, "gender": 1}


def _generate_csv_lines():
    header = ",".join(PATIENT_TYPES)
    valid_line = "1,18393,2,168,62.0,110,80,1,1,0,0,1,0,50,21.97,Normal,Normal"
    files = {
        "in/full.csv": [
            header,
            valid_line,
            valid_line,
            header,
            "",
            "  ",
            None,
            valid_line + ",",
            valid_line[:30],
        ],
        "in/clínica sur/mixed.csv": [
            ' note , "weight",id,id,age,bp_category',
            '"said ""so, so""",1e2,+7,x,-0,"Elevated, again"',
            f'"{"long, " * 20_000}", .5 ,8,, 12 ," Normal "',
            ",81.,9,,2147483647,",
            ",70,10,,2147483648,",
            ",70,9223372036854775807,,,",
            ",70,9223372036854775808,,,",
            ",NaN,11,,,",
            ",70kg,12,,,",
            ",7d,13,,,",
            ",70,14,,1.0,",
            ",70,15,,١٢,",
            ",70,,16,,",
            '"","","17","","",""',
        ],
        "in/types.csv": [
            "id,wide,real,word,none",
            "1,1,1,1,",
            "2,3000000000,2.5,x,",
            "3,,,,",
        ],
        "in/semicolons.csv": ["id;age", "1;2"],
        "in/header_only.csv": ["id,age"],
        "in/blank_header.csv": [" ", "1"],
        "in/null_header.csv": [None, "1"],
        "in/shouting.CSV": ["id", "1"],
        "in/backup.csv.bak": ["id", "1"],
    }
    yield ("in/lost_header.csv", 2, "1")
    for path, lines in files.items():
        yield from (
            (path, line_number, line) for line_number, line in enumerate(lines, start=1)
        )


def _generate_form_entries(rng):
    raw_inputs = {
        "age": [
            "18",
            "85",
            "50",
            " 33",
            "5e1",
            "62 years",
            "29.9",
            "50.",
            "+44",
            ".2e2",
        ],
        "gender": ["1", "2", "F", "99999999999"],
        "height": ["140", "220", "171.5", "160", "200", "1.8e2"],
        "weight": ["40", "200", "72.5kg", "70,5", "97", "55"],
        "ap_hi": ["80", "220", "120/80", "110", "110"],
        "ap_lo": ["40", "140", "79.9", "70", "70"],
        "cholesterol": ["1", "1", "2", "3", "high"],
        "gluc": ["1", "1", "2", "-1"],
        "smoke": ["0", "0", " 1", "yes"],
        "alco": ["0", "0", "1", " "],
        "active": ["1", "1", "0"],
        "bp_category": ["Normal", "Normal", "Elevated", " "],
    }
    invalid_inputs = [
        None,
        "",
        "  ",
        *"NaN Infinity ٤٥ -4 .5 17.999 1e999 e5 - 221".split(),
    ]
    for entry_id in range(300):
        row = {
            k: rng.choice(invalid_inputs if rng.random() < 0.06 else v)
            for k, v in raw_inputs.items()
        }
        user_id = rng.choice([*USERS, None])
        row |= {
            "entry_id": entry_id,
            "user_id": user_id,
            "submitted_at": _random_timestamp(rng),
        }
        yield from [row] * rng.choice([1, 1, 1, 3])


def _generate_score_requests(rng):
    payloads = [
        None,
        *INVALID_PAYLOADS,
        *(_corrupt_json(rng, _random_answers(rng)) for _ in range(900)),
    ]
    for request_id, payload in enumerate(payloads):
        user_id = rng.choice([*USERS, None, "nobody", "USER-1"])
        yield from [
            (request_id, user_id, _random_timestamp(rng), payload)
        ] * rng.choice([1, 1, 1, 2])


def _generate_predictions(rng):
    for i in range(600):
        result = {
            "prediction": rng.choice([0, 1]),
            "cardio": rng.choice([0, 1]),
            "probability": rng.choice([0, 1, 0.7, 0.03125, rng.random()]),
            "risk_level": rng.choice(
                ["Low", "Moderate", "High"] * 3 + ["Very High", "high"]
            ),
            "model_type": rng.choice(["random_forest", "étude", ""]),
            "bp_category": rng.choice(BP_CATEGORIES),
        }
        user_id = USERS[0] if i % 3 == 0 else rng.choice([*USERS[1:-2], "nobody"])
        documents = (
            _corrupt_json(rng, result),
            _corrupt_json(rng, _random_answers(rng)),
        )
        prediction_id = f"id-{rng.getrandbits(20):05x}-{i}"
        yield (
            prediction_id,
            user_id,
            *documents,
            rng.choice([None, *[_random_timestamp(rng)] * 9]),
        )


def _generate_account_calls(rng, prediction_ids):
    for i in range(300):
        call = {
            "call_id": 1_000 - i,
            "called_at": _random_timestamp(rng),
            "call_kind": rng.choice(
                ["register", "set_role", "get_prediction", "Register"]
            ),
            "username": rng.choice(
                [f"name{rng.randrange(40)}"] * 6
                + ["Name1", "", None, "é" * 100, "x" * 101]
            ),
            "email": rng.choice(
                [f"{rng.randrange(40)}@example.org"] * 6 + ["", None, "y" * 256]
            ),
            "user_id": rng.choice([*USERS[:-1], "nobody", "USER-1", None]),
            "new_role": rng.choice(["admin", "Admin", "", None, "é" * 20, "x" * 21]),
            "prediction_id": rng.choice(
                [
                    *prediction_ids[:3],
                    prediction_ids[3].upper(),
                    f" {prediction_ids[4]}",
                    None,
                ]
            ),
        }
        yield from [call] * rng.choice([1, 1, 2])


def _generate_holdout_scores(rng):
    for patient_id in range(150):
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        correlated_score = (rng.random() + (label == 1) / 2) / 1.5
        scores = {
            "informed": correlated_score,
            "Twin": correlated_score,
            "tied": rng.choice(
                [0.0, 0.15, 0.29, 0.3, 0.5, 0.55, 0.6, 1.0, None, nan, inf]
            ),
            "wild": rng.uniform(-2, 3),
            "backwards": 0.25 if label == 1 else 0.75,
            "constant": 0.5,
            "one_class": 0.9 if label == 1 else None,
        }
        for model, score in scores.items():
            yield from [(patient_id, model, 1 + patient_id**2 % 7, label, score)] * (
                1 + patient_id % 2
            )
    yield from [(900, "informed", 9, 1, 0.25), (900, "Twin", 9, 1, 0.25)]
    yield (901, "tied", 9, None, 0.5)


def _generate_model_folders(rng):
    models = "logistic_regression random_forest ensemble ensemble_calibrated tuned_RF_v2".split()
    artifacts = ["ensemble_model"]
    artifacts += [
        f"{kind}_model_{model}" for kind in ("best", "calibrated") for model in models
    ]

    def random_metrics_entry():
        metric_names = (
            "accuracy precision recall f1 auc optimal_threshold training_time".split()
        )
        fields = {
            name: rng.choice([0.5, 0.75, 0.75, 1, None, "0.9"]) for name in metric_names
        }
        fields["model_name"] = rng.choice([*models, "étude__b_", "", None, 7])
        nested_params = {"c": 0.1, "deep": {"x": None}}
        fields["best_params"] = rng.choice([nested_params, {}, [1], "text", None])
        return rng.choice([fields] * 8 + [None, 3, [fields], json.dumps(fields)])

    for run_id in range(80):
        folders = ["models_improved", "models_3_colabs", "models", "old"]
        for folder in rng.sample(folders, 1 + run_id % 3):
            metrics_json = json.dumps(
                [random_metrics_entry() for _ in range(rng.randrange(6))], indent=2
            )
            invalid_contents = [
                None,
                None,
                metrics_json[:-2],
                "null",
                json.dumps(random_metrics_entry()),
            ]
            content = rng.choice([metrics_json] * 6 + invalid_contents)
            yield (
                run_id,
                folder,
                content,
                rng.choice([None, [None], *[rng.sample(artifacts, 3)] * 4]),
            )


def _generate_served_model(rng):
    yield ("intercept", 0, 0.0, 1.0, -0.4)
    yield ("never_sent", 3, 2.0, 4.0, 0.3)
    for position, name in enumerate(FEATURES):
        values = ANSWER_VALUES.get(name, [0, 4])
        scale = 0.0 if name == "smoke" else float(np.std(values))
        yield (
            name,
            20 - position // 2,
            float(np.mean(values)),
            scale,
            rng.uniform(-0.5, 0.7),
        )


def _generate_image_files():
    content = encode_bmp(np.zeros((2, 3, 3)))
    for class_name, count in {
        "mole": 13,
        "Scar": 3,
        "écaille": 5,
        "rust ring": 6,
    }.items():
        yield from ((f"train/{class_name}/{i}.bmp", content) for i in range(count))
    extra_paths = [
        "train/mole/deep/er/a.JPEG",
        "train/mole/Z.webp",
        "test/mole/a.png",
        "test/new/a.tif",
    ]
    skipped_paths = "train/a.bmp train/notes/a.txt train/mole/a.bmp.bak Train/mole/a.bmp a.bmp".split()
    yield from ((path, None) for path in (*extra_paths, *skipped_paths))


def _generate_image_logits(rng):
    for image_id in range(60):
        label = rng.choice([0, 1, 2, 3, 4, 5, 8, None, 9, -1])
        for fold, epoch in [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1)]:
            phase = ("train", "val", "test")[image_id % 3] if fold < 3 else "val"
            logits = [rng.uniform(-2, 2) + 2 * (c == label) for c in range(9)]
            malformed = [
                None,
                [],
                logits[:8],
                [*logits, 0],
                [nan, *logits[1:]],
                [*logits[1:], None],
            ]
            large_logits = [3000.0 * (c == image_id % 9) for c in range(9)]
            edge_cases = [[1.0] * 9, large_logits, [-inf, *logits[1:]]]
            row = (
                image_id,
                fold,
                epoch,
                phase,
                label,
                rng.choice([logits] * 40 + malformed + edge_cases),
            )
            yield from [row] * rng.choice([1, 1, 2])


def write(tables_dir) -> str:
    rng = random.Random(7)
    predictions = list(_generate_predictions(rng))
    tables = {
        "patients": _generate_patients(rng),
        "patient_csv_lines": _generate_csv_lines(),
        "form_entries": _generate_form_entries(rng),
        "score_requests": _generate_score_requests(rng),
        "app_users": [
            (
                user_id,
                f"name{i}",
                f"{i + 5}@example.org",
                ["user", None][i % 2],
                [START_TIME, None][i % 2],
            )
            for i, user_id in enumerate(USERS)
        ],
        "account_calls": _generate_account_calls(rng, [row[0] for row in predictions]),
        "predictions": predictions,
        "holdout_scores": _generate_holdout_scores(rng),
        "model_folders": _generate_model_folders(rng),
        "served_model": _generate_served_model(rng),
        "image_files": _generate_image_files(),
        "image_logits": _generate_image_logits(rng),
    }
    rows_by_table = {name: list(rows) for name, rows in tables.items()}
    return write_tables(
        tables_dir, **{name: rng.sample(r, len(r)) for name, r in rows_by_table.items()}
    )


def write_empty_tables(tables_dir) -> str:
    """Write every table with no rows, except ``served_model``, which is populated."""
    tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "served_model": _generate_served_model(random.Random(7))
    }
    return write_tables(tables_dir, **tables)
