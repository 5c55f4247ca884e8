"""Input table schemas and column lists shared across jobs."""

KEY = "id"
LABEL = "cardio"
SEED = 42

# Numeric patient features, in model input order.
MEASURES = (
    "age",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
    "age_years",
    "bmi",
)
PRESSURE_CODE = "bp_category_numeric"
FEATURES = (*MEASURES, PRESSURE_CODE)

PATIENT_TYPES = {
    "id": "bigint",
    "age": "int",
    "gender": "int",
    "height": "int",
    "weight": "double",
    "ap_hi": "int",
    "ap_lo": "int",
    "cholesterol": "int",
    "gluc": "int",
    "smoke": "int",
    "alco": "int",
    "active": "int",
    "cardio": "int",
    "age_years": "int",
    "bmi": "double",
    "bp_category": "string",
    "bp_category_encoded": "string",
}

# Web form fields, in validation order. The form's age field is in years.
FORM_FIELDS = (
    "age",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
    "bp_category",
)

TABLE_SCHEMAS = {
    "patients": ", ".join(f"{name} {dtype}" for name, dtype in PATIENT_TYPES.items()),
    "patient_csv_lines": "file_path string, line_no bigint, line_text string",
    "form_entries": "entry_id bigint, user_id string, submitted_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in FORM_FIELDS),
    "score_requests": (
        "request_id bigint, user_id string, received_at timestamp_ntz, payload string"
    ),
    "app_users": (
        "user_id string, username string, email string, user_role string, created_at timestamp_ntz"
    ),
    "account_calls": (
        "call_id bigint, called_at timestamp_ntz, call_kind string, username string, "
        "email string, user_id string, new_role string, prediction_id string"
    ),
    "predictions": (
        "prediction_id string, user_id string, prediction_result string, patient_data string, "
        "created_at timestamp_ntz"
    ),
    "holdout_scores": (
        "patient_id bigint, model_name string, fold int, cardio int, probability double"
    ),
    "model_folders": (
        "run_id bigint, folder_name string, metrics_json string, saved_names array<string>"
    ),
    "served_model": (
        "feature_name string, feature_pos int, scaler_mean double, scaler_scale double, "
        "coefficient double"
    ),
    "image_files": "file_path string, file_bytes binary",
    "image_logits": (
        "image_id bigint, fold int, epoch_no int, phase string, true_class int, logits array<float>"
    ),
}
