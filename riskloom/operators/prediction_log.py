"""Helpers for parsing the prediction log's JSON columns and aggregating report metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc_nulls_first, expr

from riskloom.functions.clinical import RISK_LEVELS
from riskloom.operators.documents import JsonFieldType, with_json_fields
from riskloom.operators.layout import join_lookup, spread

_TEXT_FIELDS = ("risk_level", "model_type", "bp_category")

# Predicates for report counts, keyed by output column. A missing field matches none of them.
OUTCOME_FIELDS = ("prediction", "probability", "risk_level")
OUTCOME_COUNTS = {
    "total": "true",
    "positive": "prediction = 1",
    **{f"n_{level.lower()}": f"risk_level = '{level}'" for level in RISK_LEVELS},
}
FACTOR_FIELDS = (
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
    "ap_hi",
    "ap_lo",
    "bmi",
)
FACTOR_COUNTS = {
    "cholesterol_high": "cholesterol > 1",
    "glucose_high": "gluc > 1",
    "smoking": "smoke = 1",
    "alcohol": "alco = 1",
    "inactive": "active = 0",
    "high_bp": "ap_hi >= 130 OR ap_lo >= 80",
    "overweight": "bmi >= 25",
}


def with_logged_fields(
    log_df: DataFrame,
    result_fields: Sequence[str] = (),
    patient_fields: Sequence[str] = (),
) -> DataFrame:
    """Extract fields from ``prediction_result`` and ``patient_data``, then drop both columns."""

    def get_field_types(names: Sequence[str]) -> dict[str, JsonFieldType]:
        return {
            name: JsonFieldType.TEXT if name in _TEXT_FIELDS else JsonFieldType.NUMBER
            for name in names
        }

    df = log_df if log_df.isStreaming else spread(log_df, "prediction_id")
    df = with_json_fields(df, "prediction_result", get_field_types(result_fields))
    df = with_json_fields(df, "patient_data", get_field_types(patient_fields))
    return df.drop("prediction_result", "patient_data")


def filter_known_users(
    df: DataFrame, accounts_df: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose ``user_id`` has an account. One large clinic may skew the join key."""
    return join_lookup(
        df, accounts_df.select("user_id"), ["user_id"], "left_semi", keys_like
    )


def build_count_aggs(conditions: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def build_sum_aggs(names: Sequence[str]) -> list[Column]:
    """Sum partial aggregates, keeping their column names and defaulting to 0 for empty input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def probability_sum(name: str = "probability_sum", condition: str = "true") -> Column:
    """Sum matching probabilities. A null adds 0, but its row still counts towards the mean."""
    return expr(f"coalesce(sum(probability) FILTER (WHERE {condition}), 0) AS {name}")


def newest_first() -> list[Column]:
    """Return the log's sort order: null timestamps first, then ``created_at`` descending."""
    return [desc_nulls_first("created_at"), asc("prediction_id")]
